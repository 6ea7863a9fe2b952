"""Models trained on historical data: breach risk, volume forecasts, partner segments and multivariate anomalies."""
