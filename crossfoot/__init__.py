"""Data quality, reconciliation and operational reporting for an incentive ledger, on PySpark."""

__version__ = "0.1.0"
