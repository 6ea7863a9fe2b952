"""Query plans for late settlements and their root causes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import eligibility, settlement
from crossfoot.policy import LOOKBACK_MONTHS
from crossfoot.sources.tables import Tables


def settlement_lag_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List pending transactions from the last three months that settle more than five days after booking."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, months=LOOKBACK_MONTHS)
    return settlement.settlement_lag_breaches(ledger, as_of)


def settlement_lag_by_program(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report each program's three-month breach rate and mean and maximum lag to identify systemic delays."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, months=LOOKBACK_MONTHS)
    return settlement.settlement_lag_by_program(ledger, as_of)


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of whole days from booking to settlement to each transaction."""
    return settlement.add_days_to_settle(Tables(spark, data_dir).ledger)


def settlement_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of settlement lag across the ledger."""
    return settlement.settlement_gap_summary(elapsed_days(spark, data_dir))


def late_settlement_causes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Attribute each late pending settlement to partner setup, late-arriving data or processing."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    return settlement.late_settlement_causes(
        ledger, tables.partners, tables.lake, as_of
    )


def stalled_claims(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List long-pending claims that have no planned settlement date, are overdue or were settled on another row."""
    as_of = as_of or now()
    return settlement.stalled_claims(Tables(spark, data_dir).ledger, as_of)


def breach_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find combinations of program, weekday and partner attributes where late settlements are concentrated."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    return settlement.breach_hotspots(ledger, tables.partners, as_of)


def unsettled_balance_daily(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Reconstruct each program's daily unsettled and overdue balances over two years."""
    as_of = as_of or now()
    return settlement.unsettled_balance_daily(Tables(spark, data_dir).ledger, as_of)


def eligibility_check(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Classify recent pending transactions as before, within or after their partner's eligibility period."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    return eligibility.eligibility_check(ledger, tables.partners, as_of)


def ineligible_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the settled amounts that fall outside a partner's eligibility period or a program's active period."""
    tables = Tables(spark, data_dir)
    return eligibility.ineligible_payouts(
        tables.ledger, tables.partners, tables.programs
    )
