"""Row-level business rules shared by batch reports, streams and models to keep them consistent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, when

from crossfoot.functions.dates import calendar_days
from crossfoot.policy import SETTLEMENT_THRESHOLD_DAYS, SLA_LIMIT_HOURS


def has_status(status: str) -> Column:
    """Return true for rows with exactly this status. The match is case- and whitespace-sensitive."""
    return col("status") == status


def settlement_gap_days() -> Column:
    """Return the number of calendar days from the transaction date to the settlement date."""
    return calendar_days("transaction_date", "settlement_date")


def is_late_settlement(threshold_days: int = SETTLEMENT_THRESHOLD_DAYS) -> Column:
    """Return whether a transaction's settlement gap exceeds the threshold, or null if the gap is null."""
    return settlement_gap_days() > threshold_days


def sla_limit_hours(limits: Mapping[str, int] = SLA_LIMIT_HOURS) -> Column:
    """Return the SLA limit in hours for a case's priority, or null if the priority has no limit."""
    return coalesce(
        *(
            when(col("priority") == priority, hours)
            for priority, hours in limits.items()
        )
    )


def breaches_sla(limits: Mapping[str, int] = SLA_LIMIT_HOURS) -> Column:
    """Return whether a case's resolution time exceeds its SLA limit, or null if either is null."""
    return col("resolution_hours") > sla_limit_hours(limits)


def record_version_key(date_column: str) -> Column:
    """Return a struct sort key for record versions. The maximum per id is the current version."""
    return struct(
        date_column, "incentive_amount", "status", "partner_id", "program_code"
    )
