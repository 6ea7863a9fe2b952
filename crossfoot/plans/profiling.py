"""Query plans for data profiling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import profiling, sketches
from crossfoot.operators.settlement import add_days_to_settle
from crossfoot.operators.sla import classify_sla
from crossfoot.policy import DASHBOARD_YEARS
from crossfoot.primitives.rows import union_all, union_with_label
from crossfoot.sources.tables import (
    CASES,
    DOWNSTREAM_CASES,
    LEDGER,
    LOAD_LOG,
    PARTNERS,
    SCHEMAS,
    Tables,
)

# String columns that reports use as filters, grouping keys or join keys.
_CATEGORICAL_COLUMNS = {
    LEDGER: ("partner_id", "program_code", "status"),
    PARTNERS: ("partner_tier", "region", "country", "partner_type"),
    LOAD_LOG: ("source_system", "status"),
    CASES: ("case_type", "priority", "assigned_team", "status"),
}


def build_support_domains(tables: Tables) -> dict[str, DataFrame]:
    """Return the datasets monitored by support: transactions with days to settle and cases with SLA status."""
    return {
        "transactions": add_days_to_settle(tables.ledger),
        "cases": classify_sla(tables.cases),
    }


def profile_overview(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the run timestamp and the row counts for transactions and cases."""
    as_of = as_of or now()
    domains = build_support_domains(Tables(spark, data_dir))
    return union_all(
        *(profiling.profile_overview(df, name, as_of) for name, df in domains.items())
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column for transactions and cases."""
    domains = build_support_domains(Tables(spark, data_dir))
    return union_with_label(
        "domain", {name: profiling.null_profile(df) for name, df in domains.items()}
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by program and cases by type."""
    domains = build_support_domains(Tables(spark, data_dir))
    return union_with_label(
        "domain", {name: profiling.category_counts(df) for name, df in domains.items()}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column statistics for every table except the downstream cases."""
    tables = Tables(spark, data_dir)
    table_names = [name for name in SCHEMAS if name != DOWNSTREAM_CASES]
    return union_with_label(
        "table_name",
        {name: profiling.profile_columns(tables.read(name)) for name in table_names},
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and labels with inconsistent casing or whitespace, along with their canonical spelling."""
    tables = Tables(spark, data_dir)
    variants = {
        name: profiling.label_variants(tables.read(name), columns)
        for name, columns in _CATEGORICAL_COLUMNS.items()
    }
    return union_with_label("table_name", variants)


def approx_daily_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily lake load with approximate distinct counts to reveal cardinality drops and spikes."""
    return sketches.profile_loads(Tables(spark, data_dir).lake)


def approx_settlement_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute approximate quantiles of amount and settlement time per program and month."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, years=DASHBOARD_YEARS)
    return sketches.estimate_settlement_quantiles(ledger, as_of)
