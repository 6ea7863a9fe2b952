"""Input tables and their declared schemas.

The source systems enforce no constraints: any column may be null, and any key or row may be duplicated.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossfoot.functions.dates import subtract_period, is_since
from crossfoot.sources.files import Location, join_path

LEDGER = "incentive_transactions"
LAKE = "edl_transactions"
REPORTING = "reporting_transactions"
PARTNERS = "partners"
PROGRAMS = "programs"
LOAD_LOG = "edl_load_log"
CASES = "support_cases"
DOWNSTREAM_CASES = "downstream_cases"

_CLAIM_SCHEMA = "transaction_id string, partner_id string, program_code string"
_CASE_SCHEMA = (
    "case_id string, customer_id string, case_type string, priority string, assigned_team string, "
    "created_date timestamp_ntz, resolution_hours bigint, status string"
)

SCHEMAS = {
    LEDGER: (
        f"{_CLAIM_SCHEMA}, transaction_date timestamp_ntz, settlement_date timestamp_ntz, "
        "incentive_amount decimal(18,2), status string"
    ),
    LAKE: f"{_CLAIM_SCHEMA}, incentive_amount decimal(18,2), status string, load_date date",
    REPORTING: f"{_CLAIM_SCHEMA}, incentive_amount decimal(18,2), status string, report_date date",
    PARTNERS: (
        "partner_id string, partner_name string, eligibility_start_date date, eligibility_end_date date, "
        "partner_tier string, region string, country string, partner_type string, active_flag int"
    ),
    PROGRAMS: (
        "program_code string, program_name string, program_type string, start_date date, end_date date, "
        "budget_amount decimal(18,2)"
    ),
    LOAD_LOG: (
        "load_id bigint, source_system string, load_timestamp timestamp_ntz, "
        "expected_load_time timestamp_ntz, record_count bigint, status string"
    ),
    CASES: _CASE_SCHEMA,
    DOWNSTREAM_CASES: f"delivery_id bigint, {_CASE_SCHEMA}, received_at timestamp_ntz",
}

# Recommended partition column for a large ledger: the date part of `transaction_date`.
LEDGER_PARTITION_COLUMN = "booking_date"

_CATALOG_PREFIX = "catalog:"


def conform_to_schema(df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Select and cast the table's declared columns in schema order, followed by `extra_cols`."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields),
        *extra_cols,
    )


class Tables:
    """Reader for the input tables of one data source.

    `data_dir` is either a directory in which each table is a file or directory named `<table>.parquet`, or
    `catalog:<namespace>` to read tables of the same names from any catalog registered with the session.
    Multiple semicolon-separated directories are searched in order. Each table's files are listed once, so all
    steps of a job see the same snapshot even if new data arrives during the run.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, str(data_dir)
        self._stored = cache(self._open)

    def path(self, table: str) -> str:
        """Return the table's path in the first input directory that has it, falling back to the last."""
        *preferred_paths, fallback_path = (
            join_path(directory, f"{table}.parquet")
            for directory in self.data_dir.split(";")
        )
        return next(
            (path for path in preferred_paths if Location(self.spark, path).exists()),
            fallback_path,
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, or with its stored schema if none is declared."""
        return (
            conform_to_schema(self._stored(table), table)
            if table in SCHEMAS
            else self._stored(table)
        )

    def _open(self, table: str) -> DataFrame:
        if self.data_dir.startswith(_CATALOG_PREFIX):
            return self.spark.table(
                f"{self.data_dir.removeprefix(_CATALOG_PREFIX)}.{table}"
            )
        return self.spark.read.load(self.path(table), "parquet", SCHEMAS.get(table))

    def ledger_since(
        self, as_of: datetime, *, years: int = 0, months: int = 0, days: int = 0
    ) -> DataFrame:
        """Return the claims booked since `as_of` minus the lookback period, pruning earlier partitions.

        Spark does not use Parquet statistics for `timestamp_ntz` columns, so filtering on the booking
        time alone would still scan every file.
        """
        return self.dated_ledger_since(
            as_of, years=years, months=months, days=days
        ).drop(LEDGER_PARTITION_COLUMN)

    def dated_ledger_since(self, as_of: datetime, **lookback: int) -> DataFrame:
        """Like `ledger_since`, but keep the partition column, if there is one, for downstream filters."""
        raw_df = self._stored(LEDGER)
        cutoff = subtract_period(as_of, **lookback)
        if LEDGER_PARTITION_COLUMN in raw_df.columns:
            ledger_df = conform_to_schema(
                raw_df, LEDGER, LEDGER_PARTITION_COLUMN
            ).filter(col(LEDGER_PARTITION_COLUMN) >= cutoff.date())
        else:
            ledger_df = conform_to_schema(raw_df, LEDGER)
        return ledger_df.filter(is_since("transaction_date", cutoff))

    @property
    def ledger(self) -> DataFrame:
        """Incentive claims as booked."""
        return self.read(LEDGER)

    @property
    def lake(self) -> DataFrame:
        """The data lake's copy of the claims, one row per delivered version."""
        return self.read(LAKE)

    @property
    def reporting(self) -> DataFrame:
        """The reporting system's copy of the lake."""
        return self.read(REPORTING)

    @property
    def partners(self) -> DataFrame:
        """Partner master data."""
        return self.read(PARTNERS)

    @property
    def programs(self) -> DataFrame:
        """The incentive programs and their budgets."""
        return self.read(PROGRAMS)

    @property
    def load_log(self) -> DataFrame:
        """One row per attempt to load a batch into the lake."""
        return self.read(LOAD_LOG)

    @property
    def cases(self) -> DataFrame:
        """Customer support cases."""
        return self.read(CASES)

    @property
    def downstream_cases(self) -> DataFrame:
        """The downstream system's copy of the cases, one row per delivered version."""
        return self.read(DOWNSTREAM_CASES)
