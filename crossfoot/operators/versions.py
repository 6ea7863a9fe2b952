"""Change history of the lake's transactions: daily snapshots, SCD Type 2 versions and restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import month_start
from crossfoot.functions.numbers import money_sum, null_to_zero
from crossfoot.functions.rules import record_version_key
from crossfoot.primitives.rows import union_all

TRACKED_COLUMNS = ("partner_id", "program_code", "incentive_amount", "status")


def get_daily_snapshots(lake: DataFrame) -> DataFrame:
    """Return the highest-precedence row per ID and load date (as `valid_from`), dropping rows where either is null."""
    grouped = lake.filter(all_not_null("transaction_id", "load_date")).groupBy(
        "transaction_id", *alias_columns(valid_from="load_date")
    )
    deduplicated = grouped.agg(F.max(record_version_key("load_date")).alias("row"))
    return deduplicated.select(
        "transaction_id", "valid_from", *(f"row.{name}" for name in TRACKED_COLUMNS)
    )


def build_scd2_versions(snapshots: DataFrame, prior_versions: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions from the changes in `get_daily_snapshots` output, each valid until the next.

    `prior_versions` holds each ID's last version before these snapshots, if any. It is included in the output, and
    numbering continues from it. Each window partition has at most one row per day, however often an ID is loaded.
    """
    window = Window.partitionBy("transaction_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    history = union_all(prior_versions.drop("valid_to"), snapshots)
    changes = history.withColumn(
        "is_new", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
    ).filter("is_new")
    version_no = (
        coalesce(first("version_no").over(window), lit(1))
        + row_number().over(window)
        - 1
    )
    scd_columns = alias_columns(
        version_no=version_no,
        valid_from="valid_from",
        valid_to=lead("valid_from").over(window),
    )
    return changes.select("transaction_id", *scd_columns, *TRACKED_COLUMNS)


def closed_month_restatements(
    ledger: DataFrame, lake: DataFrame, today: date
) -> DataFrame:
    """Compute the month-end total and later restatements per program, for each month before that of `today`.

    An ID is attributed to the month of its first booking and to its current program. IDs first loaded into the lake
    after month end count as late-arriving; the rest may have amount corrections or status changes.
    """
    booking_months = ledger.filter(
        all_not_null("transaction_id", "transaction_date")
    ).groupBy("transaction_id")
    booking_months = booking_months.agg(
        month_start(F.min("transaction_date")).alias("month_start")
    )
    # Deduplicate to one row per ID and month before the join, so a hot key contributes only a few rows.
    valid_records = lake.filter(all_not_null("transaction_id", "load_date"))
    monthly_snapshots = valid_records.groupBy(
        "transaction_id", *alias_columns(loaded_in=month_start("load_date"))
    )
    monthly_snapshots = monthly_snapshots.agg(
        F.max(record_version_key("load_date")).alias("row")
    )
    versions_by_id = (
        monthly_snapshots.join(
            booking_months.filter(col("month_start") < today.replace(day=1)),
            "transaction_id",
        )
        .groupBy("transaction_id", "month_start")
        .agg(
            *alias_columns(
                now=F.max("row"),
                closing=F.max(when(col("loaded_in") <= col("month_start"), col("row"))),
            )
        )
    )
    existed_at_close = all_not_null("closing")
    current_amount = col("now.incentive_amount")
    closing_amount = col("closing.incentive_amount")
    return versions_by_id.groupBy(
        "month_start", col("now.program_code").alias("program_code")
    ).agg(
        *alias_columns(
            closed_count=count_if(existed_at_close),
            closed_total=money_sum(closing_amount),
            late_count=count_if(~existed_at_close),
            late_amount=money_sum(when(~existed_at_close, current_amount)),
            corrected_amount=money_sum(
                when(
                    existed_at_close,
                    null_to_zero(current_amount) - null_to_zero(closing_amount),
                )
            ),
            status_changes=count_if(
                existed_at_close & ~col("now.status").eqNullSafe(col("closing.status"))
            ),
            current_total=money_sum(current_amount),
        )
    )
