"""Downstream delivery checks and SLA breach attribution for support cases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    struct,
    when,
)

from crossfoot.functions.columns import (
    changed_fields,
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import hours_between
from crossfoot.functions.numbers import percentage
from crossfoot.functions.rules import breaches_sla
from crossfoot.policy import SLA_LIMIT_HOURS
from crossfoot.primitives.joins import equijoin
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize_if_large

# Case fields in sort precedence. `resolution_hours` never decreases, so its maximum identifies the latest export.
_COMPARED_FIELDS = (
    "resolution_hours",
    "created_date",
    "status",
    "assigned_team",
    "priority",
    "case_type",
    "customer_id",
)


def trace_cases(
    source: DataFrame,
    deliveries: DataFrame,
    sla_limits: Mapping[str, int] = SLA_LIMIT_HOURS,
) -> DataFrame:
    """Compare each case's latest export with its last delivered version, returning one row per ID in either system.

    `flow_status` is the first match among:

    - UNKEYED: the row has a null ID and cannot be traced.
    - NOT_DELIVERED and NOT_IN_SOURCE: the case exists in only one system.
    - OVERTAKEN: the latest export was delivered, but another version arrived after it.
    - UPDATE_LOST: the downstream system still has the case in its initial state.
    - ALTERED: the downstream system has a different version (see `changed_columns`).
    - REPEATED: the latest version was delivered more times than it was exported.
    - DELIVERED.

    `delivery_hours` is the time from case creation to first delivery. `breached` uses the source version when
    available; `breach_hidden` flags a breach that is not reflected downstream.
    """
    export = struct(
        *_COMPARED_FIELDS,
        coalesce(breaches_sla(sla_limits), lit(False)).alias("breached"),
    ).alias("export")
    combined = union_all(
        source.select("case_id", export),
        deliveries.select(
            "case_id", export, struct("received_at", "delivery_id").alias("arrival")
        ),
    )
    is_source_row = col("arrival").isNull()
    null_key_rows = combined.filter(~all_not_null("case_id")).select(
        *alias_columns(
            sent=when(is_source_row, col("export")),
            held=when(~is_source_row, col("export")),
        ),
        *alias_columns(
            sent_rows=is_source_row.cast("long"),
            held_rows=(~is_source_row).cast("long"),
        ),
    )
    source_version = col("sent")
    target_version = col("held")
    changed = changed_fields(source_version, target_version, _COMPARED_FIELDS)
    preferred_version = coalesce(source_version, target_version)
    status_conditions = {
        "UNKEYED": col("case_id").isNull(),
        "NOT_DELIVERED": target_version.isNull(),
        "NOT_IN_SOURCE": source_version.isNull(),
        "OVERTAKEN": (changed != "") & (col("latest.held_rows") > 0),
        "UPDATE_LOST": _is_initial_state(target_version)
        & ~_is_initial_state(source_version),
        "ALTERED": changed != "",
        "REPEATED": col("latest.held_rows") > col("latest.sent_rows"),
    }
    return union_all(
        _get_latest_versions(combined.filter(all_not_null("case_id"))), null_key_rows
    ).select(
        "case_id",
        *(
            preferred_version[name].alias(name)
            for name in ("assigned_team", "priority", "case_type")
        ),
        "sent_rows",
        "held_rows",
        *alias_columns(
            flow_status=first_matching_label(status_conditions, "DELIVERED"),
            changed_columns=nullif(changed, lit("")),
            delivery_hours=hours_between(
                source_version["created_date"], "first_arrival"
            ),
            breached=preferred_version["breached"],
            breach_hidden=all_not_null("case_id")
            & preferred_version["breached"]
            & ~coalesce(target_version["breached"], lit(False)),
        ),
    )


def _is_initial_state(export: Column) -> Column:
    return export["status"].eqNullSafe("In Progress") & export[
        "resolution_hours"
    ].eqNullSafe(0)


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Return each case's latest export (`sent`), that export with its row counts (`latest`) and last delivery (`held`)."""
    versions = df.groupBy("case_id", "export").agg(
        *alias_columns(
            sent_rows=count_if(col("arrival").isNull()), held_rows=count("arrival")
        ),
        *alias_columns(
            first_arrival=F.min("arrival.received_at"), last_arrival=F.max("arrival")
        ),
    )
    latest_sent = F.max(
        when(col("sent_rows") > 0, struct("export", "sent_rows", "held_rows"))
    )
    latest_delivered = F.max(
        when(col("held_rows") > 0, struct("last_arrival", "export"))
    )["export"]
    return versions.groupBy("case_id").agg(
        *alias_columns(
            latest=latest_sent,
            sent=latest_sent["export"],
            held=latest_delivered,
            first_arrival=F.min("first_arrival"),
        ),
        *alias_columns(sent_rows=F.sum("sent_rows"), held_rows=F.sum("held_rows")),
    )


def build_flow_scorecard(traced_cases: DataFrame) -> DataFrame:
    """Summarize case counts, breaches, hidden breaches and mean delivery time per team and flow status."""
    breach_count = count_if("breached")
    return traced_cases.groupBy("assigned_team", "flow_status").agg(
        *alias_columns(
            case_count=count("*"),
            breach_count=breach_count,
            breach_pct=percentage(breach_count, count("*"), 1, to_even=True),
            hidden_breaches=count_if("breach_hidden"),
            avg_delivery_hours=avg("delivery_hours"),
        )
    )


def compute_excess_breaches(traced_cases: DataFrame) -> DataFrame:
    """Compare actual and expected breaches per team and case type, sorted by descending excess.

    Expected breaches are adjusted for priority mix, since teams that handle urgent cases breach more often.
    """
    counts = traced_cases.groupBy("assigned_team", "case_type", "priority")
    counts = materialize_if_large(
        counts.agg(*alias_columns(cases=count("*"), breaches=count_if("breached")))
    )
    baseline_rates = counts.groupBy("priority").agg(
        (F.sum("breaches") / F.sum("cases")).alias("usual_rate")
    )
    expected_breaches = F.sum(col("cases") * col("usual_rate"))
    return (
        equijoin(counts, baseline_rates, "priority", null_safe=True)
        .groupBy("assigned_team", "case_type")
        .agg(
            *alias_columns(
                case_count=F.sum("cases"),
                breach_count=F.sum("breaches"),
                expected_breaches=expected_breaches,
                excess_breaches=F.sum("breaches") - expected_breaches,
            )
        )
        .orderBy(desc("excess_breaches"))
    )
