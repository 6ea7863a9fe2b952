"""Job that validates tables against data-quality rules defined in a JSON file."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.operators.rule_suite import Rule, failing_rows
from crossfoot.primitives.joins import add_totals
from crossfoot.primitives.rows import union_with_label
from crossfoot.sources.files import Location, join_path
from crossfoot.sources.reports import write_report, write_reports
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import Tables

DEFAULT_RULES_FILE = resources.files(__package__) / "quality_rules.json"


def parse_rules_by_table(text: str) -> dict[str, list[Rule]]:
    """Parse a JSON array of objects with the fields of `Rule`, and group the rules by table."""
    rules = [Rule(**fields) for fields in json.loads(text)]
    if not rules or len({(rule.table, rule.name) for rule in rules}) < len(rules):
        raise ValueError(
            "A rules file needs at least one rule, and no two of one type for the same column"
        )
    return {
        table: [rule for rule in rules if rule.table == table]
        for table in sorted({rule.table for rule in rules})
    }


def quality_rule_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Validate the input tables against a rules file, write each table's failing rows, and return a scorecard."""
    output_dir = output_dir or new_scratch_path(spark, "rule_suite")
    tables = Tables(spark, data_dir)
    rules_by_table = parse_rules_by_table(
        (Location(spark, rules_file) if rules_file else DEFAULT_RULES_FILE).read_text()
    )
    failures = {
        table: failing_rows(tables.read(table), rules, tables.read)
        for table, rules in rules_by_table.items()
    }
    written = write_reports(failures, join_path(output_dir, "failing_rows"))
    scores = {
        table: _score_rules(tables.read(table), written[table], rules)
        for table, rules in rules_by_table.items()
    }
    return write_report(
        union_with_label("table_name", scores), output_dir, "quality_rule_suite"
    )


def _score_rules(
    checked_df: DataFrame, failing_df: DataFrame, rules: list[Rule]
) -> DataFrame:
    rule_aggs = []
    for rule in rules:
        fail_count = count_if(array_contains("failed_rules", rule.name))
        rule_aggs.append(
            struct(
                *alias_columns(
                    column_name=lit(rule.column),
                    rule_type=lit(rule.type),
                    rows_failed=fail_count,
                )
            )
        )
    scores = failing_df.agg(array(*rule_aggs).alias("rules")).select(inline("rules"))
    scores = add_totals(scores, checked_df.agg(count("*").alias("rows_checked")))
    return scores.select("column_name", "rule_type", "rows_checked", "rows_failed")
