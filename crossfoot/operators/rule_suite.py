"""Declarative data quality rules that can be applied to any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, size, when

from crossfoot.functions.columns import as_column
from crossfoot.primitives.joins import flag_matches

RULE_TYPES = ("not_null", "unique", "references", "allowed")


@dataclass(frozen=True)
class Rule:
    """A data quality constraint on a single column.

    - `not_null` rejects nulls. An empty string is not null.
    - `unique` rejects every row with a duplicated value, treating nulls as equal.
    - `references` rejects nulls and values missing from the column of the same name in the `parent` table.
    - `allowed` rejects nulls and values not in `values`.
    """

    table: str
    column: str
    type: str
    parent: str | None = None
    values: Sequence[object] = ()

    def __post_init__(self) -> None:
        if self.type not in RULE_TYPES:
            raise ValueError(
                f"The type of a rule is one of {', '.join(RULE_TYPES)}, not {self.type!r}"
            )
        if (self.type == "references") != bool(self.parent) or (
            self.type == "allowed"
        ) != bool(self.values):
            raise ValueError(
                f"A rule has a parent exactly if it references, and values exactly if it allows: {self}"
            )

    @property
    def name(self) -> str:
        """The rule's identifier within its table."""
        return f"{self.column}:{self.type}"


def failing_rows(
    df: DataFrame, rules: Sequence[Rule], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the rows that violate any rule, listing the rule names in `failed_rules`. `read_table` loads a parent table.

    Violations are computed from the rule's column alone, so only the invalid values are joined back to the full rows.
    """
    flagged, failure_labels = df, []
    for index, rule in enumerate(rules):
        value = as_column(rule.column)
        if rule.type in ("not_null", "allowed"):
            is_invalid = (
                value.isNull() | ~value.isin(*rule.values)
                if rule.values
                else value.isNull()
            )
        else:
            flag_column = f"_fails_{index}"
            flagged = flag_matches(
                flagged,
                _find_violations(df, rule, read_table),
                rule.column,
                flag_column,
                null_safe=True,
                keys_like=df,
            )
            is_invalid = col(flag_column)
        failure_labels.append(when(is_invalid, rule.name))
    failed_rules = array_compact(array(*failure_labels)).alias("failed_rules")
    return flagged.select(*map(as_column, df.columns), failed_rules).filter(
        size("failed_rules") > 0
    )


def _find_violations(
    df: DataFrame, rule: Rule, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    value_counts = df.groupBy(rule.column).agg(count("*").alias("_uses"))
    if rule.type == "unique":
        return value_counts.filter("_uses > 1")
    return value_counts.join(
        read_table(rule.parent).select(rule.column).distinct(), rule.column, "left_anti"
    )
