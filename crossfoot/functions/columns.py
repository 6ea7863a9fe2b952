"""Helpers for aliasing columns, combining conditions and deriving labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name to a top-level column, even if the name contains dots."""
    return (
        col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def nan_to_null(df: DataFrame, column: str) -> Column:
    """Replace NaN with null in a column. Spark would otherwise sort NaN above every number."""
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        return nanvl(as_column(column), lit(None))
    return as_column(column)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def changed_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs; null if either is null."""
    return when(
        all_not_null(left, right),
        all_matching_labels(
            {name: ~left[name].eqNullSafe(right[name]) for name in fields}
        ),
    )
