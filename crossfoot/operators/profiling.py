"""Schema-agnostic profiling for flat tables. Each profile scans its table once, regardless of the column count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    desc,
    inline,
    lit,
    lower,
    stack,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from crossfoot.functions.columns import (
    as_column,
    alias_columns,
    all_not_null,
    nan_to_null,
)
from crossfoot.functions.dates import timestamp_ntz_lit
from crossfoot.functions.numbers import null_to_zero, percentage
from crossfoot.functions.tallies import ROW_COUNT_COLUMN, count_rows
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize_if_large

# Default category columns, in order of preference.
CATEGORY_COLUMNS = ("program_code", "case_type")


def profile_overview(df: DataFrame, domain_name: str, as_of: datetime) -> DataFrame:
    """Return one summary row with the domain name, run time (truncated to the minute) and row count."""
    run_at = timestamp_ntz_lit(as_of.replace(second=0, microsecond=0))
    return df.agg(
        *alias_columns(
            domain_name=lit(domain_name), run_at=run_at, record_count=count("*")
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values (null or NaN) for each column that has any, in schema order."""
    null_count_structs = [
        struct(
            *alias_columns(
                column_name=lit(name),
                null_count=count_rows(df, nan_to_null(df, name).isNull()),
            )
        )
        for name in df.drop(ROW_COUNT_COLUMN).columns
    ]
    return (
        df.agg(*alias_columns(total=count_rows(df), columns=array(*null_count_structs)))
        .select("total", inline("columns"))
        .filter("null_count > 0")
        .select(
            "column_name",
            "null_count",
            percentage("null_count", "total", 2, to_even=True).alias("null_pct"),
        )
    )


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return the `record_count` for each distinct value of a column, excluding null and NaN."""
    value = nan_to_null(df, column)
    return (
        df.filter(all_not_null(value))
        .groupBy(column)
        .agg(count_rows(df).alias("record_count"))
    )


def category_counts(df: DataFrame, column: str | None = None) -> DataFrame:
    """Count rows per category, most frequent first. `column` defaults to the program code or case type."""
    column = column or next(
        (name for name in CATEGORY_COLUMNS if name in df.columns), None
    )
    if column is None:
        raise ValueError(
            f"Name a category column: the table has none of {', '.join(CATEGORY_COLUMNS)}"
        )
    return (
        count_values(df, column)
        .withColumnRenamed(column, "category")
        .orderBy(desc("record_count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct, top-value and blank counts and the maximum string length for each column.

    The table is unpivoted to one row per cell, with one value column per data type to avoid casting to string.
    Partial aggregation before the shuffle makes low-cardinality columns very cheap to profile.
    """
    fields = df.schema.fields
    data_types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in fields)])
    )
    value_columns = ["text", *(f"slot_{index}" for index in range(1, len(data_types)))]

    def build_stack_row(position: int, field: StructField) -> list[Column]:
        values = (
            (
                as_column(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            )
            for data_type in data_types
        )
        return [lit(position), *values]

    stack_expr = stack(
        lit(len(fields)),
        *(
            expr
            for indexed_field in enumerate(fields)
            for expr in build_stack_row(*indexed_field)
        ),
    )
    value_counts = (
        df.select(stack_expr.alias("position", *value_columns))
        .groupBy("position", *value_columns)
        .agg(count("*").alias("copies"))
    )
    # Add a zero-count placeholder row per column so that an empty table still reports every column.
    placeholders = df.sparkSession.range(0, len(fields), numPartitions=1)
    placeholders = placeholders.select(
        *alias_columns(position=col("id").cast("int"), copies=lit(0))
    )

    frequency = col("copies")
    string_value = col("text")
    non_null_frequency = when(
        sum(all_not_null(name).cast("int") for name in value_columns) > 0, frequency
    )
    is_string = lit([field.dataType == StringType() for field in fields])[
        col("position")
    ]
    return (
        union_all(value_counts, placeholders)
        .groupBy("position")
        .agg(
            *alias_columns(
                column_name=lit(df.columns)[col("position")],
                row_count=F.sum(frequency),
                null_count=F.sum(frequency) - null_to_zero(F.sum(non_null_frequency)),
                distinct_count=count(non_null_frequency),
                top_value_count=null_to_zero(F.max(non_null_frequency)),
                blank_count=when(
                    is_string,
                    null_to_zero(F.sum(when(trim(string_value) == "", frequency))),
                ),
                max_length=F.max(char_length(string_value)),
                is_key=count(non_null_frequency) == F.sum(frequency),
            )
        )
        .drop("position")
    )


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find string values that differ from their most frequent variant only in case or surrounding spaces.

    Reports treat these variants as distinct, whereas a database that ignores case and trailing spaces merges them.
    """
    unpivoted = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .filter(all_not_null("value"))
    )
    variant_counts = materialize_if_large(
        unpivoted.groupBy("column_name", "value").agg(count("*").alias("record_count"))
    )
    variant_counts = variant_counts.withColumn("label", lower(trim("value")))
    most_frequent_value = F.min(struct(-col("record_count"), "value"))["value"]
    canonical_values = (
        variant_counts.groupBy("column_name", "label")
        .agg(
            *alias_columns(
                usual_value=most_frequent_value,
                usual_count=F.max("record_count"),
                ways=count("*"),
            )
        )
        .filter("ways > 1")
    )
    joined = variant_counts.join(canonical_values, ["column_name", "label"])
    return joined.filter("value != usual_value").drop("label", "ways")
