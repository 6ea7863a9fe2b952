"""Test helpers for comparing results and running reference SQL against an input directory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.tables import SCHEMAS

# Force the large-input code paths used on a cluster: intermediate results are materialized and hot keys are salted.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping(
    owner: object,
    name: str,
    when: Callable[..., bool] | None = None,
    afterwards: bool = False,
) -> Iterator:
    """Patch a function to raise `SimulatedCrash` instead of, or just after, calls whose arguments satisfy `when`."""
    original = getattr(owner, name)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if when and not when(*args, **kwargs):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, inject_crash):
        yield


@contextmanager
def side_by_side(
    request, compute: Callable[[str], object], test: Callable
) -> Iterator[dict[str, Future]]:
    """Run `compute` concurrently for the `name` parameter of each selected case of `test`.

    A single small query would leave most cores idle.
    """
    cases = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compute, name)
            for name in sorted({case.callspec.params["name"] for case in cases})
        }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns (all by default), preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table.column(name).to_pylist() for name in columns or table.column_names))
    )


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first. Floats only break ties, since rounding error can change their last digits."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows(result, *columns), key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in result.schema]
        for result in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
