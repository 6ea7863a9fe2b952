"""Skew-safe joins. A table is broadcast only if it passes a size check; otherwise hot keys are salted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crossfoot.functions.columns import all_of, as_column
from crossfoot.functions.tallies import count_rows, is_pre_aggregated
from crossfoot.session import get_shuffle_partitions
from crossfoot.sources.scratch import (
    estimate_size_bytes,
    is_broadcastable,
    materialize_if_large,
)

# Sample size for hot key detection: target bytes per shuffle partition, and minimum sampling fraction.
_PROBE_BYTES_PER_TASK = 10_000
_LEAST_PROBE_SHARE = 0.001

# A key with fewer occurrences than this may only appear hot because of sampling noise.
_MIN_HOT_KEY_SAMPLES = 20


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def equijoin(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join on identically named keys, for inputs with few rows per key.

    `null_safe` lets null keys match each other, and `where` is an additional join condition.
    """
    right_aliases = {key: f"_their_{key}" for key in _as_key_list(on)}
    key_pairs = [(col(key), col(alias)) for key, alias in right_aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(
        table.withColumnsRenamed(right_aliases), all_of(conditions), how
    ).drop(*right_aliases.values())


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an `equijoin` that tolerates arbitrary key skew in `rows`.

    If `table` is within Spark's broadcast threshold, it is broadcast to avoid shuffling `rows`. Otherwise each
    hot key is salted across several tasks, and the matching rows of `table` are replicated to each of them.
    Adaptive query execution (AQE) is not sufficient here: it detects skew by compressed size, to which exact
    duplicates add almost nothing, and it does not split a join against an aggregate.

    `keys_like` is a DataFrame with the same keys as `rows` that is cheaper to size and scan, or is pre-aggregated.
    """
    keys = _as_key_list(on)
    key_source = rows if keys_like is None else keys_like
    join = partial(equijoin, how=how, null_safe=null_safe, where=where)
    if is_broadcastable(rows if is_pre_aggregated(key_source) else key_source):
        return join(rows, table, keys)
    if is_broadcastable(table):
        return join(rows, broadcast(table), keys)

    key_hash = join_key_hash(rows, table, keys)
    hot_keys = _find_hot_keys(key_source, key_hash)
    if hot_keys is None:
        return join(rows, table, keys)
    return join(*_add_salt(rows, table, key_hash, hot_keys), [*keys, "_salt"]).drop(
        "_salt"
    )


def join_key_hash(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> Column:
    """Hash the join keys after casting to a common type, since equal values of different types hash differently."""
    common_schema = (
        left.select(_as_key_list(on)).union(right.select(_as_key_list(on))).schema
    )
    return xxhash64(*(col(field.name).cast(field.dataType) for field in common_schema))


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hash and salt count (`_ways`) of each key larger than half an average partition, or None if none is.

    The result always has fewer than twice as many rows as there are shuffle partitions. Unless `rows` is
    pre-aggregated, keys are detected from a sample, which affects only load balancing and never the join result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(
        max(
            num_partitions * _PROBE_BYTES_PER_TASK / (estimate_size_bytes(rows) + 1),
            _LEAST_PROBE_SHARE,
        ),
        1.0,
    )
    sampled = (
        rows if is_pre_aggregated(rows) else rows.sample(fraction=fraction, seed=0)
    )
    key_counts = sampled.groupBy(key_hash.alias("_hot_key")).agg(
        count_rows(rows).alias("count")
    )
    # Keep the total non-nullable; otherwise Spark infers a filter from it and scans the input twice.
    num_salts = ceil(2 * num_partitions * col("count") / coalesce("total", lit(1)))
    hot_keys = (
        add_totals(key_counts, key_counts.agg(F.sum("count").alias("total")))
        .filter(col("count") >= _MIN_HOT_KEY_SAMPLES)
        .select("_hot_key", num_salts.cast("int").alias("_ways"))
        .filter("_ways > 1")
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _add_salt(
    rows: DataFrame, table: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each row of `rows`, and replicate each row of `table` for every salt value of its key."""
    num_salts = coalesce("_ways", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop(*hot_keys.columns)

    # Column values spread a key's rows within one file, and the input partition ID separates exact duplicates.
    # Unlike a random salt, both are deterministic across task retries.
    hashable_cols = [
        as_column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(
        num_salts > 1, pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    ).otherwise(0)
    return with_salt(rows, salt), with_salt(
        table, explode(sequence(lit(0), num_salts - 1))
    )


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    flag_col: str,
    **options: object,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `table`. Options are passed to `skew_safe_join`."""
    distinct_keys = materialize_if_large(
        table.select(_as_key_list(on)).distinct()
    ).withColumn(flag_col, lit(True))
    return skew_safe_join(rows, distinct_keys, on, **options).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, treating nulls as equal. The result may contain false positives.

    Only 64-bit key hashes are counted, which avoids grouping wide rows in the common case of unique keys.
    Hash collisions can add extra rows, so callers must still group by the actual keys.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize_if_large(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return skew_safe_join(hashed, duplicate_hashes, "_hash", "left_semi").drop("_hash")


def add_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery instead of a join."""
    totals_subquery = totals.select(struct("*")).scalar()
    return (
        rows.withColumn("_totals", totals_subquery)
        .select("*", "_totals.*")
        .drop("_totals")
    )
