"""Filter a large history table by a day's keys in a single scan, without shuffling the history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.functions.numbers import null_to_zero
from crossfoot.primitives.joins import join_key_hash, skew_safe_join
from crossfoot.sources.scratch import is_broadcastable, materialize_if_large

# The Bloom filter is broadcast, so its size is capped. The cap fits 268 million keys at two bytes each; beyond
# that the false positive rate rises, which costs time but does not affect results.
MAX_PREFILTER_BYTES = 512 << 20

_BYTES_PER_KEY = 2
_BITS_SET_PER_KEY = 4
_PAGE_WORDS = 32


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df` (null-safe), with a false positive rate below 1%.

    Callers aggregate the result and then apply an exact join. `keys_df` is read twice, so it should be materialized.
    """
    return df.join(*_build_prefilter(df, keys_df, on), "left_semi")


def split_by_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that pass `prefilter_by_keys` and the rows that do not."""
    prefilter = _build_prefilter(df, keys_df, on)
    return df.join(*prefilter, "left_semi"), df.join(*prefilter, "left_anti")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows of `df` whose key is in `keys_df`, using null-safe equality."""
    return skew_safe_join(
        materialize_if_large(prefilter_by_keys(df, keys_df, on)),
        keys_df.select(*on),
        on,
        "left_semi",
        null_safe=True,
    )


def _build_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast table and join condition for the prefilter.

    If the key hashes are too large to broadcast, they are packed into a blocked Bloom filter (one word per block).
    """
    key_hash = join_key_hash(df, keys_df, on)
    hashes_df = keys_df.select(key_hash.alias("_sieve_hash"))
    if is_broadcastable(hashes_df):
        return broadcast(hashes_df), key_hash == col("_sieve_hash")

    num_pages = (
        min(keys_df.count() * _BYTES_PER_KEY, MAX_PREFILTER_BYTES - 1)
        // (8 * _PAGE_WORDS)
        + 1
    )
    page, word, bitmask = _bloom_filter_address(col("_sieve_hash"), num_pages)
    words_df = hashes_df.groupBy(*alias_columns(_sieve_page=page, word=word)).agg(
        bit_or(bitmask).alias("bits")
    )
    sparse_words = map_from_entries(collect_list(struct("word", "bits")))
    dense_words = transform(
        sequence(lit(0), lit(_PAGE_WORDS - 1)), lambda i: null_to_zero(col("filled")[i])
    )
    bloom_df = (
        words_df.groupBy("_sieve_page")
        .agg(sparse_words.alias("filled"))
        .select("_sieve_page", dense_words.alias("_sieve_words"))
    )

    page, word, bitmask = _bloom_filter_address(key_hash, num_pages)
    might_contain = (page == col("_sieve_page")) & (
        col("_sieve_words")[word].bitwiseAND(bitmask) == bitmask
    )
    return broadcast(bloom_df), might_contain


def _bloom_filter_address(
    key_hash: Column, num_pages: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page and bitmask, each from different bits of the hash."""

    def extract_index(bit_offset: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, bit_offset) % modulus).cast("int")

    bitmasks = (
        call_function("shiftleft", lit(1).cast("long"), extract_index(6 * n, 64))
        for n in range(_BITS_SET_PER_KEY)
    )
    return (
        extract_index(30, num_pages),
        extract_index(24, _PAGE_WORDS),
        reduce(Column.bitwiseOR, bitmasks),
    )
