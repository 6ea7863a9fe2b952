"""An inverted index with BM25 weights, searched by block-max WAND (Ding and Suel, 2011).

Blocks are ranges of entry ids shared by all terms. A query first sums the block maxima of its terms and prunes the
blocks that cannot reach the threshold. In the remaining blocks, its cursors advance from pivot to pivot. The
threshold is fixed, so these steps can be vectorized across all queries in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, log1p

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.segments import (
    run_start_mask,
    distinct,
    find_sorted,
    concat_ranges,
    run_offsets,
    slice_by_size,
    segment_sums,
)
from crossfoot.primitives.joins import skew_safe_join, add_totals
from crossfoot.sources.scratch import materialize

BLOCK_ENTRIES = 16

_CURSORS_AT_ONCE, _ROUNDING = 1 << 20, 1e-9


def bm25_postings(words: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Compute each term's normalized BM25 weight (`share`) per entry, given one (`entry`, `term`) row per occurrence.

    A query that contains all of an entry's terms scores 1, so a single threshold works for all entries.
    """
    term_freqs = materialize(words.groupBy("entry", "term").agg(count("*").alias("tf")))
    totals = term_freqs.agg(
        *alias_columns(n_entries=count_distinct("entry"), n_words=F.sum("tf"))
    )
    term_stats = add_totals(
        skew_safe_join(
            term_freqs, term_freqs.groupBy("term").agg(count("*").alias("df")), "term"
        ),
        totals,
    )

    tf = col("tf")
    df = col("df")
    n_entries = col("n_entries")
    entry_window = Window.partitionBy("entry")
    relative_length = F.sum(tf).over(entry_window) * n_entries / col("n_words")
    weight = (
        log1p((n_entries - df + 0.5) / (df + 0.5))
        * tf
        * (k1 + 1)
        / (tf + k1 * (1 - b + b * relative_length))
    )
    weighted = term_stats.withColumn("weight", weight)
    return weighted.select(
        "entry",
        "term",
        (col("weight") / F.sum("weight").over(entry_window)).alias("share"),
    )


class InvertedIndex:
    """An in-memory index of postings sorted by term and entry.

    A posting block is the part of one term's posting list that falls in one block. `stretches` holds the offsets of
    the posting blocks, and `term_stretches` holds each term's offset into them.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self.n_blocks = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        self.width = self.n_blocks * BLOCK_ENTRIES
        order = np.argsort(term_ids * self.width + entries)
        self.keys = (term_ids * self.width + entries)[order]
        self.entries = entries[order]
        self.shares = weights[order]
        self.stretches = run_offsets(self.keys // BLOCK_ENTRIES)
        self.block_maxima = np.maximum.reduceat(self.shares, self.stretches[:-1])
        self.blocks = self.entries[self.stretches[:-1]] // BLOCK_ENTRIES
        self.term_stretches = run_offsets(self.keys[self.stretches[:-1]] // self.width)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 if it is not indexed."""
        return find_sorted(self.terms, terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query id, entry, score) that reaches `threshold`, given parallel arrays of query and term ids."""
        query_ids, term_ids = np.divmod(
            distinct((query_ids * len(self.terms) + term_ids)[term_ids >= 0]),
            max(len(self.terms), 1),
        )
        block_counts = np.diff(self.term_stretches)[term_ids]
        offsets = run_offsets(query_ids)
        for batch in slice_by_size(
            segment_sums(block_counts, offsets) + self.n_blocks, _CURSORS_AT_ONCE
        ):
            pairs = slice(offsets[batch.start], offsets[batch.stop])
            posting_blocks = concat_ranges(
                self.term_stretches[term_ids[pairs]], block_counts[pairs]
            )
            query_block_keys = (
                np.repeat(
                    run_start_mask(query_ids[pairs]).cumsum(), block_counts[pairs]
                )
                * self.n_blocks
                + self.blocks[posting_blocks]
            )
            is_candidate = (
                np.bincount(query_block_keys, self.block_maxima[posting_blocks])[
                    query_block_keys
                ]
                >= threshold - _ROUNDING
            )
            cursor_query_ids = np.repeat(query_ids[pairs], block_counts[pairs])
            yield from self._traverse(
                cursor_query_ids[is_candidate],
                posting_blocks[is_candidate],
                threshold - _ROUNDING,
            )

    def _traverse(
        self, query_ids: np.ndarray, posting_blocks: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND independently for each (query, block) pair, with one cursor per query and posting block."""
        cursors = self.stretches[posting_blocks]
        while len(cursors):
            cursor_keys = query_ids * self.width + self.entries[cursors]
            order = np.argsort(cursor_keys)
            cursor_keys = cursor_keys[order]
            query_ids = query_ids[order]
            posting_blocks = posting_blocks[order]
            cursors = cursors[order]
            offsets = run_offsets(cursor_keys // BLOCK_ENTRIES)
            group_starts = offsets[:-1]
            group_sizes = np.diff(offsets)

            # The pivot is the first entry at which the cumulative score upper bound reaches the threshold.
            upper_bounds = np.append(0, np.cumsum(self.block_maxima[posting_blocks]))
            reaches_threshold = (
                upper_bounds[1:] - np.repeat(upper_bounds[group_starts], group_sizes)
                >= min_score
            )
            no_pivot = np.iinfo(np.int64).max
            pivot = np.repeat(
                np.minimum.reduceat(
                    np.where(reaches_threshold, cursor_keys, no_pivot), group_starts
                ),
                group_sizes,
            )

            is_scored = (cursor_keys == pivot) & (
                np.repeat(cursor_keys[group_starts], group_sizes) == pivot
            )
            scored_offsets = run_offsets(cursor_keys[is_scored])
            scores = segment_sums(self.shares[cursors[is_scored]], scored_offsets)
            hits = np.divmod(
                cursor_keys[is_scored][scored_offsets[:-1]][scores >= min_score],
                self.width,
            )
            yield from zip(
                hits[0].tolist(), hits[1].tolist(), scores[scores >= min_score].tolist()
            )

            is_before_pivot = (cursor_keys < pivot) & (pivot != no_pivot)
            cursors[is_before_pivot] = np.searchsorted(
                self.keys,
                self.keys[cursors[is_before_pivot]]
                + (pivot - cursor_keys)[is_before_pivot],
            )
            cursors[is_scored] += 1
            is_active = (pivot != no_pivot) & (
                cursors < self.stretches[posting_blocks + 1]
            )
            query_ids = query_ids[is_active]
            posting_blocks = posting_blocks[is_active]
            cursors = cursors[is_active]
