"""Compute the document frequency (number of distinct texts) of every word shingle in a corpus.

Texts are converted to word hashes and partitioned into blocks of bounded size. Each block counts its own shingles
and sends the counts to shards chosen by shingle hash. Each shard sums the counts and returns the totals to every
block in request order. Rows carry packed arrays, so each hop shuffles about seven bytes per word.

With very many blocks, counts are aggregated over multiple hops, as in a butterfly network: a shard sums the counts
from a few thousand senders and forwards the partial sums to the next level of shards. This keeps arrays long and
limits each shard's fan-in to a few thousand senders, even for a shingle that occurs in every text. Block and shard
assignment depends only on content, so a retried task produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import fingerprint, document_key, sanitized_text
from crossfoot.llm.segments import (
    run_start_mask,
    from_binary_array,
    segment_ids,
    run_offsets,
    segment_sums,
    to_binary_array,
)
from crossfoot.llm.tasks import slice_texts, configure_workers
from crossfoot.llm.words import mix64, shingles, split_words
from crossfoot.sources.scratch import materialize

# Average amount of text per block.
BLOCK_BYTES = 3 << 20

# Maximum fan-out and fan-in of a block or shard. Two hops are enough for 50 TB of text.
MAX_FAN_OUT = 4096

# The first-hop shard represents a hash's high bits, so only the low 48 bits are sent.
_PACKED_HASH_DTYPE = np.dtype([("low", "<u4"), ("middle", "<u2")])

_WORDS_SCHEMA = "block long, text_key binary, doc_id long, words binary"
_REQUEST_SCHEMA = "shard long, asker long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, counts binary"


class TextBlock(NamedTuple):
    """Some distinct texts, each with at least one word, and their shingles in reading order."""

    text_keys: pa.Array
    first_ids: pa.Array
    words: np.ndarray
    ends_line: np.ndarray
    word_offsets: np.ndarray
    shingles: np.ndarray
    shingle_offsets: np.ndarray


class Corpus:
    """Documents grouped by exact-duplicate text.

    `members` has the `doc` and `text_key` of each input row. `texts` has one row per `text_key`, with `first_id`
    (the smallest id with that text) and `rows` (its row count). Both are materialized.
    """

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        configure_workers(docs_df.sparkSession)
        self._docs = docs_df.select(document_key(), sanitized_text().alias("text"))
        self._docs = self._docs.withColumn("text_key", fingerprint(col("text")))
        members_df = materialize(
            self._docs.select("doc", "text_key", octet_length("text").alias("bytes"))
        )
        texts_df = members_df.groupBy("text_key").agg(
            *alias_columns(first_id=F.min("doc.doc_id"), rows=F.count("*"))
        )
        self.members = members_df.drop("bytes")
        self.texts = materialize(texts_df)
        self.n_texts = self.texts.count()
        self._n_blocks = (
            members_df.agg(F.sum("bytes")).first()[0] or 0
        ) // block_bytes + 1

    def map_blocks(
        self, size: int, func: Callable[[TextBlock, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Call `func` with each block and the corpus-wide document frequencies of its shingles of `size` words."""
        num_hops = next(
            num_hops for num_hops in count(1) if MAX_FAN_OUT**num_hops >= self._n_blocks
        )
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**num_hops >= self._n_blocks
        )

        def build_requests(rows: pa.Table) -> pa.Table:
            return _build_count_requests(
                rows["block"][0],
                *_local_document_frequencies(_build_block(rows, size)),
                fan_out,
                hop=0,
            )

        def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _build_block(rows, size)
            return func(
                block,
                _collect_response_counts(responses)[
                    np.unique(block.shingles, return_inverse=True)[1]
                ],
            )

        blocks = self._words().groupBy("block")
        responses_df = _resolve_count_requests(
            blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), fan_out, 1, num_hops
        )
        return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
            process_block, schema
        )

    def _words(self) -> DataFrame:
        """Return each document's words, plus a marker row (null words) assigning each text to its first document's block.

        The document id salts the block key, so duplicates of a text are spread across all blocks.
        """

        def assign_block(id_col: str) -> Column:
            return pmod(xxhash64(id_col, "text_key"), lit(self._n_blocks)).alias(
                "block"
            )

        texts_df = self._docs.select(
            assign_block("doc.doc_id"), "text_key", "doc.doc_id", "text"
        )
        markers_df = self.texts.select(
            assign_block("first_id"), "text_key", "first_id", lit(None)
        )
        return texts_df.mapInArrow(_hash_words, _WORDS_SCHEMA).union(markers_df)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with one 32-bit hash per word, using the lowest bit as an end-of-line flag."""
    for batch in map(_deduplicate_batch, batches):
        for rows in (batch[batch_slice] for batch_slice in slice_texts(batch["text"])):
            words = split_words(rows["text"].to_pylist())
            packed = (words.hashes.astype(np.uint32) << 1) | words.ends_line()
            yield rows.drop_columns("text").append_column(
                "words", to_binary_array(packed, words.offsets)
            )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    index_by_key = {
        key: i
        for i, key in enumerate(
            zip(batch["block"].to_pylist(), batch["text_key"].to_pylist())
        )
    }
    return (
        batch
        if len(index_by_key) == batch.num_rows
        else batch.take(list(index_by_key.values()))
    )


def _build_block(rows: pa.Table, size: int) -> TextBlock:
    markers = rows.filter(rows["words"].is_null())
    word_rows = rows.filter(pc.greater(pc.binary_length(rows["words"]), 0))
    markers = markers.filter(
        pc.is_in(markers["text_key"], word_rows["text_key"])
    ).sort_by("text_key")
    packed, offsets = from_binary_array(
        word_rows["words"].take(
            pc.index_in(markers["text_key"], word_rows["text_key"])
        ),
        np.uint32,
    )
    words = mix64((packed | 1).astype(np.uint64))
    text_keys = markers["text_key"].combine_chunks()
    first_ids = markers["doc_id"].combine_chunks()
    return TextBlock(
        text_keys,
        first_ids,
        words,
        (packed & 1).astype(bool),
        offsets,
        *shingles(words, offsets, size),
    )


def _local_document_frequencies(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and the number of its texts that contain each."""
    order = np.argsort(block.shingles, kind="stable")
    sorted_hashes = block.shingles[order]
    group_offsets = run_offsets(sorted_hashes)
    return sorted_hashes[group_offsets[:-1]], segment_sums(
        run_start_mask(sorted_hashes)
        | run_start_mask(segment_ids(block.shingle_offsets)[order]),
        group_offsets,
    )


def _build_count_requests(
    asker: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, fan_out: int, hop: int
) -> pa.Table:
    """Route sorted hashes and their counts to shards. Each hop replaces one base-`fan_out` digit of the sender's id."""
    high_bits, num_ranges = (
        (hashes >> 16, fan_out**hop) if hop else (hashes >> 32, fan_out)
    )
    digits = (high_bits * np.uint64(num_ranges) >> 32).astype(np.int64) % fan_out
    place_value = fan_out**hop
    offsets = run_offsets(digits)
    packed_hashes = np.empty(len(hashes), _PACKED_HASH_DTYPE)
    packed_hashes["low"], packed_hashes["middle"] = hashes, hashes >> 32
    columns = {
        "shard": asker.as_py()
        + (digits[offsets[:-1]] - asker.as_py() // place_value % fan_out) * place_value,
        "asker": pa.repeat(asker, len(offsets) - 1),
        "hashes": to_binary_array(packed_hashes, offsets),
        "counts": to_binary_array(counts.astype(np.uint32), offsets),
    }
    return pa.table(columns)


def _resolve_count_requests(
    requests_df: DataFrame, fan_out: int, hop: int, num_hops: int
) -> DataFrame:
    """Return the corpus-wide counts for each request row, given that `hop` of `num_hops` hops are complete."""

    def forward_requests(rows: pa.Table) -> pa.Table:
        hashes, totals, _ = _sum_counts_by_hash(rows)
        return _build_count_requests(rows["shard"][0], hashes, totals, fan_out, hop)

    def build_responses(rows: pa.Table) -> pa.Table:
        _, totals, inverse_indices = _sum_counts_by_hash(rows)
        return _build_count_responses(rows, totals[inverse_indices])

    def relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_count_responses(
            rows, _collect_response_counts(responses)[_sum_counts_by_hash(rows)[2]]
        )

    shards = requests_df.groupBy("shard")
    if hop == num_hops:
        return shards.applyInArrow(build_responses, _RESPONSE_SCHEMA)
    next_hop_responses_df = _resolve_count_requests(
        shards.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        fan_out,
        hop + 1,
        num_hops,
    )
    return shards.cogroup(next_hop_responses_df.groupBy("asker")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _sum_counts_by_hash(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their total counts, and the index of each requested hash among them."""
    packed_hashes = from_binary_array(requests["hashes"], _PACKED_HASH_DTYPE)[0]
    counts = from_binary_array(requests["counts"], np.uint32)[0]
    hashes, inverse_indices = np.unique(
        (packed_hashes["middle"].astype(np.uint64) << 32) | packed_hashes["low"],
        return_inverse=True,
    )
    return (
        hashes,
        np.minimum(
            np.bincount(inverse_indices, counts), np.iinfo(np.uint32).max
        ).astype(np.uint32),
        inverse_indices,
    )


def _build_count_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = from_binary_array(requests["counts"], np.uint32)[1]
    return requests.select(["asker", "shard"]).append_column(
        "counts", to_binary_array(totals, offsets)
    )


def _collect_response_counts(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one requester, in the order of its hashes."""
    return from_binary_array(responses.sort_by("shard")["counts"], np.uint32)[0]
