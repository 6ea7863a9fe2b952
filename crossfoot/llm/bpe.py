"""Byte-pair encoding (BPE) and decoding, with merges driven by a pair occurrence index.

Each task collects the distinct words in its partition, one size-bounded block at a time, and builds an inverted
index from each pair of adjacent symbols to its positions. It then processes the applicable merges in rank order,
applying each one at all its positions at once and adding the newly formed pairs to the index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from crossfoot.llm.bpe_vocabulary import Vocabulary, split_before_whitespace
from crossfoot.llm.documents import sanitized_text, with_struct_fields
from crossfoot.llm.segments import (
    distinct,
    lengths_to_offsets,
    run_offsets,
    to_list_array,
)
from crossfoot.llm.tasks import slice_texts, configure_workers

# Bytes of text covered by one pair index. Each block incurs a fixed cost per distinct word and merge rank, and uses
# about ten times its size in memory.
BLOCK_BYTES = 14 << 20

_SENTINEL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column matching the tokenizers library's encoding, with no added tokens, truncation or padding.

    Special-token strings are encoded as those tokens. Null or empty text produces no tokens. When a pair overlaps
    itself, as in "aaa", the leftmost occurrence is merged. Texts of any length are encoded in full. Duplicate rows
    and rows with a null id each get a result. An existing `token_ids` column is overwritten, and empty input produces
    empty output. No shuffle is needed, and the result does not depend on partitioning.
    """
    configure_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, broadcast_vocab.value)

    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, including special tokens, matching the tokenizer's decoder.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and out-of-vocabulary ids are skipped,
    and a null or empty array decodes to an empty string.
    """
    configure_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.texts_of(token_ids)

    return docs.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF, so each task uses one Python worker instead of two."""
    configure_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in _encode_batches(batches, broadcast_vocab.value):
            yield pa.StructArray.from_arrays(
                [token_ids, broadcast_vocab.value.texts_of(token_ids)],
                ["token_ids", "decoded"],
            )

    return with_struct_fields(docs, round_trip_udf(sanitized_text()))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    block, buffered_bytes = [], 0
    for texts in (
        batch[row_slice] for batch in batches for row_slice in slice_texts(batch)
    ):
        block.append(split_before_whitespace(texts))
        if (buffered_bytes := buffered_bytes + texts.nbytes) >= BLOCK_BYTES:
            yield from _encode_block(block, vocabulary)
            block, buffered_bytes = [], 0
    if block:
        yield from _encode_block(block, vocabulary)


def _encode_block(
    block: list[pa.ListArray], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Yield token ids for texts that are already split into chunks, encoding each distinct chunk only once."""
    chunks = pc.dictionary_encode(
        pa.chunked_array([texts.values for texts in block])
    ).combine_chunks()
    symbols, word_offsets, chunk_offsets = vocabulary.spell(chunks.dictionary)
    merged_symbols = _PairIndex(symbols, word_offsets, vocabulary).merge_all()
    token_positions = np.flatnonzero(merged_symbols != _SENTINEL)
    tokens_by_chunk = to_list_array(
        merged_symbols[token_positions], np.searchsorted(token_positions, chunk_offsets)
    )

    for texts, start in zip(
        block, lengths_to_offsets([len(texts.values) for texts in block])
    ):
        tokens = tokens_by_chunk.take(chunks.indices.slice(start, len(texts.values)))
        yield pa.ListArray.from_arrays(
            tokens.offsets.take(texts.offsets), tokens.values
        )


class _PairIndex:
    """Words stored as doubly linked lists of symbols, with an index from merge rank to the positions of that pair.

    Entries are invalidated lazily: a position stays indexed after its pair changes, and `ranks` identifies stale entries.
    """

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.vocabulary = vocabulary
        # A single shared sentinel node precedes and follows every word.
        sentinel_pos = len(symbols)
        self.symbols = np.append(symbols, np.int32(_SENTINEL))
        self.following = np.minimum(
            np.arange(1, sentinel_pos + 2, dtype=np.int32), sentinel_pos
        )
        self.preceding = np.arange(-1, sentinel_pos, dtype=np.int32)
        self.following[word_offsets[1:] - 1] = self.preceding[word_offsets] = (
            sentinel_pos
        )
        self.ranks = np.full(sentinel_pos + 1, _SENTINEL, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, sentinel_pos, 1 << 19):
            self._enter(
                np.arange(start, min(start + (1 << 19), sentinel_pos), dtype=np.int32)
            )

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 wherever a symbol was merged into its left neighbour."""
        while self.active:
            rank = heapq.heappop(self.active)
            candidates = np.concatenate(self.positions.pop(rank))
            left = candidates[self.ranks[candidates] == rank]
            if len(left):
                self._merge(
                    self._without_overlaps(distinct(left)), self.vocabulary.merged[rank]
                )
        return self.symbols[:-1]

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, starting with the leftmost."""
        overlaps_previous = np.append(False, self.following[left[:-1]] == left[1:])
        if not overlaps_previous.any():
            return left
        indices = np.arange(len(left))
        return left[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _merge(self, left: np.ndarray, token_id: int) -> None:
        right = self.following[left]
        self.symbols[left] = token_id
        self.symbols[right] = self.ranks[right] = _SENTINEL
        self.following[left] = self.following[right]
        self.preceding[self.following[left]] = left
        self._enter(np.concatenate([self.preceding[left], left]))

    def _enter(self, left: np.ndarray) -> None:
        """Index the mergeable pairs that currently start at the given positions."""
        ranks = self.ranks[left] = self.vocabulary.rank_of(
            self.symbols[left], self.symbols[self.following[left]]
        )
        order = np.argsort(ranks)
        left, ranks = left[order], ranks[order]
        offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank == _SENTINEL:
                continue
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(left[start:end])
