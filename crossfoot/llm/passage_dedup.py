"""Cross-document removal of exact and near-duplicate paragraphs with MinHash LSH.

By default a paragraph is a line. However, copied passages are often pasted mid-line or wrapped over several short
lines, where line-level matching would miss them. Spans shared with other texts are therefore also treated as
paragraphs, as are core passages, which occur in more texts than the surrounding words. All candidates are sketched,
bucketed by LSH banding, verified by exact Jaccard similarity, and clustered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    length,
    lit,
    struct,
    when,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import fingerprint, sanitized_text, join_document_results
from crossfoot.llm.frequencies import BLOCK_BYTES, TextBlock, Corpus
from crossfoot.llm.linking import (
    LshBanding,
    SparseVectors,
    assign_node_ids,
    cluster_nodes,
)
from crossfoot.llm.segments import (
    distinct,
    from_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from crossfoot.llm.tasks import slice_texts, eager_shuffle_cleanup
from crossfoot.llm.words import mix64, hash_multipliers, shingles, split_words
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.scratch import store

# Unrelated texts rarely share an n-gram of this many words, while similar paragraphs almost always do.
_ANCHOR_NGRAM_SIZE = 10

_PARAGRAPHS_SCHEMA = (
    "text_key binary, first_id long, start long, end long, words binary"
)
_MAX_WORD_OFFSET = 2**62


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    samples: int = 128,
    recall: float = 0.9999,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate similar paragraphs, keeping each cluster only in the first document that contains a member.

    Paragraphs of at least `min_words` words are linked if the Jaccard similarity of their shingles is at least
    `threshold`; a pair exactly at the threshold is found with probability `recall`. Tokenization ignores case and
    punctuation. The first document is the one with the lowest id, with ties broken by the lowest hash. Repeats
    within that document are kept. A later exact duplicate of a whole text of at least `min_words` words is emptied.

    Returns every row with its updated `text`, `n_removed_words`, `n_removed_chars` and `removed` (the `start` and
    `end` of each removed span, in code points of the original text). Nothing is removed from null, empty or short
    texts, and null becomes an empty string. Texts are never truncated. Duplicate rows and rows with a null id each
    get a result. Input columns named like an output column are overwritten, and empty input produces empty output.
    """
    banding = LshBanding.tuned(threshold, samples, recall)
    anchor_size = min(_ANCHOR_NGRAM_SIZE, min_words)
    with eager_shuffle_cleanup(docs.sparkSession):
        corpus = Corpus(docs, block_bytes)
        candidates = corpus.map_blocks(
            anchor_size,
            partial(
                _extract_candidate_passages, telling=anchor_size, min_words=min_words
            ),
            _PARAGRAPHS_SCHEMA,
        )
        paragraphs = store(candidates.withColumn("wording", fingerprint(col("words"))))
        distinct_paragraphs = paragraphs.select(
            "wording", col("words").alias("features")
        ).distinct()
        sketch_cols = {
            "size": length("features") / 4,
            "buckets": _lsh_buckets(col("features"), shingle_words, banding),
        }
        nodes = assign_node_ids(distinct_paragraphs.withColumns(sketch_cols))
        clusters = cluster_nodes(
            nodes, partial(_build_shingle_sets, size=shingle_words), threshold
        )
        removals = _find_spans_to_remove(
            corpus, paragraphs.drop("words"), clusters.select("wording", "group")
        )
    return join_document_results(
        docs,
        removals,
        lambda removal: _remove_spans(removal["spans"], min_words),
        rare=True,
    )


def _extract_candidate_passages(
    block: TextBlock, frequencies: np.ndarray, telling: int, min_words: int
) -> pa.Table:
    """Extract the lines, shared spans and core passages that are candidates for deduplication.

    A candidate has at least `min_words` words and shares an anchor n-gram of `telling` words with another text.
    """
    ngram_freqs = np.ones(len(block.words), np.int64)
    ngram_freqs[
        concat_ranges(block.word_offsets[:-1], np.diff(block.shingle_offsets))
    ] = frequencies
    line_offsets = np.append(0, np.flatnonzero(block.ends_line) + 1)
    lines = np.stack([line_offsets[:-1], line_offsets[1:]], axis=1)
    window_freqs = _window_frequency_bounds(
        ngram_freqs, block.word_offsets, telling, min_words
    )
    shared_spans = _find_shared_spans(
        window_freqs, line_offsets, block.word_offsets, min_words
    )
    spans = np.vstack(
        [lines, shared_spans, _find_core_passages(window_freqs, min_words)]
    )
    starts, ends = np.unique(spans[spans[:, 1] - spans[:, 0] >= min_words], axis=0).T
    shared_prefix_sums = lengths_to_offsets(ngram_freqs > 1)
    starts, ends = (
        bounds[shared_prefix_sums[ends - telling + 1] > shared_prefix_sums[starts]]
        for bounds in (starts, ends)
    )

    text_indices = np.searchsorted(block.word_offsets, starts, "right") - 1
    columns = {
        "text_key": block.text_keys.take(text_indices),
        "first_id": block.first_ids.take(text_indices),
        "start": starts - block.word_offsets[text_indices],
        "end": ends - block.word_offsets[text_indices],
        "words": to_binary_array(
            block.words[concat_ranges(starts, ends - starts)].astype(np.uint32),
            lengths_to_offsets(ends - starts),
        ),
    }
    return pa.table(columns)


def _window_frequency_bounds(
    ngram_freqs: np.ndarray, text_offsets: np.ndarray, telling: int, min_words: int
) -> np.ndarray:
    """Return an upper bound on the document frequency of the `min_words`-word window starting at each position.

    `ngram_freqs` is the document frequency of the anchor n-gram of `telling` words at each position. Windows that
    extend past the end of their text get a bound of 1.
    """
    window_freqs = _sliding_extremum(
        np.minimum,
        np.append(ngram_freqs, np.ones(min_words - telling, np.int64)),
        min_words - telling + 1,
    )
    tail_lengths = np.minimum(np.diff(text_offsets), min_words - 1)
    window_freqs[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = 1
    return window_freqs


def _find_core_passages(window_freqs: np.ndarray, min_words: int) -> np.ndarray:
    """Return the start and end of each passage whose document frequency is a local maximum.

    A quotation is too short to match its source paragraph, but it is a core passage in both texts.
    """
    offsets = run_offsets(window_freqs)
    deltas = np.diff(window_freqs[offsets[:-1]], prepend=1, append=1)
    return np.stack([offsets[:-1], offsets[1:] + min_words - 1], axis=1)[
        (deltas[:-1] > 0) & (deltas[1:] < 0)
    ]


def _find_shared_spans(
    window_freqs: np.ndarray,
    line_offsets: np.ndarray,
    text_offsets: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return the start and end of each paragraph within a span shared with other texts.

    Each word gets the maximum of `window_freqs` over the `min_words`-word windows covering it. A boundary is placed
    wherever that value at least doubles or halves, which also detects a common passage inside a text that is itself
    duplicated. Between boundaries, a span is split at line breaks that leave enough words on both sides.
    """
    max_freqs = _sliding_extremum(
        np.maximum, np.append(np.ones(min_words - 1, np.int64), window_freqs), min_words
    )
    is_change_point = np.maximum(max_freqs[1:], max_freqs[:-1]) >= 2 * np.minimum(
        max_freqs[1:], max_freqs[:-1]
    )
    boundaries = distinct(np.append(np.flatnonzero(is_change_point) + 1, text_offsets))
    splits = distinct(np.append(boundaries, line_offsets))
    boundary_distance = boundaries[np.searchsorted(boundaries, splits)] - splits
    splits = splits[
        (boundary_distance == 0)
        | ((boundary_distance >= min_words) & (np.diff(splits, prepend=0) >= min_words))
    ]
    return np.stack([splits[:-1], splits[1:]], axis=1)[max_freqs[splits[:-1]] > 1]


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `size` values by repeatedly doubling the window width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values


def _compute_shingles(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = from_binary_array(words, np.uint32)
    return shingles(mix64(hashes.astype(np.uint64) + 1), offsets, size)


def _lsh_buckets(words: Column, shingle_words: int, banding: LshBanding) -> Column:
    def compute_buckets(paragraphs: pa.Array) -> pa.Array:
        hashes, offsets = _compute_shingles(paragraphs, shingle_words)
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            for multiplier in hash_multipliers(banding.samples)
        ]
        return banding.buckets(np.stack(minhashes, axis=1))

    @arrow_udf("array<long>")
    def minhash_buckets(paragraphs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_buckets(paragraphs[batch])
                for batch in slice_texts(paragraphs, 1 << 18)
            ]
        )

    return minhash_buckets(words)


def _build_shingle_sets(words: pa.Array, size: int) -> SparseVectors:
    hashes, offsets = _compute_shingles(words, size)
    count_vectors = SparseVectors.summing(
        segment_ids(offsets), hashes, np.ones(len(hashes))
    )
    return count_vectors._replace(weights=np.ones(len(count_vectors.elements)))


def _find_spans_to_remove(
    corpus: Corpus, paragraphs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the word `spans` to remove from each affected `doc`. Relies on AQE to split skewed clusters."""
    clustered = store(paragraphs.join(clusters, "wording").drop("wording"))
    sort_key = struct(col("first_id").isNull(), "first_id", "text_key")
    representatives = store(
        clustered.groupBy("group").agg(F.min(sort_key)["text_key"].alias("keeper"))
    )
    duplicates = clustered.join(representatives, "group").filter("text_key != keeper")
    duplicates = duplicates.groupBy("text_key").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )
    affected = store(
        corpus.texts.join(duplicates, "text_key", "left").filter(
            "spans IS NOT NULL OR rows > 1"
        )
    )

    full_text_span = array(
        struct(*alias_columns(start=lit(0).cast("long"), end=lit(_MAX_WORD_OFFSET)))
    )
    spans = when(col("doc.doc_id").eqNullSafe(col("first_id")), col("spans")).otherwise(
        full_text_span
    )
    removals = skew_safe_join(corpus.members, affected, "text_key", "inner").select(
        "doc", spans.alias("spans")
    )
    return store(removals.filter("spans IS NOT NULL").distinct())


def _remove_spans(spans: Column, min_words: int) -> Column:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "removed": pa.list_(span_type)}
    )

    @arrow_udf(
        "text string, n_words long, removed array<struct<start: long, end: long>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batch_results = (
            _remove_spans_from_texts(
                texts[batch].to_pylist(), span_lists[batch].to_pylist(), min_words
            )
            for batch in slice_texts(texts)
        )
        return pa.concat_arrays([pa.array(rows, result_type) for rows in batch_results])

    text = sanitized_text()
    result = remove_spans_udf(when(spans.isNull(), "").otherwise(text), spans)
    new_text = when(spans.isNull(), text).otherwise(result["text"])
    n_removed_chars = (length(text) - length(new_text)).cast("long")
    return struct(
        *alias_columns(
            text=new_text,
            n_removed_words=result["n_words"],
            n_removed_chars=n_removed_chars,
            removed=result["removed"],
        )
    )


def _remove_spans_from_texts(
    texts: list[str], span_lists: list[list[dict] | None], min_words: int
) -> Iterator[dict]:
    words = split_words(texts)
    for text_index, (text, spans) in enumerate(zip(texts, span_lists)):
        word_slice = slice(*words.offsets[text_index : text_index + 2])
        # The gap before word i lies between ends[i] and starts[i].
        starts = np.append(
            words.starts[word_slice] - words.text_starts[text_index], len(text)
        )
        ends = np.append(0, words.ends[word_slice] - words.text_starts[text_index])
        merged = [
            (first, last)
            for first, last in _merge_spans(spans or [], len(starts) - 1)
            if last - first >= min_words
        ]
        removed = [
            _expand_span(text, ends[first], starts[first], ends[last], starts[last])
            for first, last in merged
        ]
        boundaries = [0, *(offset for span in removed for offset in span), len(text)]
        new_text = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield {
            "text": new_text,
            "n_words": sum(last - first for first, last in merged),
            "removed": removed,
        }


def _merge_spans(spans: list[dict], n_words: int) -> list[list[int]]:
    merged = []
    for span in spans:
        if not merged or span["start"] > merged[-1][1]:
            merged.append([span["start"], span["start"]])
        merged[-1][1] = max(merged[-1][1], min(span["end"], n_words))
    return merged


def _expand_span(
    text: str, gap_start: int, start: int, end: int, gap_end: int
) -> tuple[int, int]:
    """Expand a word span to include adjacent punctuation and trailing whitespace.

    Trailing line breaks are included only if the span starts at the beginning of a line.
    """
    leading_gap = text[gap_start:start]
    if gap_start == 0 or re.search(r"\s", leading_gap):
        start -= re.match(r"\S*", leading_gap[::-1]).end()
    whitespace_pattern = (
        r"\s*" if start == 0 or text[start - 1] == "\n" else r"[^\S\n]*"
    )
    return start, end + re.match(rf"\S*{whitespace_pattern}", text[end:gap_end]).end()
