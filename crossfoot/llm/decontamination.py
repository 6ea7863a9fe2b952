"""Detect training documents that contain benchmark items.

Items are indexed by their word n-grams, and each text is run as a query. An item is retrieved when the text reaches
a lower bound on the score of any leak of that item, so retrieval has no false negatives. Each candidate is then
verified by comparing its question and answer with the context around each passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import document_key, sanitized_text, join_document_results
from crossfoot.llm.retrieval import InvertedIndex, bm25_postings
from crossfoot.llm.segments import (
    run_start_mask,
    distinct,
    find_sorted,
    from_list_array,
    segment_ids,
    concat_ranges,
    to_list_array,
)
from crossfoot.llm.tasks import slice_texts, configure_workers
from crossfoot.llm.words import (
    coverage_mask,
    hash_rows,
    shingles,
    split_words,
    sliding_windows,
)
from crossfoot.sources.scratch import materialize

# Passage length and stride, in words.
PASSAGE_WORDS, PASSAGE_STRIDE = 128, 96

# The index is broadcast and takes up to about 90 bytes per word. Larger benchmarks are searched in multiple passes.
MAX_INDEX_WORDS = 2_000_000

# Thresholds are lowered by this fraction so that rounding errors cannot drop a borderline leak.
_SCORE_TOLERANCE = 1e-6

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "passage_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item word overlaps if it is part of an n-gram of `run_words` words that also occurs in the context around a
    passage. An item matches if any of the following holds:

    - The question overlap reaches `min_overlap`, and at least `min_words` words of the whole item overlap.
    - The answer alone meets both thresholds.
    - The text contains `sure_run_words` consecutive words of the item, regardless of the item's length.
    """

    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    sure_run_words: int = 13

    @property
    def term_words(self) -> int:
        """Indexed n-gram size. Every leak has such an n-gram, as the question or answer supplies half of `min_words`."""
        return max(
            min(self.run_words, self.sure_run_words, math.ceil(self.min_words / 2)), 1
        )


def split_answers(items_df: DataFrame) -> DataFrame:
    """Split each item's `text` into an `answer` (the last sentence) and a `question` (the rest)."""
    question = regexp_extract(sanitized_text(), r"(?s)^.*[.!?:](?=\s+\S)|^.*", 0)
    return items_df.select(
        "item_id",
        *alias_columns(
            question=question, answer=substr(sanitized_text(), F.length(question) + 1)
        ),
    )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array listing the benchmark items found in each document.

    `items_df` needs an integer `item_id`, a `question` and an `answer`. Each leak has the `item_id`, the
    `question_overlap` and `answer_overlap` (0 to 1; null for a part with no words), the word offset of the best
    passage (the earliest on ties), and a `score`: the BM25 score of that passage's context as a fraction of the
    item's own score. Matching ignores case, punctuation and line breaks. All matched items are listed, ordered by
    id; duplicate items count once.

    Null and empty texts are never flagged, and nothing is flagged if there are no items. Items shorter than
    `min_words` words are indistinguishable from chance matches and flag nothing. Texts are never truncated.
    Duplicate rows and rows with a null id each get a result. Existing columns named like a result column are
    replaced, and empty input gives empty output.
    """
    configure_workers(docs_df.sparkSession)
    items_df = _tokenize_items(items_df)
    postings_df = materialize(
        bm25_postings(_explode_ngrams(items_df, criteria.term_words))
    )
    num_passes = (
        items_df.agg(F.sum(F.size("words"))).first()[0] or 0
    ) // max_index_words + 1

    leak_dfs = []
    for pass_index in range(num_passes):
        pass_items_df = items_df.where(
            pmod(xxhash64("item"), lit(num_passes)) == pass_index
        )
        pass_postings_df = postings_df.where(
            pmod(xxhash64("entry"), lit(num_passes)) == pass_index
        )
        searcher = _BenchmarkSearcher(
            pass_items_df.toArrow(), pass_postings_df.toArrow(), criteria
        )
        leak_dfs.append(_search_documents(docs_df, searcher))
    leaks_df = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("doc")
        .agg(array_sort(collect_set("leak")).alias("leaks"))
    )

    def build_results(row: Column) -> Column:
        return struct(
            *alias_columns(
                contaminated=row.isNotNull(), leaks=coalesce(row["leaks"], array())
            )
        )

    return join_document_results(
        docs_df, materialize(leaks_df), build_results, rare=True
    )


def _tokenize_items(items_df: DataFrame) -> DataFrame:
    """Return distinct items with a surrogate key (`item`), word hashes (`words`) and question length (`asking`)."""

    @arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        word_batches = (
            split_words(texts[batch_slice].to_pylist())
            for batch_slice in slice_texts(texts)
        )
        return pa.concat_arrays(
            [
                to_list_array(words.hashes.view(np.int64), words.offsets)
                for words in word_batches
            ]
        )

    question, answer = (
        hash_words(sanitized_text(column)) for column in ("question", "answer")
    )
    item_columns = alias_columns(
        item_id=col("item_id").cast("long"),
        words=concat(question, answer),
        asking=F.size(question),
    )
    return materialize(
        items_df.select(*item_columns)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )


def _explode_ngrams(items_df: DataFrame, size: int) -> DataFrame:
    """Return one row per n-gram of `size` words, with its item as `entry`. N-grams may span question and answer."""

    @arrow_udf("array<long>")
    def hash_ngrams(word_lists: pa.Array) -> pa.Array:
        words, offsets = from_list_array(word_lists)
        hashes, offsets = shingles(words.view(np.uint64), offsets, size)
        return to_list_array(hashes.view(np.int64), offsets)

    return items_df.select(
        col("item").alias("entry"), explode(hash_ngrams("words")).alias("term")
    )


def _search_documents(docs_df: DataFrame, searcher: _BenchmarkSearcher) -> DataFrame:
    broadcast_searcher = docs_df.sparkSession.sparkContext.broadcast(searcher)

    @arrow_udf(from_arrow_type(pa.list_(_LEAK_TYPE)))
    def find_leaks(texts: pa.Array) -> pa.Array:
        leaks_per_text = [
            leaks
            for batch_slice in slice_texts(texts)
            for leaks in broadcast_searcher.value.leaks(texts[batch_slice].to_pylist())
        ]
        return pa.array(leaks_per_text, pa.list_(_LEAK_TYPE))

    searched_df = docs_df.select(
        document_key(), find_leaks(sanitized_text()).alias("leaks")
    )
    leaks_df = materialize(
        searched_df.select("doc", explode_outer("leaks").alias("leak")).where(
            "leak IS NOT NULL"
        )
    )
    broadcast_searcher.destroy()
    return leaks_df


class _BenchmarkSearcher:
    """Searches texts for a subset of items, using an index whose weights are scaled so each item's threshold is 1."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, criteria: ContaminationCriteria
    ):
        items = items.sort_by("item")
        self.criteria = criteria
        self.item_ids = items["item_id"].to_pylist()
        self.asking = items["asking"].to_numpy()
        words, self.word_offsets = from_list_array(items["words"])
        self.words = words.view(np.uint64)
        item_indices = np.searchsorted(items["item"], postings["entry"])
        terms = postings["term"].to_numpy().view(np.uint64)
        order = np.lexsort((terms, item_indices))
        item_indices = item_indices[order]
        terms = terms[order]
        self.shares = postings["share"].to_numpy()[order]
        self.thresholds = self._least_scores() * (1 - _SCORE_TOLERANCE)
        self.index = InvertedIndex(
            terms,
            item_indices,
            np.minimum(self.shares / self.thresholds[item_indices], 1),
        )
        self.terms = self.index.term_numbers(terms)
        self.term_offsets = np.searchsorted(item_indices, np.arange(items.num_rows + 1))

    def _least_scores(self) -> np.ndarray:
        """Return a lower bound on each item's leak scores. A repeated n-gram's weight is split across occurrences."""
        terms, offsets = shingles(
            self.words, self.word_offsets, self.criteria.term_words
        )
        order = np.lexsort((terms, segment_ids(offsets)))
        posting_ids = (
            run_start_mask(segment_ids(offsets)) | run_start_mask(terms[order])
        ).cumsum() - 1
        weights = np.empty(len(terms))
        weights[order] = (self.shares / np.bincount(posting_ids))[posting_ids]
        items = zip(
            np.split(weights, offsets[1:-1]),
            self.asking,
            np.diff(self.word_offsets) - self.asking,
        )
        return np.array([_score_lower_bound(*item, self.criteria) for item in items])

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """Return the verified leaks for each text."""
        words = split_words(texts)
        hashes, offsets = shingles(
            words.hashes, words.offsets, self.criteria.term_words
        )
        text_indices = segment_ids(offsets)
        term_ids = self.index.term_numbers(hashes)
        hits = np.flatnonzero(term_ids >= 0)
        hits = hits[np.argsort(term_ids[hits], kind="stable")]
        hit_keys = term_ids[hits] * len(texts) + text_indices[hits]

        leaks_per_text = [[] for _ in texts]
        for text_index, item_index, _ in self.index.search(
            text_indices[hits], term_ids[hits], 1
        ):
            posting_ids = np.arange(*self.term_offsets[item_index : item_index + 2])
            lookup_keys = self.terms[posting_ids] * len(texts) + text_index
            starts, ends = np.searchsorted(hit_keys, [lookup_keys, lookup_keys + 1])
            positions = hits[concat_ranges(starts, ends - starts)] - offsets[text_index]
            posting_ids = np.repeat(posting_ids, ends - starts)
            order = np.argsort(positions)
            text_words = words.hashes[
                slice(*words.offsets[text_index : text_index + 2])
            ]
            if leak := self._best_leak(
                item_index, text_words, positions[order], posting_ids[order]
            ):
                leaks_per_text[text_index].append(leak)
        return leaks_per_text

    def _best_leak(
        self,
        item_index: int,
        text_words: np.ndarray,
        positions: np.ndarray,
        posting_ids: np.ndarray,
    ) -> dict | None:
        """Return the leak for an item's best verified passage, given the sorted positions of its postings in the text."""
        size = self.criteria.term_words
        margin = (
            self.word_offsets[item_index + 1]
            - self.word_offsets[item_index]
            + PASSAGE_WORDS
        )
        starts = np.arange(
            0, max(len(text_words) - PASSAGE_WORDS + PASSAGE_STRIDE, 1), PASSAGE_STRIDE
        )
        ends = starts + PASSAGE_WORDS - size + 1
        context_lo, passage_lo, passage_hi, context_hi = np.searchsorted(
            positions, [starts - margin, starts, ends, ends + margin]
        )

        verified = []
        for passage in np.flatnonzero(context_lo < context_hi):
            start = int(starts[passage])
            score = self._score(posting_ids[context_lo[passage] : context_hi[passage]])
            context = text_words[
                max(start - margin, 0) : start + PASSAGE_WORDS + margin
            ]
            if score >= self.thresholds[item_index] and (
                overlaps := self._overlaps(item_index, context)
            ):
                passage_score = self._score(
                    posting_ids[passage_lo[passage] : passage_hi[passage]]
                )
                values = (self.item_ids[item_index], round(score, 6), *overlaps, start)
                verified.append(
                    (
                        sum(filter(None, overlaps)),
                        round(passage_score, 6),
                        -start,
                        values,
                    )
                )
        return dict(zip(_LEAK_TYPE.names, max(verified)[-1])) if verified else None

    def _score(self, posting_ids: np.ndarray) -> float:
        return float(self.shares[distinct(posting_ids)].sum())

    def _overlaps(
        self, item_index: int, context: np.ndarray
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap with a passage's context, or None if the criteria are not met."""
        words = self.words[slice(*self.word_offsets[item_index : item_index + 2])]
        criteria = self.criteria
        question, answer = np.split(words, [self.asking[item_index]])
        question_hits, answer_hits = (
            _count_overlapping_words(part, context, criteria.run_words)
            for part in (question, answer)
        )
        matches_question = question_hits >= max(
            criteria.min_overlap * len(question), criteria.min_words - answer_hits, 1
        )
        matches_answer = answer_hits >= max(
            criteria.min_overlap * len(answer), criteria.min_words
        )
        matches_long_ngram = len(
            words
        ) >= criteria.sure_run_words and _count_overlapping_words(
            words, context, criteria.sure_run_words
        )
        if not (matches_question or matches_answer or matches_long_ngram):
            return None
        return question_hits / len(question) if len(question) else None, (
            answer_hits / len(answer) if len(answer) else None
        )


def _score_lower_bound(
    weights: np.ndarray,
    question_length: int,
    answer_length: int,
    criteria: ContaminationCriteria,
) -> float:
    """Return a lower bound on the score of any text that meets the criteria, given an item's n-gram weights in order."""
    size = criteria.term_words
    long_ngram_bound = (
        sliding_windows(weights, criteria.sure_run_words - size + 1)
        .sum(axis=1)
        .min(initial=math.inf)
    )
    if question_length + answer_length < max(criteria.min_words, 1):
        return long_ngram_bound
    shortest_length = min(
        length
        for length, min_length in (
            (question_length, 1),
            (answer_length, criteria.min_words),
        )
        if length >= min_length
    )
    # A question or answer shorter than the n-gram size can overlap without matching any indexed n-gram.
    unindexed_words = sum(
        length for length in (question_length, answer_length) if length < size
    )
    required_words = max(
        max(math.ceil(criteria.min_overlap * shortest_length), criteria.min_words)
        - unindexed_words,
        size,
    )
    # Covering these words takes a minimum number of n-grams, and each word costs at least its share of the lowest-weight n-gram containing it.
    word_costs = (
        sliding_windows(np.pad(weights, size - 1, "edge"), size).min(axis=1) / size
    )
    return min(
        long_ngram_bound,
        max(
            np.sort(weights)[: math.ceil(required_words / size)].sum(),
            np.sort(word_costs)[:required_words].sum(),
        ),
    )


def _count_overlapping_words(
    item_words: np.ndarray, text_words: np.ndarray, ngram_size: int
) -> int:
    """Count the item words covered by n-grams shared with the text. Fewer than `ngram_size` words form one n-gram."""
    if not (size := min(ngram_size, len(item_words))):
        return 0
    is_shared = (
        find_sorted(
            np.sort(hash_rows(sliding_windows(text_words, size))),
            hash_rows(sliding_windows(item_words, size)),
        )
        >= 0
    )
    return int(coverage_mask(np.flatnonzero(is_shared), size, len(item_words)).sum())
