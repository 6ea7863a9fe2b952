"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of all labeled texts and estimates the models, which are then stored as sorted
hash arrays. Each text is assigned the language with the lowest cross-entropy per character. Models that are too
large to broadcast stay in a table that is joined to the n-grams of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    map_from_entries,
    percentile_approx,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import (
    fingerprint,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from crossfoot.llm.segments import (
    find_sorted,
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from crossfoot.llm.tasks import slice_texts, configure_workers
from crossfoot.llm.words import (
    to_code_points,
    folded_alphabet,
    hash_rows,
    sliding_windows,
)
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.scratch import materialize, materialize_if_large

UNDETERMINED = "und"

# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16

# One fold is held out to calibrate the rejection threshold, which requires a minimum number of held-out texts.
_CALIBRATION_FOLDS = 10
_LEAST_CALIBRATION_TEXTS = 20

# Beyond roughly this many characters, cross-entropy varies more with topic than with sampling noise.
_LONG_TEXT_LENGTH = 500

_SCORES_SCHEMA = "nearest string, bits double, length long, confidence double"


class _HashLookup(NamedTuple):
    """Lookup table keyed by sorted hashes. The extra trailing value is the default for missing hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def at(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, hashes)]


@dataclass(frozen=True)
class LanguageModel:
    """For each language, P(character | context) = own[n-gram] + backoff[context] * P(character | shorter context).

    A text is rejected if its length-adjusted cross-entropy deviation from its language's median (`usual_bits`)
    exceeds `max_deviation`.

    If there are too many n-grams to broadcast, texts are scored against the full materialized table `whole`.
    `own`, `backoff` and `probabilities` then cover only the most frequent n-grams, as a pruned in-memory model.
    """

    order: int
    own: Mapping[str, _HashLookup]
    backoff: Mapping[str, _HashLookup]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    max_deviation: float = math.inf
    whole: DataFrame | None = None

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of the last character of each n-gram (a row of code points) in each language."""
        if not ngrams.shape[1]:
            return np.full((len(self.own), len(ngrams)), 1 / _ALPHABET_SIZE)
        hashes, first_indices, inverse = np.unique(
            hash_rows(ngrams), return_index=True, return_inverse=True
        )
        context_hashes = hash_rows(ngrams[first_indices, :-1])
        discounted_probs = np.stack([table.at(hashes) for table in self.own.values()])
        backoff_weights = np.stack(
            [table.at(context_hashes) for table in self.backoff.values()]
        )
        return (
            discounted_probs
            + backoff_weights * self.probabilities(ngrams[first_indices, 1:])
        )[:, inverse]


def train_language_model(
    labeled_docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    reject_rate: float = 0.005,
) -> LanguageModel:
    """Train one model per non-null `lang` on the `text` column. Duplicate rows are counted each time.

    A model with up to `max_grams` n-grams (at most 24 bytes each) is broadcast. A larger one produces the same scores
    from a materialized table, which lives until the application or the enclosing `scratch_scope` ends. The rejection
    threshold is calibrated to reject `reject_rate` of the texts in known languages, using a 10% holdout set and a
    model trained without it. If the holdout set is too small, rejection is disabled.
    """
    configure_workers(labeled_docs.sparkSession)
    texts = labeled_docs.filter(col("lang").isNotNull()).select(
        *alias_columns(lang=sanitized_text("lang"), text=sanitized_text())
    )
    texts = texts.withColumn("aside", xxhash64("text") % _CALIBRATION_FOLDS == 0)
    counts = texts.mapInArrow(
        partial(_count_ngrams, order=order),
        "lang string, aside boolean, gram string, n long",
    )
    counts = materialize(
        counts.groupBy("lang", "aside", "gram").agg(F.sum("n").alias("n"))
    )

    model = _estimate_model(counts, order, max_grams)
    calibration_model = _estimate_model(counts.filter("NOT aside"), order, max_grams)
    holdout_df, holdout_scores = _score_documents(
        texts.filter("aside"), calibration_model
    )
    scores = materialize(holdout_df.select("lang", holdout_scores.alias("scores")))
    scores = scores.select("lang", "scores.*").filter("nearest = lang")
    lang_stats = (
        scores.rollup("lang")
        .agg(*alias_columns(bits=percentile_approx("bits", 0.5), n=F.count("*")))
        .collect()
    )
    if max((row.n for row in lang_stats), default=0) < _LEAST_CALIBRATION_TEXTS:
        return model
    medians = {row.lang: row.bits for row in lang_stats}
    model = replace(
        model, usual_bits={lang: medians.get(lang, medians[None]) for lang in model.own}
    )
    threshold = scores.agg(
        percentile_approx(_cross_entropy_deviation(struct("*"), model), 1 - reject_rate)
    ).first()[0]
    return replace(model, max_deviation=threshold)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's language, based only on letters and word boundaries. A broadcast model needs no shuffle.

    - `nearest_lang` has the lowest `cross_entropy`, in bits per character. Ties are broken alphabetically.
    - `confidence`, from 0 to 1, measures its margin over the other languages.
    - `rejected` flags texts that fit even that language unusually poorly. `language` is `und` for rejected texts
      and `nearest_lang` otherwise.

    Texts that are null, empty or contain no letters get `und` with confidence 0, as do all texts if the model has
    no languages. Texts are never truncated. Duplicate rows and rows without an id each get a result. Existing
    columns with the same name as an output column are overwritten. Empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    scored_df, scores = _score_documents(docs, model)
    scores = when(sanitized_text().rlike(r"\p{L}"), scores)
    nearest_lang = coalesce(scores["nearest"], lit(UNDETERMINED))
    is_rejected = coalesce(
        _cross_entropy_deviation(scores, model) > model.max_deviation,
        scores["nearest"].isNull(),
    )
    result_columns = alias_columns(
        language=when(is_rejected, UNDETERMINED).otherwise(nearest_lang),
        nearest_lang=nearest_lang,
        cross_entropy=scores["bits"],
        confidence=coalesce(scores["confidence"], lit(0.0)),
        rejected=is_rejected,
    )
    return with_struct_fields(scored_df, struct(*result_columns)).drop(
        *set(scored_df.columns) - set(docs.columns)
    )


def _cross_entropy_deviation(scores: Column, model: LanguageModel) -> Column:
    """Return the cross-entropy in excess of the language's median, scaled for the higher variance of short texts."""
    median_bits = create_map(
        *(lit(value) for entry in model.usual_bits.items() for value in entry)
    )
    excess_bits = scores["bits"] - try_element_at(
        median_bits.cast("map<string, double>"), scores["nearest"]
    )
    return excess_bits / sqrt(
        try_divide(lit(1), scores["length"]) + 1 / _LONG_TEXT_LENGTH
    )


def _extract_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and the text offsets.

    Each text is normalized to its lowercase words, each followed by a single space.
    """
    code_points, raw_offsets = to_code_points(texts)
    letters = folded_alphabet(r"[\p{L}\p{M}]").take(code_points)
    keep_mask = (letters != 0) | (np.roll(letters, 1) != 0)
    lengths = segment_sums(keep_mask, raw_offsets)
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(
        np.maximum(letters[keep_mask], ord(" ")),
        np.repeat(offsets[:-1], order - 1),
        ord(" "),
    )
    ngrams = sliding_windows(padded, order)
    positions = concat_ranges(
        offsets[:-1] + np.arange(len(texts)) * (order - 1), lengths
    )
    encoded = pc.dictionary_encode(pa.array(hash_rows(ngrams)[positions]))
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    distinct_positions = np.empty(len(encoded.dictionary), np.intp)
    distinct_positions[ngram_ids] = positions
    return ngrams[distinct_positions], ngram_ids, offsets


def _ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(
        np.ascontiguousarray(ngrams, "<u4").view(f"<U{ngrams.shape[1]}").ravel(),
        pa.string(),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "aside"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, is_holdout, texts in zip(
            groups["lang"], groups["aside"], groups["text_list"]
        ):
            for text_slice in slice_texts(texts.values):
                ngrams, ngram_ids, _ = _extract_ngrams(
                    texts.values[text_slice].to_pylist(), order
                )
                labels = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "aside": pa.repeat(is_holdout, len(ngrams)),
                }
                yield pa.record_batch(
                    {
                        **labels,
                        "gram": _ngrams_to_strings(ngrams),
                        "n": np.bincount(ngram_ids),
                    }
                )


def _estimate_model(counts: DataFrame, order: int, max_grams: int) -> LanguageModel:
    """Apply Kneser-Ney discounting. Lower-order n-grams use continuation counts (distinct preceding characters)."""
    top_order_counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = [substring("gram", -size, size) for size in range(2, order + 1)]
    suffixes_df = counts.select(
        "lang", explode(array(*suffixes).cast("array<string>")).alias("longer")
    )
    continuation_counts = suffixes_df.groupBy(
        "lang", substr("longer", lit(2)).alias("gram")
    ).agg(count_distinct("longer"))
    ngrams = materialize(top_order_counts.union(continuation_counts)).withColumn(
        "size", F.length("gram")
    )
    ngrams = ngrams.withColumn("context", left("gram", col("size") - 1))

    n1, n2 = (count_if(col("n") == n) + 1 for n in (1, 2))
    order_stats = ngrams.groupBy("lang", "size").agg(
        *alias_columns(discount=n1 / (n1 + 2 * n2), level_total=F.sum("n"))
    )
    contexts = ngrams.groupBy("lang", "context").agg(
        *alias_columns(context_total=F.sum("n"), followers=F.count("*"))
    )
    discounted_prob = (col("n") - col("discount")) / col("context_total")
    ngram_count, order_stats = ngrams.count(), materialize(order_stats)
    ngrams = skew_safe_join(ngrams, order_stats, ["lang", "size"]).withColumn(
        "share", col("n") / col("level_total")
    )
    top_ngrams = (
        ngrams.filter(col("share") >= _pruning_threshold(ngrams, max_grams))
        .join(contexts, ["lang", "context"])
        .orderBy(desc("share"), "lang", "gram")
        .limit(max_grams)
        .select("lang", "gram", discounted_prob.alias("own"))
        .toArrow()
    )
    languages = sorted(
        row.lang for row in order_stats.filter("size = 1").select("lang").collect()
    )
    tables = [
        _build_probability_tables(top_ngrams.filter(pc.field("lang") == lang), order)
        for lang in languages
    ]
    model = LanguageModel(
        order,
        *({lang: pair[i] for lang, pair in zip(languages, tables)} for i in (0, 1)),
    )
    if ngram_count <= max_grams:
        return model

    contexts = materialize(contexts)
    backoff_weight = col("discount") * col("followers") / col("context_total")
    probs_df = skew_safe_join(ngrams, contexts, ["lang", "context"]).select(
        "gram", struct("lang", discounted_prob).alias("own")
    )
    backoff_df = skew_safe_join(
        contexts.withColumn("size", F.length("context") + 1),
        order_stats,
        ["lang", "size"],
    )
    backoff_df = backoff_df.select(
        *alias_columns(gram="context", backoff=struct("lang", backoff_weight))
    )
    language_maps = [
        map_from_entries(collect_list(name)).alias(name) for name in ("own", "backoff")
    ]
    full_model_df = (
        probs_df.unionByName(backoff_df, allowMissingColumns=True)
        .groupBy("gram")
        .agg(*language_maps)
    )
    return replace(model, whole=materialize(full_model_df))


def _pruning_threshold(ngrams: DataFrame, top_k: int) -> float:
    """Return a `share` cutoff that keeps the `top_k` n-grams and few others, to avoid ranking the rest."""
    histogram = ngrams.groupBy(floor(4 * log2("share")).alias("band")).count().collect()
    for log_bin, count in sorted(histogram, reverse=True):
        if (top_k := top_k - count) <= 0:
            return 2 ** ((log_bin - 1) / 4)
    return 0.0


def _build_probability_tables(
    top_ngrams: pa.Table, order: int
) -> tuple[_HashLookup, _HashLookup]:
    """Build one language's lookups of discounted probabilities and backoff weights (each context's remaining mass)."""
    code_points, offsets = to_code_points(top_ngrams["gram"].to_pylist(), ending="")
    hashes, context_hashes = np.empty((2, top_ngrams.num_rows), np.uint64)
    for size in range(1, order + 1):
        size_mask = np.diff(offsets) == size
        ngrams = code_points[offsets[:-1][size_mask, None] + np.arange(size)]
        hashes[size_mask], context_hashes[size_mask] = hash_rows(ngrams), hash_rows(
            ngrams[:, :-1]
        )
    discounted_probs = top_ngrams["own"].to_numpy()
    sort_indices = np.argsort(hashes)
    context_hashes, context_ids = np.unique(context_hashes, return_inverse=True)
    backoff_weights = np.maximum(
        1 - np.bincount(context_ids, discounted_probs), np.finfo(np.float64).eps
    )
    return (
        _HashLookup(
            hashes[sort_indices],
            np.append(discounted_probs[sort_indices], 0).astype(np.float32),
        ),
        _HashLookup(context_hashes, np.append(backoff_weights, 1).astype(np.float32)),
    )


def _score_documents(docs: DataFrame, model: LanguageModel) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with temporary columns, and a column expression for their scores."""
    if model.whole is None:
        return docs, _score_with_broadcast(docs, model)
    key_col = temp_column_name()
    scores_col = temp_column_name()
    scores_df = materialize(_score_with_join(docs, model)).toDF(key_col, scores_col)
    return skew_safe_join(
        docs.withColumn(key_col, fingerprint(sanitized_text())), scores_df, key_col
    ), col(scores_col)


def _score_with_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the fingerprint and scores of each distinct text by joining to the materialized model."""
    languages = list(model.own)

    @arrow_udf(_SCORES_SCHEMA)
    def language_scores(total_bits: pa.Array, lengths: pa.Array) -> pa.Array:
        return _select_nearest_language(
            from_list_array(total_bits)[0].reshape(-1, len(languages)).T,
            lengths.to_numpy(),
            languages,
        )

    texts = (
        docs.select(sanitized_text().alias("text"))
        .distinct()
        .withColumn("key", fingerprint(col("text")))
    )
    ngrams = texts.mapInArrow(
        partial(_count_ngrams_by_text, order=model.order),
        "key binary, gram string, n long",
    )
    ngram_costs = skew_safe_join(
        ngrams, materialize(_compute_ngram_costs(ngrams, model)), "gram"
    )
    total_bits = array(
        *(F.sum(col("n") * col("costs")[i]) for i in range(len(languages)))
    )
    text_totals = ngram_costs.groupBy("key").agg(
        *alias_columns(totals=total_bits, length=F.sum("n"))
    )
    return text_totals.select(
        "key", language_scores("totals", "length").alias("scores")
    )


def _count_ngrams_by_text(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in slice_texts(batch["text"])
    ):
        ngrams, ngram_ids, offsets = _extract_ngrams(chunk["text"].to_pylist(), order)
        pair_keys, counts = np.unique(
            segment_ids(offsets) * len(ngrams) + ngram_ids, return_counts=True
        )
        text_ids, ngram_ids = np.divmod(pair_keys, max(len(ngrams), 1))
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_ids),
                "gram": _ngrams_to_strings(ngrams).take(ngram_ids),
                "n": counts,
            }
        )


def _compute_ngram_costs(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct `gram` with the `costs` of its last character in bits, in the model's language order."""
    probs_df = materialize(ngrams.select("gram").distinct())
    languages = array(*map(lit, model.own))
    probs_df = probs_df.withColumn(
        "chances", array_repeat(lit(1 / _ALPHABET_SIZE), len(model.own))
    )

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        discounted_prob, backoff_weight = (
            try_element_at(name, lang) for name in ("own", "backoff")
        )
        return (
            coalesce(discounted_prob, lit(0.0))
            + coalesce(backoff_weight, lit(1.0)) * lower_order_prob
        )

    for size in range(1, model.order + 1):
        for name, length in (("backoff", size - 1), ("own", size)):
            lookup_df = model.whole.filter(F.length("gram") == length).select(
                col("gram").alias("part"), name
            )
            probs_df = skew_safe_join(
                probs_df.withColumn("part", substring("gram", -size, length)),
                materialize_if_large(lookup_df),
                "part",
            )
        probs_df = materialize(
            probs_df.select(
                "gram", zip_with(languages, "chances", interpolate).alias("chances")
            )
        )
    return probs_df.select(
        "gram", transform("chances", lambda prob: -log2(prob)).alias("costs")
    )


def _score_with_broadcast(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.own:
        return lit(None).cast(f"struct<{_SCORES_SCHEMA}>")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_SCORES_SCHEMA)
    def language_scores(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score(texts[text_slice].to_pylist(), broadcast_model.value)
                for text_slice in slice_texts(texts)
            ]
        )

    return language_scores(sanitized_text())


def _score(texts: list[str], model: LanguageModel) -> pa.StructArray:
    ngrams, ngram_ids, offsets = _extract_ngrams(texts, model.order)
    costs = -np.log2(model.probabilities(ngrams))
    return _select_nearest_language(
        np.stack([segment_sums(cost.take(ngram_ids), offsets) for cost in costs]),
        np.diff(offsets),
        list(model.own),
    )


def _select_nearest_language(
    total_bits: np.ndarray, lengths: np.ndarray, languages: list[str]
) -> pa.StructArray:
    """Return each text's nearest language and scores, given the total bits per language and text."""
    cross_entropy = total_bits / np.maximum(lengths, 1)
    min_cross_entropy = cross_entropy.min(axis=0)
    # Characters are far from independent, so assume the evidence grows with the square root of the length.
    confidence = 1 / np.exp2(
        (min_cross_entropy - cross_entropy) * np.sqrt(lengths)
    ).sum(axis=0)
    nearest_lang = pa.array(languages).take(
        pa.array(cross_entropy.argmin(axis=0), mask=lengths == 0)
    )
    field_names = ["nearest", "bits", "length", "confidence"]
    return pa.StructArray.from_arrays(
        [nearest_lang, min_cross_entropy, lengths, confidence], field_names
    )
