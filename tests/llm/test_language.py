"""Test the language models against a reference Kneser-Ney implementation, and the rejection of unknown languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from crossfoot.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_document_table,
    documents,
    collect_sorted,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na mi ré",
    "st": "str sch ung ich ein ber ta",
    "unknown": "zy xo qua wyl pho ta",
}


def generate_language_text(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(rng.randint(5, 80))
    )
    return ", ".join(words).capitalize()


def make_labelled_docs(spark, labelled_texts: list[tuple[str | None, str]]):
    return spark.createDataFrame(
        make_document_table(
            (doc_id, text, lang) for doc_id, (lang, text) in enumerate(labelled_texts)
        )
    )


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        word + " " for word in regex.findall(r"\p{L}+", text.lower())
    )
    return [padded[end - 3 : end] for end in range(3, len(padded) + 1)]


def kneser_ney(ngram: str, counts_by_order: list[Counter]) -> float:
    if not ngram:
        return 2**-16
    counts = counts_by_order[len(ngram) - 1]
    lower_order_prob = kneser_ney(ngram[1:], counts_by_order)
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_interpolated_kneser_ney_and_ties_break_alphabetically(
    spark,
):
    train_texts = [generate_language_text("ka", seed) for seed in range(5)]
    test_texts = [generate_language_text("ka", 9), generate_language_text("st", 9), "Ж"]
    counts_by_order = [
        Counter(ngram for text in train_texts for ngram in trigrams(text))
    ]
    for _ in range(2):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    expected = [
        np.mean(
            [-math.log2(kneser_ney(ngram, counts_by_order)) for ngram in trigrams(text)]
        )
        for text in test_texts
    ]

    train_rows = [(lang, text) for lang in ("twin", "ka") for text in train_texts] + [
        (None, generate_language_text("st", 1))
    ]
    actual = collect_sorted(
        identify_language(
            documents(spark, test_texts),
            train_language_model(make_labelled_docs(spark, train_rows), 3),
        )
    )
    assert [row["cross_entropy"] for row in actual] == pytest.approx(expected, rel=1e-5)
    assert [(row["language"], row["confidence"]) for row in actual] == [("ka", 0.5)] * 3


@pytest.mark.parametrize("max_grams", [1, 200])
def test_model_too_large_to_broadcast_matches_broadcast_model(spark, max_grams):
    train_df = make_labelled_docs(
        spark,
        [
            (lang, generate_language_text(lang, seed))
            for lang in ("ka", "st")
            for seed in range(200)
        ],
    )
    test_df = documents(
        spark,
        [
            generate_language_text(lang, seed)
            for lang in SYLLABLES
            for seed in (900, 900, 901)
        ]
        + EDGE_CASE_TEXTS,
    )
    broadcast_model = train_language_model(train_df)
    stored_model = train_language_model(train_df, max_grams=max_grams)
    expected_df, actual_df = (
        identify_language(test_df, model) for model in (broadcast_model, stored_model)
    )
    assert actual_df.dtypes == expected_df.dtypes
    for actual_row, expected_row in zip(
        collect_sorted(actual_df), collect_sorted(expected_df), strict=True
    ):
        approx_floats = {
            name: pytest.approx(value, rel=1e-5)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert actual_row == expected_row | approx_floats
    assert math.isfinite(stored_model.max_deviation)
    assert stored_model.max_deviation == pytest.approx(
        broadcast_model.max_deviation, rel=1e-4
    )


def test_pruned_model_stays_normalized_and_rejects_unknown_language(spark):
    train_df = make_labelled_docs(
        spark,
        [
            (lang, generate_language_text(lang, seed))
            for lang in ("ka", "st")
            for seed in range(1_000)
        ],
    )
    model = train_language_model(train_df, max_grams=500, reject_rate=0.02)
    assert sum(len(table.hashes) for table in model.own.values()) == 500
    continuations = np.column_stack(
        [np.tile([ord(char) for char in " ta"], (2**16, 1)), np.arange(2**16)]
    )
    assert model.probabilities(continuations.astype(np.uint32)).sum(
        axis=1
    ) == pytest.approx([1, 1], rel=1e-5)

    test_rows = [
        (lang, generate_language_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(5_000, 5_100)
    ]
    predictions = column(
        identify_language(documents(spark, [text for _, text in test_rows]), model),
        "language",
    )
    confusion_matrix = Counter(
        (lang, prediction) for (lang, _), prediction in zip(test_rows, predictions)
    )
    assert (
        min(confusion_matrix["ka", "ka"], confusion_matrix["st", "st"]) >= 90
        and confusion_matrix["unknown", "und"] == 100
    )
    assert (
        column(
            identify_language(documents(spark, ["12 + 3", "́"]), model), "nearest_lang"
        )
        == ["und"] * 2
    )
