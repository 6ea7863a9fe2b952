"""Tests for block-max WAND against exhaustive scoring, and for the benchmark contamination criteria."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from crossfoot.llm.decontamination import (
    ContaminationCriteria,
    find_contamination,
    split_answers,
)
from crossfoot.llm.retrieval import InvertedIndex, bm25_postings
from tests.checking import rows
from tests.llm.corpus import column, documents, replace_words, generate_text

QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 20)
LONG_QUESTION = generate_text(3, 400)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, "Is it so?", "Yes."),
]
BENCHMARK_ITEMS += [
    (None, None, None),
    *((item_id, generate_text(item_id, 25), "B") for item_id in range(100, 160)),
]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(1, 301) ** 0.8
    weights = rng.random((200, 300)) * (rng.random((200, 300)) < term_probs)
    weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
    query_matrix = np.vstack(
        [rng.random((400, 300)) < 3 * term_probs, weights[:50] > 0]
    )
    scores = query_matrix @ weights.T
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold - 1e-9)
    }

    entries, terms = np.nonzero(weights)
    index, (queries, query_terms) = InvertedIndex(
        terms, entries, weights[entries, terms]
    ), np.nonzero(query_matrix)
    hits = list(
        index.search(
            np.tile(queries, 2), np.tile(index.term_numbers(query_terms), 2), threshold
        )
    )
    assert len(hits) == len(expected) >= 50
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_posting_weights_are_normalized_bm25_scores(spark):
    terms_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "b")], "entry long, term string"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    score_a = math.log(1 + 1.5 / 1.5) * 2 * 2.2 / (2 + length_norm)
    score_b = math.log(1 + 0.5 / 2.5) * 2.2 / (1 + length_norm)
    weights = {
        (entry, term): weight for entry, term, weight in rows(bm25_postings(terms_df))
    }
    assert weights == pytest.approx(
        {
            (1, "a"): score_a / (score_a + score_b),
            (1, "b"): score_b / (score_a + score_b),
            (2, "b"): 1,
        }
    )


@pytest.mark.parametrize("max_index_words", [10**6, 1_000])
def test_detects_leaks_regardless_of_offset_and_index_sharding(spark, max_index_words):
    cases = {
        f"{generate_text(4, offset)} {QUESTION} {ANSWER} {generate_text(5, 90)}": [
            (1, 1, 1)
        ]
        for offset in range(1, 230, 3)
    }
    cases |= {
        QUESTION.upper().replace(" ", ",\n"): [(1, 1, 0)],
        ANSWER: [(1, 0, 1)],
        f"{replace_words(QUESTION, 8, 16, 24)} {ANSWER}": [(1, 0.9, 1)],
        f"{LONG_QUESTION} {QUESTION}": [(1, 1, 0), (2, 1, None)],
        " ".join(LONG_QUESTION.split()[100:140]): [(2, 0.1, None)],
        replace_words(" ".join(LONG_QUESTION.split()[:220]), *range(0, 220, 11)): [
            (2, 0.5, None)
        ],
        replace_words(" ".join(LONG_QUESTION.split()[:219]), *range(0, 220, 11)): [],
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())): [],
        "Is it so? Yes.": [],
        generate_text(6, 500): [],
    }
    items_df = spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, question string, answer string"
    )
    leaks_per_doc = column(
        find_contamination(
            documents(spark, cases), items_df, max_index_words=max_index_words
        ),
        "leaks",
    )
    overlaps = [
        [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in leaks
        ]
        for leaks in leaks_per_doc
    ]
    assert overlaps == list(cases.values())


def count_shared_words(item_words: list[str], text_words: list[str], size: int) -> int:
    size, padded_text = min(size, len(item_words)), f" {' '.join(text_words)} "
    match_starts = [
        start
        for start in range(len(item_words) - size + 1)
        if f" {' '.join(item_words[start : start + size])} " in padded_text
    ]
    return len({start + offset for start in match_starts for offset in range(size)})


def brute_force_best_overlap(
    question: list[str],
    answer: list[str],
    text: list[str],
    criteria: ContaminationCriteria,
) -> float | None:
    """Return the highest sum of question and answer overlap among passages meeting `criteria`, without using an index."""
    item_words, overlaps = question + answer, []
    for start in range(0, max(len(text) - 32, 1), 96):
        context = text[
            max(start - len(item_words) - 128, 0) : start + len(item_words) + 256
        ]
        question_matches, answer_matches = (
            count_shared_words(part, context, criteria.run_words)
            for part in (question, answer)
        )
        if (
            question_matches
            >= max(
                criteria.min_overlap * len(question),
                criteria.min_words - answer_matches,
                1,
            )
            or answer_matches
            >= max(criteria.min_overlap * len(answer), criteria.min_words)
            or (
                len(item_words) >= criteria.sure_run_words
                and count_shared_words(item_words, context, criteria.sure_run_words)
            )
        ):
            overlaps.append(
                question_matches / max(len(question), 1)
                + answer_matches / max(len(answer), 1)
            )
    return max(overlaps, default=None)


def assert_leaks_match_brute_force(
    spark, items: list[tuple], texts: list[list[str]], criteria: ContaminationCriteria
) -> set[tuple]:
    expected = {
        (doc_id, item_id): overlap
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_best_overlap(*item, text, criteria)) is not None
    }
    item_rows = [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]
    items_df = spark.createDataFrame(
        item_rows, "item_id long, question string, answer string"
    )
    result_df = find_contamination(
        documents(spark, map(" ".join, texts)), items_df, criteria
    )
    actual = {
        (doc_id, leak["item_id"]): (leak["question_overlap"] or 0)
        + (leak["answer_overlap"] or 0)
        for doc_id, leaks in enumerate(column(result_df, "leaks"))
        for leak in leaks
    }
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)
    return set(actual)


def test_detects_question_only_answer_only_and_any_13_gram_leaks(spark):
    words = generate_text(7, 437).replace(".", "").split()
    items = [
        (words[:9], words[9:79]),
        (words[79:149], words[149:157]),
        (words[157:197], words[197:237]),
    ]
    filler = words[237:]
    texts = []
    expected_leaks = set()
    for item_id, (question, answer) in enumerate(items):
        item_words = question + answer
        for excerpt in [
            question,
            answer,
            *(item_words[start : start + 13] for start in range(len(item_words) - 12)),
        ]:
            expected_leaks.add((len(texts), item_id))
            texts.append(filler[: len(texts)] + excerpt + filler[len(texts) :])
    assert (
        assert_leaks_match_brute_force(spark, items, texts, ContaminationCriteria())
        == expected_leaks
    )


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationCriteria(),
        ContaminationCriteria(
            min_overlap=0.3, min_words=5, run_words=6, sure_run_words=9
        ),
    ],
)
def test_random_fragments_of_common_and_repeated_words_match_brute_force(spark, limits):
    rng = random.Random(1)
    vocabulary = list("abcdefghijkl")
    lengths = [0, 1, 3, 5, 8, 30]
    items = [
        (rng.choices(vocabulary, k=question_len), rng.choices(vocabulary, k=answer_len))
        for question_len in lengths
        for answer_len in lengths
    ]
    items += [
        (list("ab") * 10, ["c"] * 9),
        *((list("abcdefgh"), rng.choices(vocabulary, k=20)) for _ in range(12)),
    ]
    texts = [[] for _ in range(150)]
    for text in texts:
        item_words = sum(rng.choice(items), [])
        for start in rng.choices(range(len(item_words) + 1), k=rng.randint(1, 6)):
            text += item_words[start : start + rng.randint(3, 14)] + rng.choices(
                vocabulary, k=rng.choice([0, 2, 40, 300])
            )
    assert len(assert_leaks_match_brute_force(spark, items, texts, limits)) >= 50


def test_empty_benchmark_reports_no_contamination(spark):
    items_df = spark.createDataFrame([], "item_id long, question string, answer string")
    assert column(
        find_contamination(documents(spark, [QUESTION]), items_df), "contaminated"
    ) == [False]


def test_split_answers_uses_last_sentence_as_answer(spark):
    texts = ["It rains. Why?\nClouds. ", "Just one.", None]
    items_df = spark.createDataFrame(enumerate(texts), "item_id long, text string")
    expected = [("It rains. Why?", "\nClouds. "), ("Just one.", ""), ("", "")]
    assert rows(split_answers(items_df), "question", "answer") == expected
