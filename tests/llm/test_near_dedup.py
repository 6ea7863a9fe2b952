"""Test shingle frequencies, weighted MinHash, LSH bucket linking and duplicate groups against brute-force results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crossfoot.llm import frequencies, linking
from crossfoot.llm.frequencies import Corpus
from crossfoot.llm.linking import (
    LshBanding,
    SparseVectors,
    assign_node_ids,
    cluster_nodes,
)
from crossfoot.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    weighted_minhash,
)
from crossfoot.llm.segments import to_list_array
from crossfoot.llm.tasks import configure_workers
from crossfoot.llm.words import mix64
from tests.checking import LARGE_INPUT_SETTINGS, rows, settings
from tests.llm.corpus import (
    column,
    brute_force_components,
    documents,
    replace_words,
    collect_sorted,
    generate_text,
    get_shingles,
)


def generate_near_duplicates() -> list[str]:
    """Generate copies of texts with up to seven edits each, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed in range(25):
        base = f"{generate_text(0, rng.choice([1, 30]))} {generate_text(seed + 1, 150)} {'again and ' * rng.choice([0, 9])}"
        texts += [
            replace_words(base, *rng.sample(range(150), rng.randint(0, 7)))
            for _ in range(5)
        ]
    return [*texts, "Two words", "two, WORDS!", "two words more"]


@pytest.mark.parametrize("fan_out", [frequencies.MAX_FAN_OUT, 4])
def test_shingle_document_frequency_counts_distinct_texts(spark, monkeypatch, fan_out):
    def counts_to_table(block, counts):
        return pa.table(
            {
                "doc_id": block.first_ids,
                "counts": to_list_array(counts.astype(int), block.shingle_offsets),
            }
        )

    monkeypatch.setattr(frequencies, "MAX_FAN_OUT", fan_out)
    texts = [*generate_near_duplicates(), *generate_near_duplicates()[:9], None]
    corpus = Corpus(documents(spark, texts), block_bytes=5_000)
    doc_freqs = Counter(
        shingle for text in set(texts) for shingle in set(get_shingles(text))
    )
    expected = {
        texts.index(text): [doc_freqs[shingle] for shingle in get_shingles(text)]
        for text in texts
        if text
    }
    assert sorted(
        rows(corpus.map_blocks(5, counts_to_table, "doc_id long, counts array<long>"))
    ) == sorted(expected.items())


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(2)
    weights_a = rng.gamma(1, 2, 200)
    weights_b = weights_a * rng.lognormal(0, spread, 200)
    elements = np.tile(mix64(np.arange(1, 201, dtype=np.uint64)), 2)
    weights = np.append(weights_a, weights_b).astype(np.float32)
    signatures = weighted_minhash(elements, weights, np.array([0, 200, 400]), 4_000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_lsh_tuning_picks_longest_bands_that_meet_target_recall():
    assert (
        LshBanding.tuned(0.8, 128, 0.9999) == (25, 5)
        and LshBanding(21, 6).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.1, 4, 0.99)


def runs_of_forty(starts: pa.Array) -> SparseVectors:
    """Build sets of 40 consecutive integers. Two sets are similar if their starts differ by at most 4."""
    elements = (starts.to_numpy()[:, None] + np.arange(40)).ravel()
    return SparseVectors(
        elements, np.ones(len(elements)), np.arange(len(starts) + 1) * 40
    )


def test_pivot_and_tile_linking_matches_brute_force_components(spark, monkeypatch):
    for name, value in {
        "SECOND_PIVOTS": 12,
        "SLICE_ITEMS": 16,
        "LINKS_PER_TASK": 150,
    }.items():
        monkeypatch.setattr(linking, name, value)
    configure_workers(spark)
    rng = random.Random(3)
    items = {
        key: (rng.randrange(400), rng.sample(range(5), 2), 40) for key in range(200)
    }
    items_df = spark.createDataFrame(
        [(key, *item) for key, item in items.items()],
        ["key", "features", "buckets", "size"],
    )
    groups = dict(
        rows(
            cluster_nodes(assign_node_ids(items_df), runs_of_forty, 0.8), "key", "group"
        )
    )
    component_ids = {
        key: min(other for other in groups if groups[other] == group)
        for key, group in groups.items()
    }
    assert component_ids == brute_force_components(
        items, lambda a, b: abs(a[0] - b[0]) <= 4 and {*a[1]} & {*b[1]}
    )


def test_copies_connected_only_through_original_cluster_with_few_vector_loads(spark):
    configure_workers(spark)
    load_count = spark.sparkContext.accumulator(0)

    def load_and_count(starts: pa.Array) -> SparseVectors:
        load_count.add(len(starts))
        return runs_of_forty(starts)

    copies = [(0, [1, 2], 40), (8, [1, 3], 40)] * 1_500
    items_df = spark.createDataFrame(
        [*copies, (4, [1, 2, 3], 40), *copies], ["features", "buckets", "size"]
    )
    assert (
        cluster_nodes(assign_node_ids(items_df), load_and_count, 0.8)
        .select("group")
        .distinct()
        .count()
        == 1
    )
    assert load_count.value < 6_100


def test_duplicate_groups_match_brute_force(spark):
    texts = generate_near_duplicates()
    n_texts = len(set(texts))
    doc_freqs = Counter(
        shingle for text in set(texts) for shingle in set(get_shingles(text))
    )
    idf = {
        shingle: 0.5 + 0.5 * math.log((n_texts + 1) / n, n_texts + 1)
        for shingle, n in doc_freqs.items()
    }
    vectors = [
        Counter(
            {
                shingle: n * idf[shingle]
                for shingle, n in Counter(get_shingles(text)).items()
            }
        )
        for text in texts
    ]
    expected = brute_force_components(
        dict(enumerate(vectors)), lambda a, b: (a & b).total() >= 0.8 * (a | b).total()
    )
    assert 40 < len(set(expected.values())) < 100

    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = collect_sorted(
            find_near_duplicates(documents(spark, texts), block_bytes=20_000)
        )
    group_sizes = Counter(expected.values())
    assert [(row["group_id"], row["group_size"], row["is_kept"]) for row in actual] == [
        (group_id, group_sizes[group_id], doc_id == group_id)
        for doc_id, group_id in expected.items()
    ]


def test_handles_blocks_with_only_duplicates_or_no_words(spark):
    docs = documents(spark, ["a", "a", "a", "!", "?", None, ""])
    assert column(find_near_duplicates(docs, block_bytes=1), "group_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
    ]


def test_near_duplicates_that_dominate_corpus_form_one_group(spark):
    base = generate_text(1, 120)
    texts = [
        generate_text(2, 120),
        *(replace_words(base, i % 120, mark=f"v{i}") for i in range(600)),
        base,
    ]
    assert (
        column(find_near_duplicates(documents(spark, texts)), "group_id")
        == [0] + [1] * 601
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group_and_shuffles_texts_once(
    spark,
):
    base = generate_text(1, 120)
    duplicate_text = generate_text(2, 120)
    unique_text = generate_text(3, 120)
    records = [
        (1, base),
        (2, replace_words(base, 60)),
        (None, base),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, unique_text),
    ]
    schema = "doc_id long, text string, row map<string, long>, is_kept string"
    docs = spark.createDataFrame(
        [(*record, {"a": 1}, "own") for record in records], schema
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        deduplicated_df = drop_near_duplicates(docs)
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        actual = sorted(map(tuple, deduplicated_df.collect()))
    assert deduplicated_df.columns == docs.columns
    assert actual == [
        (*record, {"a": 1}, "own")
        for record in [(1, base), (3, duplicate_text), (4, unique_text)]
    ]
    # The other shuffles in the plan build the Bloom filter and do not partition by the document key.
    assert len(re.findall(r"Exchange hashpartitioning\(.*_[0-9a-f]{32}", plan)) == 1
