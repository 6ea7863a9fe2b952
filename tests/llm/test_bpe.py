"""Tests that the pair-index BPE implementation matches the `tokenizers` library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from crossfoot.llm import bpe
from crossfoot.llm.bpe_vocabulary import Vocabulary, resolve_tokenizer_path
from crossfoot.llm.documents import read_table
from crossfoot.llm.queries import DEFAULT_TOKENIZER
from tests.checking import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, collect_sorted

FRAGMENTS = [
    *"aaaeehnst  \n\t.!'1Σİé́\xa0 \x85中😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


def generate_fuzz_texts() -> list[str]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2_000)
    ]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    return texts + [
        "".join(rng.choices([*unicode_chars[start : start + 64], *" a"], k=100))
        for start in range(0, 0x1F000, 64)
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_matches_reference_tokenizer(spark, sample_dir, name):
    repeated_texts = [
        fragment * count
        for fragment in ("a", "!", "ha", " ")
        for count in (*range(1, 20), 20_001)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeated_texts,
        *generate_fuzz_texts(),
        *column(read_table(spark, sample_dir, "documents"), "text"),
    ]
    vocabulary = Vocabulary(resolve_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result = collect_sorted(bpe.round_trip(documents(spark, texts), vocabulary))
    for text, row in zip(texts, result, strict=True):
        expected_ids = reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids
        assert (row["token_ids"], row["decoded"]) == (
            expected_ids,
            reference_tokenizer.decode(expected_ids, skip_special_tokens=False),
        ), text


def test_partition_of_empty_texts_yields_no_tokens(spark):
    vocabulary = Vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    assert column(
        bpe.encode(documents(spark, [None, "", " "]), vocabulary), "token_ids"
    ) == [[], [], []]


def test_decode_skips_unknown_and_null_ids(spark):
    data = [(0, None), (1, []), (2, [320, None, -1, 10**6, 321])]
    docs_df = spark.createDataFrame(data, "doc_id long, token_ids array<int>").coalesce(
        1
    )
    assert column(
        bpe.decode(docs_df, Vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER))),
        "decoded",
    ) == ["", "", "a</w> b</w>"]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda config: config["model"].update(dropout=0.1), "dropout"),
        (lambda config: config["model"]["merges"].reverse(), "later merge"),
        (
            lambda config: config["pre_tokenizer"]["pretokenizers"].pop(0),
            "across blanks",
        ),
        (lambda config: config.update(pre_tokenizer=None), "byte-level"),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change, complaint):
    config = json.loads(
        Path(resolve_tokenizer_path(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    )
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=complaint):
        Vocabulary(str(tmp_path / "changed.json"))
