"""Test that the final tokens reflect every stage's filtering and that an interrupted run resumes where it stopped."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crossfoot.llm.bpe_vocabulary import resolve_tokenizer_path
from crossfoot.llm.queries import DEFAULT_TOKENIZER
from tests.checking import SimulatedCrash, stopping
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_words,
    collect_sorted,
    generate_text,
    write_input,
)


def test_run_resumed_after_crash_keeps_exactly_the_clean_text(spark, tmp_path):
    clean_texts = [generate_text(seed, 150, 40) for seed in range(10)]
    benchmark_item = generate_text(50, 30)
    texts = [
        f"Home | News | Contact\n{text}\nThank you for reading." for text in clean_texts
    ]
    # Add synthetic low-quality text, an exact duplicate, a near duplicate and a benchmark leak.
    texts += [
        generate_text(51, 100).replace(" ", "$$$ "),
        clean_texts[0],
        replace_words(clean_texts[1], 70),
        f"{generate_text(52, 80)} {benchmark_item}",
    ]
    data_dir = write_input(tmp_path, enumerate(texts), [benchmark_item])
    output_dir = str(tmp_path / "out")

    with stopping(corpus_pipeline, "find_contamination"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with stopping(corpus_pipeline, "drop_near_duplicates"):
        token_rows = collect_sorted(corpus_pipeline.run(spark, data_dir, output_dir))

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    assert [row["token_ids"] for row in token_rows] == [
        reference_tokenizer.encode(text).ids for text in clean_texts
    ]
    stage_outputs = [
        collect_sorted(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(table) for table in stage_outputs] == [13, 13, 11, 10]
    assert all(
        list(row) == DOCUMENT_SCHEMA.names and row["n_chars"] == len(row["text"])
        for table in stage_outputs
        for row in table
    )
