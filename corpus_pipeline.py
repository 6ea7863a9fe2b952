"""Build training tokens from raw documents: clean, deduplicate, decontaminate and tokenize.

    spark-submit --py-files crossfoot.zip --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes Parquet that the next stage reads, so intermediate results can be inspected and an interrupted
run resumes from its last completed stage.

Every stage processes texts without truncation, accepts nulls in any column, drops columns outside the `documents`
schema, and returns empty output for empty input. Duplicate rows are treated identically until `near_dedup` keeps
one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, size

from crossfoot.llm import bpe
from crossfoot.llm.bpe_vocabulary import Vocabulary, resolve_tokenizer_path
from crossfoot.llm.decontamination import find_contamination, split_answers
from crossfoot.llm.documents import read_table
from crossfoot.llm.line_dedup import drop_frequent_lines
from crossfoot.llm.near_dedup import drop_near_duplicates
from crossfoot.llm.quality import clean_lines
from crossfoot.llm.queries import DEFAULT_TOKENIZER
from crossfoot.session import build_session
from crossfoot.sources.files import Location
from crossfoot.sources.scratch import new_scratch_path, scratch_scope


def _to_documents_schema(docs: DataFrame) -> DataFrame:
    """Select the `documents` columns, recomputing `n_chars` from the current text."""
    return docs.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or mostly non-prose."""
    return _to_documents_schema(clean_lines(docs).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents. All rows are kept, even if their text becomes empty."""
    return _to_documents_schema(drop_frequent_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(_to_documents_schema(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the input `benchmark` table. Null and empty texts never match."""
    benchmark_items = split_answers(read_table(spark, sf_dir, "benchmark"))
    return _to_documents_schema(
        find_contamination(docs, benchmark_items).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, token count and decoded-text hash. A null text has no tokens."""
    encoded = bpe.round_trip(
        docs, Vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    )
    audit_cols = size("token_ids").cast("long").alias("n_tokens"), sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", *audit_cols, "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input `documents` table and return the output of the last stage.

    Stages with complete output in `output_dir` are skipped, so use a new directory for new input. Without
    `output_dir`, the tables are temporary and last only for the lifetime of the application.
    """
    output_root = Location(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = output_root / name
        if not stage_output.is_complete():
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
                    stage_output.path
                )
        docs = spark.read.parquet(stage_output.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table for each stage")
    options = parser.parse_args()
    tokens = run(
        build_session("crossfoot corpus"), options.data_dir, options.output_dir
    )
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
