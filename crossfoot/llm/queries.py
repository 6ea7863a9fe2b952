"""Queries that run the LLM data operators on the `documents`, `pages` and `benchmark` tables in an input directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm import bpe
from crossfoot.llm.bpe_vocabulary import Vocabulary, resolve_tokenizer_path
from crossfoot.llm.decontamination import find_contamination, split_answers
from crossfoot.llm.documents import read_table
from crossfoot.llm.language import identify_language, train_language_model
from crossfoot.llm.license_templates import FAMILY_PHRASES
from crossfoot.llm.licenses import scan_licenses
from crossfoot.llm.line_dedup import drop_frequent_lines
from crossfoot.llm.near_dedup import find_near_duplicates
from crossfoot.llm.passage_dedup import remove_repeated_paragraphs
from crossfoot.llm.pseudonyms import pseudonymize
from crossfoot.llm.quality import clean_lines
from crossfoot.llm.warc import read_archives, write_archives
from crossfoot.sources.scratch import new_scratch_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The Spark config entry for the pseudonymization key. The fallback key is public and provides no security.
KEY_SETTING = "spark.crossfoot.pseudonyms.secret"
TRIAL_KEY = "for trial runs only"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _to_sorted_csv(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)).cast("array<string>"), ",")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a digest of each remaining text."""
    cleaned = drop_frequent_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read the records back, recomputing response digests from the payloads."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    digest = coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest")
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of identifiers replaced."""
    pseudonymized = pseudonymize(
        _read_documents(spark, data_dir), spark.conf.get(KEY_SETTING, TRIAL_KEY)
    )
    summary_cols = alias_columns(
        n_pseudonyms=size("pseudonyms").cast("long"),
        kinds=_to_sorted_csv(col("pseudonyms.kind")),
    )
    return pseudonymized.select("doc_id", *summary_cols, "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained with a deterministic 20% of the documents held out."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), train_language_model(docs.filter("NOT held_out"))
    )
    prediction_cols = alias_columns(lang_pred="nearest_lang", score="confidence")
    return predictions.select(
        "doc_id", "held_out", *prediction_cols, "cross_entropy", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is the group's representative."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("doc")


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and return each text with removal counts."""
    cleaned = remove_repeated_paragraphs(_read_documents(spark, data_dir))
    n_removed_spans = size("removed").cast("long").alias("n_removed_spans")
    return cleaned.select(
        "doc_id", n_removed_spans, "n_removed_words", "n_removed_chars", "text"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family match positions, all license labels, and the best match's coverage."""
    family_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_PHRASES)
    )
    summary_cols = alias_columns(
        n_base=size(family_matches).cast("long"),
        first_word=array_min(family_matches["start_word"]),
        last_word=array_max(family_matches["start_word"]),
        base_labels=_to_sorted_csv(family_matches["label"]),
        labels=_to_sorted_csv(col("licenses.label")),
        score=coalesce(array_max("licenses.coverage"), lit(0.0)),
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", *summary_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap scores."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        split_answers(read_table(spark, data_dir, "benchmark")),
    )
    metric_names = ("score", "question_overlap", "answer_overlap")
    max_metric_cols = [
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
        for name in metric_names
    ]
    item_cols = alias_columns(
        n_items=size("leaks").cast("long"),
        item_ids=_to_sorted_csv(col("leaks.item_id")),
    )
    return contamination.select("doc_id", "contaminated", *item_cols, *max_metric_cols)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir))
    digest_cols = alias_columns(
        n_tokens=size("token_ids").cast("long"),
        ids_sha256=sha2(array_join(col("token_ids").cast("array<string>"), " "), 256),
        decoded_sha256=sha2("decoded", 256),
    )
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *digest_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, line removal metrics, and whether it passes the quality filter."""
    stats_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    cleaning_cols = [
        "reject_reason",
        "n_lines_removed",
        "lost_share",
        _to_sorted_csv(col("failed_rules")).alias("failed_rules"),
    ]
    return clean_lines(_read_documents(spark, data_dir)).select(
        "doc_id", *stats_cols, "kept", *cleaning_cols
    )
