"""License notice detection by diagonal voting.

Each word n-gram of a text is joined to its occurrences in the templates. All n-grams from one copy of a template
have the same difference between their text position and their template offset, so they vote for the same diagonal.
Inserting or deleting a word shifts the remaining hits to an adjacent diagonal, so nearby diagonals are merged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import ascii_lower, document_key, sanitized_text
from crossfoot.llm.license_templates import TEMPLATES, LicenseTemplate
from crossfoot.primitives.rows import repeat_rows

# A word is a run of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_SIZE = 3

# Templates with at most this many words are treated as phrases and must match exactly.
PHRASE_WORDS = 8

# Templates are broadcast, so their total size is capped. The limit fits several hundred full license texts.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licenses`, an array of template matches, for every row.

    Each match has `start_word` and `end_word` (zero-based, end exclusive), the `template` index, its `label`, and
    `coverage`: the number of words matched in order, divided by the length of the span or the template, whichever is
    longer. Phrases require full coverage. Longer templates require `min_coverage` and tolerate up to `max_drift`
    inserted or deleted words at any point. Matching ignores ASCII case, punctuation and line breaks.

    Matches are sorted by start position, and overlapping or tied matches are all included. Null or empty texts have
    no words and no matches. Texts are never truncated. Duplicate rows and rows without an id each get a result.
    Other columns are dropped, and empty input produces empty output. The texts are scanned once, and only n-grams
    that occur in a template are shuffled.
    """
    template_ngrams = _build_template_ngrams(templates)
    sizes = sorted({NGRAM_SIZE, *template_ngrams["size"].to_pylist()})
    diagonals = _collect_diagonal_hits(
        _explode_text_ngrams(docs, sizes),
        _to_hashed_ngrams_df(docs.sparkSession, template_ngrams),
    )
    spans = _merge_diagonals(diagonals, max_drift).select(
        "*", _chain_hits(col("hits"), col("size")).alias("chain")
    )

    start = col("chain.start")
    end = col("chain.position") + col("size")
    coverage = col("chain.words") / greatest("length", end - start)
    is_match = coverage >= when(col("length") <= PHRASE_WORDS, 1.0).otherwise(
        min_coverage
    )
    license_match = struct(
        *alias_columns(
            start_word=start,
            end_word=end,
            template="template",
            label="label",
            coverage=coverage,
        )
    )
    matches_df = spans.groupBy("doc", "n_words").agg(
        array_sort(collect_list(when(is_match, license_match))).alias("licenses"),
        F.sum("rows").alias("rows"),
    )
    return repeat_rows(matches_df, col("rows")).select(
        "doc.doc_id", col("n_words").cast("long"), "licenses"
    )


def _build_template_ngrams(templates: Sequence[LicenseTemplate]) -> pa.Table:
    """Return one row per template n-gram. A template with fewer than `NGRAM_SIZE` words yields one shorter n-gram."""
    tokenized = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates with at least one word each, and at most {MAX_TEMPLATE_WORDS} in all."
        )
    ngrams = []
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        size = min(NGRAM_SIZE, len(words))
        metadata = {
            "template": template_id,
            "label": template.label,
            "length": len(words),
            "size": size,
        }
        ngrams += [
            metadata | {"offset": i, "expected": words[i : i + size]}
            for i in range(len(words) - size + 1)
        ]
    return pa.Table.from_pylist(ngrams)


def _hash_ngram(size: Column, words: Sequence[Column]) -> Column:
    return xxhash64(
        size.cast("int"), *(when(size > i, word) for i, word in enumerate(words))
    )


def _to_hashed_ngrams_df(spark: SparkSession, ngrams: pa.Table) -> DataFrame:
    words = [get("expected", i) for i in range(NGRAM_SIZE)]
    return spark.createDataFrame(ngrams).withColumn(
        "hash", _hash_ngram(col("size"), words)
    )


def _explode_text_ngrams(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per word position and n-gram size. A text with no words yields one row per size."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    texts = docs.select(document_key(), sanitized_text().alias("text")).select(
        "doc", words.alias("words")
    )
    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(f"word{i}")
        for i in range(NGRAM_SIZE)
    ]
    texts = texts.select(
        "doc",
        F.size("words").alias("n_words"),
        arrays_zip(*shifted_words).alias("grams"),
    )
    ngrams = texts.select(
        "doc", "n_words", posexplode_outer("grams").alias("position", "gram")
    )
    ngrams = ngrams.withColumn("tried", explode(lit(list(sizes))))
    ngram_words = [col(f"gram.word{i}") for i in range(NGRAM_SIZE)]
    return ngrams.withColumns(
        {"hash": _hash_ngram(col("tried"), ngram_words), "gram": array(*ngram_words)}
    )


def _collect_diagonal_hits(
    text_ngrams: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Collect `hits` per template diagonal, plus a null-template row per document that counts its input `rows`."""
    # The longest n-gram at a text's last word is incomplete and never matches, so it serves as a sentinel for the row.
    is_sentinel = col("gram")[1].isNull() & (col("tried") == NGRAM_SIZE)
    is_hit = col("template").isNotNull() & (
        F.slice("gram", 1, col("tried")) == col("expected")
    )
    hits = text_ngrams.join(broadcast(template_ngrams), "hash", "left").filter(
        is_hit | is_sentinel
    )
    diagonal = (col("position") - col("offset")).alias("diagonal")
    hit = struct("offset", col("position").cast("long").alias("position"))
    return hits.groupBy(
        "doc", "n_words", "template", "label", "length", "size", diagonal
    ).agg(*alias_columns(hits=collect_set(hit), rows=count_if(is_sentinel)))


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans. Phrase diagonals are never merged, since each is a separate match."""
    is_phrase = col("length") <= PHRASE_WORDS
    # An isolated hit on a long template is almost always a common phrase, and could bridge two separate matches.
    candidates = diagonals.filter(
        col("template").isNull() | is_phrase | (F.size("hits") > 1)
    )
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_new_span = is_phrase | (
        col("diagonal") - lag("diagonal").over(window) > max_drift
    )
    with_span_ids = candidates.withColumn("is_apart", is_new_span).withColumn(
        "span", count_if("is_apart").over(window)
    )
    return with_span_ids.groupBy(
        "doc", "n_words", "template", "label", "length", "size", "span"
    ).agg(
        *alias_columns(
            hits=array_sort(flatten(collect_list("hits"))), rows=F.sum("rows")
        )
    )


def _chain_hits(hits: Column, size: Column) -> Column:
    """Greedily chain the hits that advance in both the template and the text, counting the `words` they cover."""

    def extend_chain(chain: Column, hit: Column) -> Column:
        added_words = least(
            size, hit["offset"] - chain["offset"], hit["position"] - chain["position"]
        )
        return when(
            added_words > 0,
            build_chain(chain["start"], hit, chain["words"] + added_words),
        ).otherwise(chain)

    def build_chain(start: Column, hit: Column, word_count: Column) -> Column:
        return struct(
            *alias_columns(
                start=start,
                offset=hit["offset"],
                position=hit["position"],
                words=word_count,
            )
        )

    return aggregate(
        hits, build_chain(hits[0]["position"], hits[0], size), extend_chain
    )
