"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from crossfoot.functions.columns import first_matching_label, alias_columns
from crossfoot.llm.documents import (
    bind_once,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from crossfoot.llm.segments import (
    run_start_mask,
    find_sorted,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from crossfoot.llm.tasks import slice_texts, configure_workers
from crossfoot.llm.words import coverage_mask, shingles, split_words, verbatim_alphabet

# Common web page boilerplate. Only short lines are flagged, so paragraphs that discuss these topics are kept.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_NOTICE_LENGTH, _MENU_ENTRY_LENGTH = 200, 30

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]"""
_REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)(?:\s++\1(?!\S)){5}"


def _count(line: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern)).cast("long")


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: short entries delimited by separators."""
    return bind_once(
        _count(line, _MENU_SEPARATOR_PATTERN),
        lambda n: (n > 0) & (length(line) <= (n + 1) * _MENU_ENTRY_LENGTH),
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short lines that contain a boilerplate phrase, such as a cookie or copyright notice."""
    return (length(line) <= _NOTICE_LENGTH) & lower(line).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )


def is_symbol_noise(line: Column) -> Column:
    """Flag lines that have more than two symbols and are more than 10% symbols."""
    return _count(line, _SYMBOL_PATTERN) > greatest(lit(2), length(line) / 10)


def is_shouting(line: Column) -> Column:
    """Flag lines with at least one run of two or more exclamation or question marks per 40 characters."""
    return _count(line, "[!?]{2,}") * 40 >= length(line)


def is_stutter(line: Column) -> Column:
    """Flag lines in which the same word occurs six times in a row."""
    return line.rlike(_REPEATED_WORD_PATTERN)


def is_unpunctuated(line: Column) -> Column:
    """Flag lines with no sentence-ending punctuation. A complete sentence followed by a fragment passes."""
    return ~line.rlike(_SENTENCE_END_PATTERN)


LINE_RULES = MappingProxyType(
    {
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
        "symbols": is_symbol_noise,
        "shouting": is_shouting,
        "stutter": is_stutter,
        "unpunctuated": is_unpunctuated,
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level quality thresholds. Words are counted before cleaning; loss is measured in characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 30


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove lines that fail a rule and check each document against the thresholds. No shuffle is required.

    Returns every row with its cleaned `text` and the columns below. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words` (words covered by an n-gram that repeats within the text), all computed on the original text.
    - `n_lines_removed`, `failed_rules` (the first rule that each removed line fails) and `lost_share`.
    - `base_failed` (too short or too repetitive), `kept`, and the first `reject_reason`.

    Blank lines are exempt from the rules and are kept. Null or empty text has no words and is rejected as too short.
    A value exactly at a threshold passes. Texts are never truncated. Duplicate rows and rows with a null id each get
    a result. Input columns named like an output column are overwritten, and empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    metrics_col = temp_column_name()
    metrics = struct(
        *alias_columns(
            words=_word_statistics(thresholds.repeat_window),
            lines=_evaluate_line_rules(rules),
        )
    )
    metrics = docs.select("*", explode(array(metrics)).alias(metrics_col))
    return with_struct_fields(
        metrics,
        _evaluate_document(
            col(metrics_col)["words"], col(metrics_col)["lines"], thresholds
        ),
    ).drop(metrics_col)


def _evaluate_line_rules(rules: Mapping[str, Callable[[Column], Column]]) -> Column:
    def evaluate_line(line: Column) -> Column:
        failed_rule = first_matching_label(
            {name: rule(line) for name, rule in rules.items()}
        )
        return struct(
            *alias_columns(
                line=line,
                has_word=line.rlike(r"\S"),
                failed=when(line.rlike(r"\S"), failed_rule),
            )
        )

    return transform(split(sanitized_text(), "\n"), evaluate_line)


def _evaluate_document(
    word_stats: Column, lines: Column, thresholds: QualityThresholds
) -> Column:
    def count_chars(line_structs: Column) -> Column:
        return length(array_join(line_structs["line"], "")).cast("long")

    removed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    non_blank_lines = F.filter(lines, lambda line: line["has_word"])["line"]
    reject_conditions = {
        "too_short": word_stats["n_words"] < thresholds.min_words,
        "repetitive": 100 * word_stats["n_repeat_words"]
        > thresholds.max_repeat_percent * word_stats["n_words"],
        "lost_too_much": 100 * count_chars(removed_lines)
        > thresholds.max_loss_percent * count_chars(lines),
    }
    base_failed = reject_conditions["too_short"] | reject_conditions["repetitive"]
    result_cols = alias_columns(
        text=array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        ),
        n_words=word_stats["n_words"],
        word_chars=word_stats["word_chars"],
        n_symbols=_count(sanitized_text(), _SYMBOL_PATTERN),
        n_dup_lines=(
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("long"),
        n_repeat_words=word_stats["n_repeat_words"],
        n_lines_removed=size(removed_lines).cast("long"),
        failed_rules=array_sort(array_distinct(removed_lines["failed"])),
        lost_share=count_chars(removed_lines) / greatest(count_chars(lines), lit(1)),
        base_failed=base_failed,
        kept=~(base_failed | reject_conditions["lost_too_much"]),
        reject_reason=first_matching_label(reject_conditions),
    )
    return struct(*result_cols)


def _word_statistics(ngram_size: int) -> Column:
    @arrow_udf("n_words long, word_chars long, n_repeat_words long")
    def word_statistics(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [
                _count_words(texts[batch].to_pylist(), ngram_size)
                for batch in slice_texts(texts)
            ]
        )
        return pa.StructArray.from_arrays(
            list(counts), ["n_words", "word_chars", "n_repeat_words"]
        )

    return word_statistics(sanitized_text())


def _count_words(texts: list[str], ngram_size: int) -> np.ndarray:
    words = split_words(texts, verbatim_alphabet())
    hashes, offsets = shingles(words.hashes, words.offsets, ngram_size)
    hashes += segment_ids(offsets).astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_repeated = (
        find_sorted(sorted_hashes[~run_start_mask(sorted_hashes)], hashes) >= 0
    )
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[is_repeated]
    n_repeat_words = segment_sums(
        coverage_mask(repeat_starts, ngram_size, len(words.hashes)), words.offsets
    )
    return np.stack(
        [
            np.diff(words.offsets),
            segment_sums(words.ends - words.starts, words.offsets),
            n_repeat_words,
        ]
    )
