"""Helpers for building synthetic texts and small document tables."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Edge cases for tokenization, case folding and Unicode normalization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n\v\f",
    "a",
    "!!! ???",
    "12 345",
    "\x00nul\x00 \x1c\x1f sep \x85 next line \xa0 hard \xa0  space　 　wide",
    "ΟΔΟΣ İstanbul ẞ ǅ K Å é é ﬁ",
    "中文没有空格。日本語も。 한국어 한",
    "👩‍👩‍👧 🇩🇪 𝒜𝒷 \U0010ffff",
    "it's  IT'S 'tis don't''s\r\n",
]


def generate_text(seed: int, num_words: int, line_words: int = 10**9) -> str:
    """Generate sentences of random words. Texts from different seeds share no word n-grams."""
    rng, words = random.Random(seed), []
    for position in range(1, num_words + 1):
        separator = (
            ".\n" if position % line_words == 0 else ". " if position % 12 == 0 else " "
        )
        words.append(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
            + separator
        )
    return "".join(words).rstrip(". \n") + "."


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return `text` with the words at `positions` prefixed by `mark`."""
    return " ".join(
        mark + word if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the `documents` schema from `(doc_id, text[, lang])` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame from `texts`, with IDs starting at 0."""
    return spark.createDataFrame(make_document_table(enumerate(texts))).repartition(3)


def write_input(data_dir, docs: Iterable[tuple], benchmark: Iterable[str] = ()) -> str:
    """Write the documents, pages and benchmark tables to `data_dir`, using each document's text as its page HTML."""
    docs_table = make_document_table(docs)
    benchmark_table = make_document_table(enumerate(benchmark))
    pq.write_table(docs_table, data_dir / "documents.parquet")
    pq.write_table(
        docs_table.select([0, 3, 1]).rename_columns(["page_id", "url", "html"]),
        data_dir / "pages.parquet",
    )
    pq.write_table(
        benchmark_table.select([0, 1]).rename_columns(["item_id", "text"]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by `key`, with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, ordered by `doc_id`."""
    return [row[name] for row in collect_sorted(df)]


def get_shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    """Return the word n-grams of `text`, or one shorter shingle if it has words but fewer than `size`."""
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def brute_force_components(
    items: Mapping[int, Hashable], is_linked: Callable[[Hashable, Hashable], bool]
) -> dict[int, int]:
    """Map each item ID to the smallest ID in its connected component by comparing all pairs."""
    components = {item_id: item_id for item_id in items}
    for left_id, right_id in combinations(items, 2):
        if components[left_id] != components[right_id] and is_linked(
            items[left_id], items[right_id]
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                item_id: min_root if root == max_root else root
                for item_id, root in components.items()
            }
    return components
