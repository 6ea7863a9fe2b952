"""Checksums for change detection without a row-by-row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64


def checksum_agg(columns: Sequence[str]) -> Column:
    """Aggregate rows into a checksum that is independent of row order and sensitive to duplicates."""
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent column undetected.
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28,0)")))
