"""Daily history tables in which a rerun overwrites only its own date range."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crossfoot.sources.versioned import (
    VersionedTable,
    month_partition_value,
    month_partition,
)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range. A missing bound is open-ended; with no bounds, null dates are included too."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if isinstance(self.first, datetime) or isinstance(self.last, datetime):
            raise TypeError("Give a day as a date: a time of day would shift the range")
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of_month(cls, year_month: int) -> DayRange:
        """Return the range covering a month given as YYYYMM, e.g. 202401."""
        year, month = divmod(year_month, 100)
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def contains(self, column: str) -> Column:
        """Return a predicate for whether a date or timestamp column is in the range. It is never null."""
        in_range = col(column).isNotNull() if self.first or self.last else lit(True)
        if self.first:
            in_range &= col(column) >= self.first
        if self.last and self.last < date.max:
            in_range &= col(column) < self.last + timedelta(days=1)
        return in_range


def replace_days(
    df: DataFrame, path: str, date_col: str, day_range: DayRange
) -> DataFrame:
    """Atomically replace the rows in `day_range` with `df` and return the full history.

    Each day has few rows, so the table is partitioned by month to avoid small files.
    """
    table = VersionedTable(df.sparkSession, path)
    start_month = month_partition_value(day_range.first) if day_range.first else 0
    affected_months = [
        month
        for month in table.partitions
        if start_month <= month <= month_partition_value(day_range.last or date.max)
    ]
    if affected_months:
        df = df.unionByName(
            table.read(affected_months).filter(~day_range.contains(date_col))
        )
    month = month_partition(date_col)
    table.commit(df.repartition(12, month), month, replacing=affected_months)
    return table.read()
