"""Helpers for monthly files, the unit in which trips are delivered, cleaned and replaced."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripmill.services import FILE_KEY


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        day = date.fromisoformat(f"{text}-01")
        return cls(day.year, day.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def plus(self, months: int) -> Month:
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return self.plus(1).first_day - timedelta(days=1)


def collect_file_months(df: DataFrame) -> list[Month]:
    """Return the distinct file months in `df`, oldest first. Collects only one row per month."""
    return sorted(Month(*key) for key in df.select(*FILE_KEY).distinct().collect())


def month_filter(months: Iterable[Month]) -> Column:
    """Return a predicate for the given file months that allows partition and row group pruning."""
    return expr(month_filter_sql(months))


def month_filter_sql(months: Iterable[Month]) -> str:
    """Return the `month_filter` predicate as a SQL string."""
    months_by_year = defaultdict(list)
    for year, month in months:
        months_by_year[year].append(f"{month:d}")
    predicates = [
        f"(file_year = {year:d} AND file_month IN ({', '.join(month_numbers)}))"
        for year, month_numbers in months_by_year.items()
    ]
    return " OR ".join(predicates) or "false"
