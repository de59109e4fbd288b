"""Calendar helpers as columns, so date logic runs on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_reformat(c: str | Column, source: str, target: str) -> Column:
    """Re-writes a day string from one pattern to another, e.g. yyyyMMdd -> yyyy-MM."""
    return F.date_format(F.to_date(_col(c), source), target)


def shift_days(c: str | Column, n: int) -> Column:
    """The date n days later (earlier for negative n), across month and leap-year ends."""
    return F.date_add(_col(c), n)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def date_spine(bounds: DataFrame, start: str, end: str, name: str = "day") -> DataFrame:
    """Every day from start to end inclusive, for each row of bounds.

    bounds holds the two date columns; a reversed range gives no rows instead
    of counting down.
    """
    s, e = F.col(start), F.col(end)
    return bounds.where(s <= e).select(F.explode(F.sequence(s, e)).alias(name))
