"""Periodic snapshots: daily closing balances and month-to-date averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.keys import key_of, key_text, surrogate_key
from starforge.operators.changes import latest_order, top_one

#: About as many rows one task orders by key and by day before it writes them. Both orders are held
#: at once, in some 220 bytes a row, so that they fit a task's share of memory and nothing is spilled.
ROWS_PER_TASK = 1_500_000


def dealt_by_month(df: DataFrame, key: str, day: str, month_rows: int, months: int) -> DataFrame:
    """``df`` dealt so that each task has one month of some keys; ``__task`` tells which task.

    ``month_rows``: how many rows a month has when they are written. ``months``: how many months
    there are; with more, a task gets several. Written by day, each day then has one file a task.
    """
    lanes = 1 + month_rows // ROWS_PER_TASK
    month = (F.year(day) * 12 + F.month(day)).cast("long")
    task = F.pmod(month * lanes + F.pmod(F.xxhash64(key), F.lit(lanes)), F.lit(lanes * months))
    return df.withColumn("__task", task.cast("int")).repartitionById(lanes * months, F.col("__task"))


def daily_closing(
    changes: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    last_day: Column,
    arrival: str = "ymd",
    seed: DataFrame | None = None,
    month_rows: int = 0,
    months: int = 12,
    image_key: str | None = None,
    image_text: str = "__image",
) -> DataFrame:
    """One row per (key, day) describing the key's latest image landed by that day.

    Days run from the key's first arrival through ``last_day``; a day without
    arrivals carries the previous day's row forward, whatever the entity's
    status. "Latest" is by event time, so a late, older image never replaces
    a newer one. Returns key, ``payload`` columns, time and ``day`` (a date).

    Work is per key over at most one row per arrival day: the best image of
    each (key, day) batch (top-1, reduced on the map side), a running maximum
    over arrival days, then each row expanded to the days until the key's next
    arrival. Rows are dealt by month before they are expanded (see ``dealt_by_month``),
    so carried days are never shuffled and can be written where they are made.
    ``seed`` (key, payload, time, day) starts keys from an earlier snapshot,
    e.g. the latest one before a range being loaded. ``image_key`` names a column to add, the
    surrogate key of (key, time), and ``image_text`` one for its text (see ``key_text``); they are
    made once for each image, not for each day that carries it.
    """
    cols = [key, time, arrival, *payload]
    rows = changes.select(*cols)
    batch_best = top_one(rows, [key, arrival], latest_order(rows, [key, arrival], time, None))
    batch_best = batch_best.withColumn("__day", F.to_date(F.col(arrival), "yyyyMMdd"))
    if seed is not None:
        seeded = seed.select(
            key, time, *payload, F.col("day").alias("__day"),
            F.date_format("day", "yyyyMMdd").alias(arrival),
        )
        batch_best = batch_best.unionByName(seeded)
    order = Window.partitionBy(key).orderBy("__day")
    running = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, 0)
    image = F.struct(F.col(time), F.col(arrival), *[F.col(c) for c in payload])
    best = batch_best.select(
        key,
        "__day",
        F.max(image).over(running).alias("__best"),
        F.lead("__day").over(order).alias("__next"),
    )
    until = F.coalesce(F.date_sub("__next", 1), last_day)
    every_month = F.explode(F.sequence(F.trunc("__day", "month"), until, F.expr("INTERVAL 1 MONTH"))).alias("__month")
    spans = dealt_by_month(
        best.where(F.col("__day") <= until).select(key, "__best", "__day", until.alias("__until"), every_month),
        key, "__month", month_rows, months,
    )
    days = F.sequence(F.greatest("__day", "__month"), F.least("__until", F.last_day("__month")))
    images = spans.select(key, *[F.col(f"__best.{c}").alias(c) for c in [*payload, time]], days.alias("__days"))
    if image_key is not None:
        images = images.withColumn(image_text, key_text(images, [key, time])).withColumn(image_key, key_of(image_text))
    return images.select(*[c for c in images.columns if c != "__days"], F.explode("__days").alias("day"))


def month_to_date_average(
    snapshot: DataFrame, key: str, measure: str, day: str = "day", month_rows: int = 0, months: int = 12
) -> DataFrame:
    """Adds ``average`` = mean of measure over the key's rows from the first of
    the day's month through the day, NULLs skipped (NULL if all are NULL).

    It divides by days that have a value, so a key that starts mid-month is
    not diluted. The window holds at most one month of one key. Rows are dealt
    once, by month (see ``dealt_by_month``), and can be written where they are.
    """
    w = (
        Window.partitionBy("__task", key, F.trunc(day, "month"))
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dealt = dealt_by_month(snapshot, key, day, month_rows, months)
    return dealt.withColumn("average", F.avg(measure).over(w)).drop("__task")


def month_summary(snapshot: DataFrame, key: str, measure: str, day: str = "day") -> DataFrame:
    """One row per (key, month): mean of measure over the month's rows and
    the number of rows with a value. A grouped aggregate, combined map-side.
    """
    return snapshot.groupBy(key, F.date_format(day, "yyyy-MM").alias("month_str")).agg(
        F.avg(measure).alias("average_balance"), F.count(measure).alias("days")
    )


def snapshot_keys(df: DataFrame, key: str, time: str, date_str: str) -> Column:
    """Row key of a snapshot row: (key, image time, day)."""
    return surrogate_key(df, [key, time, date_str])
