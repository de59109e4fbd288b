"""Operators over change logs: dedup, latest or earliest image, compression.

Rows of a change log are full images of an entity at an event time, landed in
a day folder (the arrival column, ``ymd``). These functions pick images with
a repeatable order so the same input always gives the same rows:

* the greatest event time wins (a NULL time never beats a real one);
* on equal times, the latest arrival wins;
* then the smallest by the remaining columns in schema order, NULLs first.

Top-1 per key is written as ``row_number() == 1`` over a window; Spark turns
that into a ``WindowGroupLimit`` that keeps one row per key on the map side
before the shuffle, so a hot key does not ship all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _remaining(df: DataFrame, used: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(used)]


def latest_order(df: DataFrame, keys: Sequence[str], time: str, arrival: str | None = "ymd") -> list[Column]:
    """Sort order that puts a key's winning image first (see module doc)."""
    order = [F.col(time).desc_nulls_last()]
    used = list(keys) + [time]
    if arrival is not None:
        order.append(F.col(arrival).desc_nulls_last())
        used.append(arrival)
    order += [F.col(c).asc_nulls_first() for c in _remaining(df, used)]
    return order


def earliest_order(df: DataFrame, keys: Sequence[str], time: str) -> list[Column]:
    """Sort order that puts a key's earliest image first; ties go to the smallest row."""
    used = list(keys) + [time]
    return [F.col(time).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in _remaining(df, used)]


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under order; NULL keys form a group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedup_key_time(df: DataFrame, keys: Sequence[str], time: str, arrival: str = "ymd") -> DataFrame:
    """One row per (key, event time): the latest arrival wins, then the smallest row.

    The group key includes the event time, so even a key with many changes
    spreads over many tasks.
    """
    return top_one(df, list(keys) + [time], latest_order(df, list(keys) + [time], time, arrival))


def precombine_latest(df: DataFrame, keys: Sequence[str], time: str, arrival: str | None = "ymd") -> DataFrame:
    """One row per key: the image with the greatest event time."""
    return top_one(df, keys, latest_order(df, keys, time, arrival))


def first_per_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """One row per key: the image with the smallest event time."""
    return top_one(df, keys, earliest_order(df, keys, time))


def with_keys_of(rows: DataFrame, keys: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where NULL matches NULL; keys are renamed, as both
    sides may stem from one table."""
    other = keys.select([F.col(c).alias(f"__k{i}") for i, c in enumerate(cols)])
    cond = None
    for i, c in enumerate(cols):
        term = F.col(c).eqNullSafe(F.col(f"__k{i}"))
        cond = term if cond is None else cond & term
    return rows.join(other, cond, how)


def compress_first_seen(
    df: DataFrame, keys: Sequence[str], batch: str, time: str, tracked: Sequence[str]
) -> DataFrame:
    """Within each (key, batch), keeps the first row of every combination of
    tracked values plus the batch's last row.

    A, B, A, C in one batch keeps A, B, C: the second A folds into the first.
    Input must hold one row per (key, time). The kept times come from two
    grouped aggregates (combined on the map side, so a hot key is split across
    tasks) and a semi join back on (key, batch, time).
    """
    k = list(keys)
    firsts = df.groupBy(*k, batch, *tracked).agg(F.min(time).alias(time)).select(*k, batch, time)
    lasts = df.groupBy(*k, batch).agg(F.max(time).alias(time))
    keep = firsts.unionByName(lasts).dropDuplicates()
    return with_keys_of(df, keep, k + [batch, time], "left_semi")


def beside(
    df: DataFrame,
    groups: Sequence[str],
    time: str,
    piece: Column,
    value: Column,
    name: str,
    *,
    ahead: bool,
    undated_last: bool = False,
) -> DataFrame:
    """Adds ``name``: ``value`` of the next (or previous) row of the group in time order, NULL if there is none.

    No task holds a whole group. Each ``piece`` of its time line (a day, say) is ordered by itself.
    Then only the first and last rows of the pieces meet, two for each piece; all others have found
    their neighbour and are dealt over many tasks. Rows without a time come first, or with
    ``undated_last`` last.
    """
    near = F.lead if ahead else F.lag
    boxed = F.struct(value.alias("value"))
    order = F.col(time).asc_nulls_last() if undated_last else F.col(time).asc_nulls_first()
    inside = Window.partitionBy(*groups, piece).orderBy(order)
    at_edge = F.lead(F.lit(1)).over(inside).isNull() | F.lag(F.lit(1)).over(inside).isNull()
    df = df.withColumns({"__near": near(boxed).over(inside), "__lane": F.when(at_edge, -1).otherwise(F.pmod(F.xxhash64(piece), F.lit(1024)))})
    across = near(boxed).over(Window.partitionBy(*groups, "__lane").orderBy(order))
    found = F.coalesce("__near", F.when(F.col("__lane") == -1, across))
    return df.withColumn(name, found["value"]).drop("__near", "__lane")


def compress_consecutive(
    df: DataFrame, keys: Sequence[str], batch: str, time: str, tracked: Sequence[str]
) -> DataFrame:
    """Within each (key, batch) in time order, keeps a row when its tracked
    values differ (null-safe) from the previous row's, plus the batch's first
    and last rows. A, B, A, C keeps all four. A row without a time comes last.
    """
    state = F.struct(*[F.col(c) for c in tracked])
    groups, hour = [*keys, batch], F.date_trunc("hour", time)
    df = beside(df, groups, time, hour, state, "__before", ahead=False, undated_last=True)
    df = beside(df, groups, time, hour, F.lit(1), "__after", ahead=True, undated_last=True)
    changed = F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before")) | F.col("__after").isNull()
    return df.where(changed).drop("__before", "__after")


def with_validity(
    df: DataFrame, keys: Sequence[str], time: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Adds [valid_from, valid_to): each version ends where the key's next one starts.

    valid_to is NULL for the key's last version. A version without a time
    comes first. NULL keys form one key.
    """
    df = beside(df, keys, time, F.to_date(time), F.col(time), valid_to, ahead=True)
    return df.withColumn(valid_from, F.col(time))
