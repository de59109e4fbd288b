"""Type 1 and type 2 slowly changing dimensions.

Both are written once, generically, over any key and attribute set; the bank
model in ``starforge.plans`` is one use of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.keys import open_interval_flag, partition_label, surrogate_key
from starforge.operators.changes import beside, precombine_latest, with_keys_of


def scd1(
    changes: DataFrame,
    key: str,
    time: str,
    skey: str,
    columns: Sequence[str],
    load_time: Column,
    arrival: str | None = "ymd",
) -> DataFrame:
    """Type 1 dimension: the latest image per business key, keyed and stamped.

    The key hashes only the business key, so it survives updates; the row's
    sys_partition follows its event day, so an update can move it.
    """
    latest = precombine_latest(changes, [key], time, arrival)
    return latest.select(
        surrogate_key(latest, [key]).alias(skey),
        *[F.col(c) for c in columns],
        partition_label(time).alias("sys_partition"),
        load_time.alias("sys_created_time"),
    )


def scd2(
    versions: DataFrame,
    key: Sequence[str],
    time: str,
    skey: str,
    columns: Sequence[str],
    load_time: Column,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Type 2 dimension from one row per (key, time): every row is a version.

    sys_valid_to is the key's next start (the sentinel when none) and the
    last version is current. A version without a time comes first: it ends
    where the earliest dated one starts. ``extra`` columns ride along after the system
    columns.
    """
    is_current, valid_to = open_interval_flag(F.col("__next"))
    keyed = versions.select(
        surrogate_key(versions, list(key) + [time]).alias(skey),
        *[F.col(c) for c in columns],
        *[F.col(c) for c in extra],
    )
    keyed = beside(keyed, key, time, F.to_date(time), F.col(time), "__next", ahead=True)
    return keyed.select(
        skey,
        *columns,
        F.col(time).alias("sys_valid_from"),
        valid_to.alias("sys_valid_to"),
        is_current.alias("sys_is_current"),
        partition_label(time).alias("sys_partition"),
        load_time.alias("sys_created_time"),
        *extra,
    )


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def merge_scd2(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    time: str,
    skey: str,
    columns: Sequence[str],
    load_time: Column,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rows to upsert when a batch of versions meets stored type 2 history.

    Stored history is semi-joined to the batch's keys (null-safe), a batch
    row replaces a stored row with the same (key, time), and intervals are
    recomputed over event time for the touched keys together. That covers a
    first load, closing the current row, replays and late rows that split an
    older interval. Returns only the versions that are new or whose interval
    or flag changed; an exact replay returns nothing.
    """
    k = list(key)
    touched = batch.select(*k).dropDuplicates()
    history = with_keys_of(stored, touched, k, "left_semi")
    old = history.select(*columns, *extra)
    kept = with_keys_of(old, batch, k + [time], "left_anti")
    both = kept.unionByName(batch.select(*columns, *extra))
    fresh = scd2(both, k, time, skey, columns, load_time, extra)
    compare = [skey, *columns, "sys_valid_from", "sys_valid_to", "sys_is_current", "sys_partition", *extra]
    return with_keys_of(fresh, history, compare, "left_anti")


def close_current(stored: DataFrame, incoming: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Stored current versions closed at their key's earliest later incoming time.

    One row per stored current version whose key (null-safe) has an incoming
    time later than its own; keys with no later incoming row give nothing.
    """
    k = list(key)
    cur = stored.where("sys_is_current").alias("c")
    inc = incoming.select(*k, F.col(time).alias("__t")).alias("i")
    cond = _null_safe(cur, inc, k) & (F.col("i.__t") > F.col(f"c.{time}"))
    joined = cur.join(inc, cond, "inner")
    return (
        joined.groupBy(*[F.col(f"c.{c}").alias(c) for c in k], F.col(f"c.{time}").alias(time), F.col("c.sys_valid_from").alias("sys_valid_from"))
        .agg(F.min("i.__t").alias("sys_valid_to"))
        .withColumn("sys_is_current", F.lit(False))
    )
