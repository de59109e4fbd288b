"""Foreign-key lookups: business code -> surrogate key, plain or as of a time.

A child row may only see parent rows that had landed by the child's own
arrival day; that is what makes a load over a whole date range equal to
loading the days one by one. Unresolved keys become -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = -1


def fill_unknown_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sets NULL foreign keys to -1."""
    return df.fillna(UNKNOWN, subset=list(cols))


def first_arrivals(log: DataFrame, key: str, arrival: str = "ymd", name: str = "first_arrival") -> DataFrame:
    """One row per key with the first day it landed (NULL keys dropped: they never match)."""
    return log.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(arrival).alias(name))


def lookup(
    df: DataFrame,
    parent: DataFrame,
    on: str,
    skey: Column,
    name: str,
    *,
    parent_on: str | None = None,
    arrival: str | None = None,
    parent_arrival: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left equi-join that swaps the business code ``on`` for the parent's key.

    ``skey`` is an expression over the parent's columns. With ``arrival``, a
    parent row counts only if ``parent_arrival <= arrival``. NULL never
    matches; unmatched rows get -1. ``keep`` names more parent columns to add.
    The parent side is one row per code; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    pon = parent_on or on
    cols = [F.col(pon).alias("__pk"), skey.alias("__skey")] + [F.col(c) for c in keep]
    if parent_arrival is not None:
        cols.append(F.col(parent_arrival).alias("__parr"))
    p = parent.select(*cols)
    cond = F.col(on) == p["__pk"]
    if arrival is not None and parent_arrival is not None:
        cond = cond & (p["__parr"] <= F.col(arrival))
    out = df.join(p, cond, "left")
    out = out.withColumn(name, F.coalesce(F.col("__skey"), F.lit(UNKNOWN).cast("bigint")))
    return out.drop("__pk", "__skey", "__parr")


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    *,
    on: str,
    at: str,
    name: str,
    version_on: str,
    version_time: str,
    version_skey: str,
    arrival: str | None = None,
    version_arrival: str | None = None,
    null_safe: bool = True,
    missing: object = UNKNOWN,
    log: DataFrame | None = None,
) -> DataFrame:
    """Left as-of join: the key of the version with the greatest start time
    not after ``at`` (and, with arrivals, landed by the child's arrival day).

    Rows and versions of a key are merged in time order, one day at a time: a
    window takes the latest version so far. So a busy key spreads over as many
    tasks as it has days, and only the last version before a day is carried
    into it, to days that have rows. Row count is kept.

    Every child can see the versions that landed on their own day. The few that
    landed on another hang on the version that they follow and come with it,
    as one of them may be the better answer. So rows are shuffled once.

    ``log`` may name rows that ``df`` was taken from, with the same key, time and arrival
    columns. The days are then found by a scan of these columns, and ``df`` is computed only once.
    """
    v = versions.select(
        F.col(version_on).alias("__k"),
        F.col(version_time).alias("__u"),
        F.col(version_skey).alias("__s"),
        (F.col(version_arrival) if version_arrival else F.lit(None).cast("string")).alias("__a"),
    ).where(F.col("__u").isNotNull())
    if not null_safe:
        v = v.where(F.col("__k").isNotNull())
    own_day = F.date_format("__u", "yyyyMMdd")
    punctual = F.col("__a").isNull() | (F.col("__a") == own_day)
    # A row that landed before its own day saw only what had landed until then.
    early = F.coalesce(F.col(arrival) < F.date_format(at, "yyyyMMdd"), F.lit(False)) if arrival else F.lit(False)
    end_of_arrival = F.to_date(arrival, "yyyyMMdd").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND") if arrival else None
    until = F.when(early, end_of_arrival).otherwise(F.col(at)) if arrival else F.col(at)

    versions = _with_late(v.where(punctual), v.where(~punctual)) if arrival else v.select("__k", "__u", _found())
    merged = _latest_by_day(df, versions, on, until, log if log is not None else df)
    best = F.col("__best")
    if arrival:
        merged = _with_ahead(merged, v.where(~punctual), on, early)
        seen = F.filter(
            F.concat(F.coalesce("__best.late", F.array()), F.coalesce("__ahead", F.array())),
            lambda x: (x["u"] <= F.col(at)) & (x["a"] <= F.col(arrival)) & (best["u"].isNull() | (x["u"] > best["u"])),
        )
        skey = F.coalesce(F.array_max(seen)["s"], best["s"])
    else:
        skey = best["s"]
    if missing is not None:
        skey = F.coalesce(skey, F.lit(missing).cast("bigint"))
    return merged.withColumn(name, skey).drop("__best", "__ahead")


def _found(*more: Column) -> Column:
    return F.struct(F.col("__u").alias("u"), F.col("__s").alias("s"), *more).alias("__v")


def _latest_by_day(df: DataFrame, v: DataFrame, on: str, until: Column, log: DataFrame) -> DataFrame:
    """df with ``__best``: ``__v`` of the version of its key with the greatest ``__u`` not after ``until``."""
    v = v.select("__k", F.to_date("__u").alias("__d"), F.col("__u").alias("__t"), "__v")
    # One row per key and day that has versions or rows, then the last version before each day with rows.
    asked = log.select(F.col(on).alias("__k"), F.to_date(until).alias("__d"), F.lit(True).alias("__asked"))
    days = v.select("__k", "__d", "__v").unionByName(asked, allowMissingColumns=True)
    days = days.groupBy("__k", "__d").agg(F.max("__v").alias("__v"), F.max("__asked").alias("__asked"))
    earlier = Window.partitionBy("__k").orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.select("__k", "__d", "__asked", F.last("__v", ignorenulls=True).over(earlier).alias("__v"))
        .where(F.col("__asked") & F.col("__v").isNotNull())
        .select("__k", "__d", F.lit(None).cast("timestamp_ntz").alias("__t"), "__v")
    )
    rows = df.select(F.col(on).alias("__k"), F.to_date(until).alias("__d"), until.alias("__t"), F.struct(*df.columns).alias("__row"))
    line = rows.unionByName(v, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    in_order = (
        Window.partitionBy("__k", "__d")
        .orderBy(F.col("__t").asc_nulls_first(), F.col("__row").isNotNull(), F.col("__v").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = line.withColumn("__best", F.last("__v", ignorenulls=True).over(in_order))
    return latest.where(F.col("__row").isNotNull()).select("__row.*", "__best")


def _with_late(punctual: DataFrame, others: DataFrame) -> DataFrame:
    """Punctual versions as ``__v`` (u, s, late). ``late``: the versions (u, a, s) that landed on
    another day than their own and start before the next punctual one.

    A version that has some is there twice, and the one with them counts, being the greater. Those
    before a key's first punctual version hang on one without a time, which comes before all others.
    """
    version = F.struct(F.col("__u").alias("u"), F.col("__a").alias("a"), F.col("__s").alias("s"))
    placed = _latest_by_day(others, punctual.select("__k", "__u", _found()), "__k", F.col("__u"), others)
    late = placed.groupBy("__k", F.col("__best.u").alias("__after"), F.col("__best.s").alias("__of")).agg(F.collect_list(version).alias("late"))
    late = late.select("__k", F.col("__after").alias("__u"), F.col("__of").alias("__s"), "late")
    none = F.lit(None).cast(late.schema["late"].dataType).alias("late")
    return punctual.select("__k", "__u", _found(none)).unionByName(late.select("__k", "__u", _found(F.col("late"))))


def _with_ahead(df: DataFrame, others: DataFrame, on: str, early: Column) -> DataFrame:
    """Adds ``__ahead`` to rows that landed before their own day: the versions (u, a, s) that did so too."""
    version = F.struct(F.col("__u").alias("u"), F.col("__a").alias("a"), F.col("__s").alias("s"))
    ahead = (
        others.where(F.col("__a") < F.date_format("__u", "yyyyMMdd"))
        .groupBy(F.col("__k").alias("__ak"))
        .agg(F.collect_list(version).alias("__ahead"))
    )
    return df.join(ahead, early & F.col(on).eqNullSafe(F.col("__ak")), "left").drop("__ak")
