"""Helpers shared by the corpus operators: tables between jobs and split prefix sums."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once under the shared checkpoint folder and read back.

    Later jobs start from the files, so a lost executor costs no recomputation of what
    came before, and Spark plans joins by the table's real size.
    """
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``df``, marked for a broadcast if it has at most ``most`` rows; else joins shuffle it.

    For stored tables of a few short columns, which are cheap to count.
    """
    return F.broadcast(df) if df.count() <= most else df


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart by id and text; equal rows share a key, and no key is null."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def spread(n_rows: int) -> int:
    """Into how many buckets to split ``n_rows`` so that buckets and rows in one grow alike."""
    return max(1, math.isqrt(n_rows))


def running_start(
    df: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows of a group are ordered by (bucket, order). No task holds a whole group: the sums
    run inside (group, bucket), and each bucket starts at the total of those before it.
    ``groups`` and ``bucket`` hold no nulls.
    """
    keys = [*groups, bucket]
    earlier = (Window.unboundedPreceding, -1)
    base = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
        .withColumn(
            "_base", F.sum("_total").over(Window.partitionBy(*groups).orderBy(bucket).rowsBetween(*earlier))
        )
        .select(*keys, F.coalesce("_base", F.lit(0)).alias("_base"))
    )
    inside = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier))
    return (
        df.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(base, keys)
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_base", "_inside")
    )
