"""Closing balances and their averages: where the carried days are made."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.keys import surrogate_key
from starforge.operators.snapshots import daily_closing, month_to_date_average


def _months_of_tasks(df, day):
    months = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(F.trunc(day, "month")).alias("months"))
    return {r["months"] for r in months.collect()}


def test_carried_days_are_made_where_their_month_is_written(spark):
    rows = [(n, dt.datetime(2024, 1, 5), "20240105", float(n)) for n in range(40)] + [(0, dt.datetime(2024, 3, 2), "20240302", 7.0)]
    log = spark.createDataFrame(rows, "account bigint, time timestamp_ntz, ymd string, balance double")
    closing = daily_closing(log, "account", "time", ["balance"], F.lit("2024-03-31").cast("date")).localCheckpoint()
    assert closing.count() == 40 * 87
    assert closing.where("account = 0 AND balance = 7").agg(F.min("day"), F.max("day")).first()[:] == (dt.date(2024, 3, 2), dt.date(2024, 3, 31))
    assert _months_of_tasks(closing, "day") == {1}
    averages = month_to_date_average(closing, "account", "balance").localCheckpoint()
    assert _months_of_tasks(averages, "day") == {1}
    assert averages.where("account = 0 AND day = '2024-03-03'").first()["average"] == 14 / 3


def test_large_months_are_dealt_to_tasks_that_hold_their_rows_in_memory(spark):
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 5), "20240105", 2.0)], "account bigint, time timestamp_ntz, ymd string, balance double")
    sizes = {"month_rows": 6_000_000, "months": 2}
    closing = daily_closing(log, "account", "time", ["balance"], F.lit("2024-02-29").cast("date"), **sizes)
    averages = month_to_date_average(closing, "account", "balance", **sizes)
    assert closing.rdd.getNumPartitions() == averages.rdd.getNumPartitions() >= 8


def test_image_keys_are_made_before_days_are_carried(spark):
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 5), "20240105", 2.0)], "account bigint, time timestamp_ntz, ymd string, balance double")
    closing = daily_closing(log, "account", "time", ["balance"], F.lit("2024-01-31").cast("date"), image_key="image")
    assert closing.where(F.col("image") == surrogate_key(closing, ["account", "time"])).count() == 27
    plan = closing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1 and plan.index("explode(__days") < plan.index("md5(")
