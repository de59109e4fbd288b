"""Daily totals per type from a small landing stream, stopped and restarted.

The transactions are made up for the test: a row four days late, one key
landing twice with different content, a NULL type code and a NULL amount.
"""

import datetime as dt

from starforge.plans.bank import LOG_SCHEMAS
from starforge.streaming import daily_totals


def ts(day, hour=10):
    return dt.datetime(2024, 1, day, hour)


ROWS = [
    ("t1", "A", 1, "ok", 10.0, ts(1), "20240101"),
    ("t2", None, 2, "ok", 5.0, ts(1, 12), "20240101"),
    ("t3", "A", 3, "ok", 7.0, dt.datetime(2023, 12, 28, 9), "20240101"),  # four days late
    ("t1", "B", 1, "ok", 20.0, ts(1), "20240102"),  # same key, later arrival wins
    ("t4", "A", 4, "failed", None, ts(2), "20240102"),
    ("t5", "A", 5, "ok", 1.0, ts(5), "20240105"),
]


def land(spark, path, day):
    cols = [c.split()[0] for c in LOG_SCHEMAS["transaction_log"].split(", ")]
    df = spark.createDataFrame([r for r in ROWS if r[-1] == day], LOG_SCHEMAS["transaction_log"]).select(*cols)
    df.drop("ymd").coalesce(1).write.mode("append").parquet(f"{path}/ymd={day}")


def totals(spark, state):
    return sorted((tuple(r) for r in daily_totals.daily_totals(spark, state).collect()), key=repr)


def test_days_close_after_the_allowance_and_restart_loses_nothing(spark, tmp_path):
    landing, state, ck = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ck")
    land(spark, landing, "20240101")
    land(spark, landing, "20240102")
    daily_totals.stream_daily_totals(spark, landing, state, ck)
    assert not (tmp_path / "state" / "totals").exists()  # no day can be closed yet

    land(spark, landing, "20240105")
    daily_totals.stream_daily_totals(spark, landing, state, ck)
    first_days = [
        (dt.date(2024, 1, 1), None, 5.0, 1),
        (dt.date(2024, 1, 1), "B", 20.0, 1),
        (dt.date(2024, 1, 2), "A", None, 1),
    ]
    assert totals(spark, state) == sorted(first_days, key=repr)  # the 5th is still open

    daily_totals.close_all(spark, state)
    assert totals(spark, state) == sorted(first_days + [(dt.date(2024, 1, 5), "A", 1.0, 1)], key=repr)
