"""Upserts around the NULL partition, keys under any session zone, strict JSON lines, CSV text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import audit_timestamp, surrogate_key
from starforge.plans import storage
from starforge.sources.readers import parse_json_lines
from starforge.sources.tables import append, read_table, upsert

SCHEMA = "id string, text string, sys_partition string"


def test_upsert_keeps_rows_without_a_partition_label(spark, tmp_path):
    path = str(tmp_path / "t")
    append(spark.createDataFrame([("a", "1", None), ("b", "1", None), ("c", "1", "20240101"), (None, "1", "20240101")], SCHEMA), path, "sys_partition")
    upsert(spark, spark.createDataFrame([("a", "2", None), ("c", "2", "20240102")], SCHEMA), path, ["id"], "sys_partition")
    want = {("a", "2", None), ("b", "1", None), ("c", "2", "20240102"), (None, "1", "20240101")}
    assert {tuple(r) for r in read_table(spark, path, SCHEMA).collect()} == want
    moved = [("a", "3", "20240103"), ("b", "3", "20240103")]
    upsert(spark, spark.createDataFrame(moved, SCHEMA), path, ["id"], "sys_partition")
    want = {*moved, ("c", "2", "20240102"), (None, "1", "20240101")}
    assert {tuple(r) for r in read_table(spark, path, SCHEMA).collect()} == want


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_keys_and_load_time_do_not_depend_on_the_session_zone(spark, zone):
    times = ["2024-03-31 02:30:00", "2024-03-31 03:30:00", "2024-01-01 00:00:00.123"]
    keys = []
    for name in ("UTC", "Europe/Berlin", "Asia/Ho_Chi_Minh"):
        zone(name)
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        keys.append([r[0] for r in df.select(surrogate_key(df, ["t"])).collect()])
        start = dt.datetime.now(dt.timezone.utc).timestamp()
        at = spark.range(1).select(F.unix_micros(audit_timestamp())).first()[0] / 1e6
        assert start - 1 <= at <= dt.datetime.now(dt.timezone.utc).timestamp() + 1
    assert keys[0] == keys[1] == keys[2] and len(set(keys[0])) == 3


def test_only_one_complete_json_object_is_good(spark):
    """Lines are made up for the test."""
    time = '"updated_time": "2024-01-01 00:00:00.000"'
    lines = {
        f'{{"id": "a", {time}}}': None,
        f'  {{"id": "é", {time}, "other": [1]}}\t': None,
        "  ": "blank",
        f"{{{time}}}{{{time}}}": "not_json",
        f"{{{time}}},{{{time}}}": "not_json",
        f"{{{time}}} junk }}": "not_json",
        "{'updated_time': '2024-01-01 00:00:00.000'}": "not_json",
        f'{{"id": "a", {time}': "not_json",
        '{"id": "a"}': "bad_time",
        '{"updated_time": "2024-01-01T00:00:00"}': "bad_time",
    }
    feed = spark.createDataFrame([("20240101", x) for x in lines], "ymd string, line string")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("updated_time", T.TimestampNTZType())])
    good, bad = parse_json_lines(feed, schema)
    assert sorted(r["id"] for r in good.collect()) == ["a", "é"]
    assert {r["line"]: r["reason"] for r in bad.collect()} == {k: v for k, v in lines.items() if v}


def test_csv_keeps_white_space_around_text(spark, tmp_path):
    rows = {(" a ", "b\n c"), ("d", "  ")}
    spark.createDataFrame(list(rows), "x string, y string").write.options(**storage.CSV_OPTIONS).csv(str(tmp_path / "c"))
    back = spark.read.schema("x string, y string").options(**storage.CSV_OPTIONS).csv(str(tmp_path / "c"))
    assert {tuple(r) for r in back.collect()} == rows
