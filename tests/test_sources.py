"""Sources: a missing path reads as an empty typed table, day templates and ranges."""

import datetime as dt

import pytest

from starforge.sources.readers import Source, day_paths, read_date_range, read_or_empty

SCHEMA = "id bigint, name string, ymd string"


def test_missing_path_is_an_empty_typed_table(spark, tmp_path):
    df = read_or_empty(spark, Source("parquet", str(tmp_path / "never-landed"), schema=SCHEMA))
    assert df.count() == 0
    assert [f.simpleString() for f in df.schema.fields] == ["id:bigint", "name:string", "ymd:string"]


def test_other_read_errors_still_raise(spark, tmp_path):
    bad = tmp_path / "not-parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("this is not a parquet file")  # made up for the test
    with pytest.raises(Exception):
        read_or_empty(spark, Source("parquet", str(bad), schema=SCHEMA)).collect()
    with pytest.raises(Exception):
        read_or_empty(spark, Source("no_such_format", str(bad), schema=SCHEMA))


def test_day_template_names_each_day_once():
    paths = day_paths("/landing/{{day}}/accounts", dt.date(2024, 2, 28), dt.date(2024, 3, 1))
    assert paths == ["/landing/20240228/accounts", "/landing/20240229/accounts", "/landing/20240301/accounts"]
    assert day_paths("/landing/all", dt.date(2024, 1, 1), dt.date(2024, 1, 3)) == ["/landing/all"]


def test_day_range_reads_only_its_days(spark, tmp_path):
    rows = [(1, "a", "20240131"), (2, "b", "20240201"), (3, None, "20240229"), (4, "d", "20240301")]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("ymd").parquet(str(tmp_path / "t"))
    got = read_date_range(spark, str(tmp_path / "t"), dt.date(2024, 2, 1), dt.date(2024, 2, 29), schema=SCHEMA)
    assert sorted(r["id"] for r in got.collect()) == [2, 3]
    with pytest.raises(ValueError):
        read_date_range(spark, str(tmp_path / "t"), dt.date(2024, 3, 1), dt.date(2024, 2, 1))
