"""A table changes whole or not at all, whoever reads it and whenever a write stops."""

import pytest
from pyspark.sql import functions as F

from starforge.sources.tables import (
    append,
    clear_replaced,
    compact,
    data_files,
    labels,
    merged,
    overwrite_partitions,
    pointer,
    read_table,
    replaced_folders,
    upsert,
    write_beside,
)

SCHEMA = "id long, day string, text string"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "t")
    append(spark.createDataFrame([(i, f"d{i % 4}", "old") for i in range(40)], SCHEMA), path, "day")
    return path


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_stopped_upsert_leaves_the_old_table(spark, table):
    before = content(read_table(spark, table))
    batch = spark.createDataFrame([(i, f"d{(i + 1) % 4}", "new") for i in range(0, 40, 3)] + [(99, None, "new")], SCHEMA)
    rows, touched = merged(spark, batch, table, ["id"], "day")
    assert set(touched) == {"d0", "d1", "d2", "d3", None}
    write_beside(rows.where("day < 'd2'"), table, "day", number=pointer(spark, table)["number"] + 1)
    assert content(read_table(spark, table)) == before
    assert len(replaced_folders(spark, table)) == 2
    upsert(spark, batch, table, ["id"], "day")
    ids = {r["id"] for r in batch.collect()}
    assert content(read_table(spark, table)) == sorted([r for r in before if r[0] not in ids] + content(batch), key=repr)


def test_readers_keep_what_they_started_with(spark, table):
    reader = read_table(spark, table)
    before = content(reader)
    overwrite_partitions(spark.createDataFrame([(1, "d1", "new")], SCHEMA), table, "day")
    assert content(reader) == before
    reader, before = read_table(spark, table), content(read_table(spark, table))
    compact(spark, table, "day")
    assert content(reader) == before
    assert content(read_table(spark, table).where("day = 'd1'")) == [(1, "d1", "new")]
    assert len(data_files(spark, table)) == 4
    assert clear_replaced(spark, table) == []
    assert not any("/sys_write=1/" in f for f in data_files(spark, table))


def test_failed_writes_and_empty_batches_change_nothing(spark, table):
    before, number = content(read_table(spark, table)), pointer(spark, table)["number"]
    broken = spark.createDataFrame([(1, "d1", "x")], SCHEMA).withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        append(broken, table, "day")
    upsert(spark, spark.createDataFrame([], SCHEMA), table, ["id"], "day")
    assert content(read_table(spark, table)) == before and pointer(spark, table)["number"] == number
    assert labels(spark, table) == ["d0", "d1", "d2", "d3"]
