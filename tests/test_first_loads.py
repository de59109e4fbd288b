"""Loads from missing logs, the stored quarantine, newly landed files and specs that must not run."""

import copy
import datetime as dt
import time

import pytest

from starforge.plans import bank, logs, warehouse
from starforge.plans.bank import LOG_SCHEMAS
from starforge.sources.tables import read_table


def land(spark, folder, *rows):
    """Adds address rows, made up for the test, as new files of the log."""
    full = [(i, "Line", None, None, "City", "VN", dt.datetime.fromisoformat(day), ymd) for i, day, ymd in rows]
    df = spark.createDataFrame(full, LOG_SCHEMAS["address_log"])
    df.coalesce(1).write.mode("append").parquet(f"{folder}/address_log.parquet")


def test_missing_logs_give_empty_tables(spark, tmp_path):
    land(spark, tmp_path, ("A1", "2024-01-01", "20240101"))
    root = str(tmp_path / "warehouse")
    loaded = bank.backfill(spark, bank.BankLogs.read(spark, str(tmp_path)), root, ["branches_dim"])
    counts = {t: read_table(spark, path).count() for t, path in loaded.items()}
    assert counts == {"branch_types_dim": 0, "addresses_dim": 1, "branches_dim": 0}
    assert set(bank.COLUMNS["branches_dim"]) <= set(read_table(spark, loaded["branches_dim"]).columns)


def test_new_files_are_noticed_within_a_session(spark, tmp_path):
    land(spark, tmp_path, ("A1", "2024-01-01", "20240101"))
    assert warehouse.addresses_dim(spark, str(tmp_path)).count() == 1
    land(spark, tmp_path, ("A2", "2024-01-02", "20240102"))
    assert warehouse.addresses_dim(spark, str(tmp_path)).count() == 2


def test_good_and_quarantined_lines_make_up_the_feed(spark, data_dir):
    folder = f"{data_dir}/odd"
    feed = logs.read_log(spark, folder, "customer_feed")
    bad = logs.customer_quarantine(spark, folder)
    assert logs.customer_records(spark, folder).count() + bad.count() == feed.count()
    assert bad.select("ymd", "line").exceptAll(feed.select("ymd", "line")).isEmpty()


def test_a_load_leaves_no_shuffle_files(spark, tmp_path):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size())} if files.size() else set()

    logs = bank.BankLogs(**{name: spark.createDataFrame([], ddl) for name, ddl in bank.LOG_SCHEMAS.items()})
    codes = [(f"T{i}", "a type", dt.datetime(2024, 1, 1 + i), f"2024010{1 + i}") for i in range(5)]
    logs = logs.with_log("branch_type_log", spark.createDataFrame(codes, bank.LOG_SCHEMAS["branch_type_log"]))
    earlier = shuffles()
    bank.build_tables(spark, logs, str(tmp_path), ["branch_types_dim"])
    until = time.monotonic() + 20
    while left := {name for name in shuffles() - earlier if name.startswith("shuffle_")}:
        assert time.monotonic() < until, left
        time.sleep(0.2)
    assert bank.read_stored(spark, str(tmp_path), "branch_types_dim").count() == 5
