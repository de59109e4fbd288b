"""The ten loaded tables equal their SQL definitions over the same logs."""

import pytest

from conftest import duck, rows
from starforge.plans import bank, bank_sql, warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_definitions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    root = warehouse.warehouse(spark, folder)
    con = duck(folder)
    for name in bank.TABLES:
        cols = [c for c in bank.COLUMNS[name] if c != "sys_created_time"]
        got = rows(bank.exposed(spark, root, name).select(*cols).collect())
        assert got == rows(con.sql(bank_sql.TABLE_SQL[name]).fetchall()), name


def test_type2_tables_have_sound_intervals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert warehouse.interval_violations(spark, folder).count() == 0


def test_backfill_again_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = warehouse.warehouse(spark, folder)
    before = {n: rows(bank.exposed(spark, root, n).drop("sys_created_time").collect()) for n in bank.TABLES}
    bank.backfill(spark, bank.BankLogs.read(spark, folder), root)
    for n in bank.TABLES:
        assert rows(bank.exposed(spark, root, n).drop("sys_created_time").collect()) == before[n], n


def test_undated_versions_leave_no_violation(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert warehouse.interval_violations(spark, folder).collect() == []
    assert warehouse.table(spark, folder, "accounts_dim").where("updated_time IS NULL AND NOT sys_is_current").count() > 0
