"""Reports and lookups over the warehouse equal their SQL; planted faults are found."""

import datetime as dt

import pytest

from conftest import duck
from starforge.functions.keys import OPEN_END
from starforge.plans import bank, bank_sql, reports, reports_sql, warehouse
from starforge.sources.tables import is_missing


@pytest.fixture(scope="module")
def tables(data_dir):
    """DuckDB with the logs and the ten warehouse tables, built from their definitions."""
    con = duck(f"{data_dir}/odd")
    for name, sql in bank_sql.TABLE_SQL.items():
        columns = ", ".join(c for c in bank.COLUMNS[name] if c != "sys_created_time")
        con.sql(f"CREATE TABLE {name} AS SELECT * FROM ({sql}) AS t({columns})")
    return con


def test_sketched_customer_counts_are_close(spark, data_dir, tables):
    exact = {r[:2]: r[2] for r in tables.sql(reports_sql.CUSTOMERS_BY_BRANCH_DAY_SQL).fetchall()}
    got = {tuple(r)[:2]: r[2] for r in warehouse.approx_customers_by_branch_day(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.1 * n) for k, n in exact.items())


def test_planted_interval_faults_are_found(spark):
    """Versions are made up: one gap, one overlap, one second current row, one dangling key."""
    end = dt.datetime.fromisoformat(OPEN_END)
    day = lambda n: dt.datetime(2024, 1, n)
    interval = "sys_valid_from timestamp_ntz, sys_valid_to timestamp_ntz, sys_is_current boolean"

    def keys(name):
        return spark.createDataFrame([(1,)], f"{name} long")

    found = reports.interval_violations(
        {
            "addresses_dim": keys("address_skey"),
            "branch_types_dim": keys("branch_type_skey"),
            "account_types_dim": keys("account_type_skey"),
            "branches_dim": spark.createDataFrame(
                [("sound", 1, 1, -1, day(1), day(3), False), ("sound", 2, 1, 1, day(3), end, True),
                 ("gap", 3, 1, 1, day(1), day(2), False), ("gap", 4, 1, 1, day(3), end, True)],
                f"branch_id string, branch_skey long, address_skey long, branch_type_skey long, {interval}",
            ),
            "customers_dim": spark.createDataFrame(
                [("overlap", 1, 1, 1, day(1), day(4), False), ("overlap", 2, 1, 1, day(3), end, True)],
                f"customer_id string, customer_skey long, address_skey long, branch_skey long, {interval}",
            ),
            "accounts_dim": spark.createDataFrame(
                [(7, 1, 1, 1, day(1), day(3), True), (7, 2, 1, 1, day(3), end, True), (8, 3, 1, 99, day(1), end, True)],
                f"account_number long, account_skey long, account_type_skey long, customer_skey long, {interval}",
            ),
        }
    )
    assert {tuple(r) for r in found.collect()} == {
        ("branches_dim", "gap", "gap"),
        ("customers_dim", "overlap", "overlap"),
        ("accounts_dim", "7", "current"),
        ("accounts_dim", "8", "dangling"),
    }


def test_audits_load_only_the_tables_they_read(spark, tmp_path):
    """No log has landed here, so every table that is loaded is empty."""
    unread = {warehouse.interval_violations: "transactions_fact", warehouse.unresolved_key_counts: "daily_account_closing_balance_mart"}
    for i, (audit, table) in enumerate(unread.items()):
        folder = f"{tmp_path}/{i}"
        assert audit(spark, folder).collect() == []
        root = warehouse.warehouse(spark, folder, ["accounts_dim"])
        assert not is_missing(spark, f"{root}/accounts_dim") and is_missing(spark, f"{root}/{table}")
