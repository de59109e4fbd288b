"""Warehouse jobs over a folder of landed logs.

Each job reads the eight logs from ``<folder>/<log>.parquet``, loads the
warehouse tables it needs into a run folder under the session's checkpoint
dir (parents before children, each table partitioned by ``sys_partition``)
and answers from the stored tables. Within one session the tables built for
a folder are reused by later jobs, so a report after a load costs no second
load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import bank, reports
from starforge.plans.logs import read_log
from starforge.session import run_folder
from starforge.sources.tables import read_partition, read_table

_built: dict[tuple, tuple[str, set[str]]] = {}


def warehouse(spark: SparkSession, folder: str, tables: list[str] | None = None) -> str:
    """Root of a warehouse loaded from the folder's logs holding at least ``tables``.

    Tables are loaded once per session and set of log files; new files mean a new warehouse.
    """
    logs = bank.BankLogs.read(spark, folder)
    files = frozenset(f for name in bank.LOG_SCHEMAS for f in getattr(logs, name).inputFiles())
    key = (spark.sparkContext.applicationId, folder, files)
    want = bank.needed(tables or bank.TABLES)
    if key not in _built:
        _built[key] = (run_folder(spark, "warehouse"), set())
    root, done = _built[key]
    missing = [t for t in want if t not in done]
    if missing:
        bank.build_tables(spark, logs, root, missing)
        done.update(missing)
    return root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One loaded table with its public columns."""
    return bank.exposed(spark, warehouse(spark, folder, [name]), name)


def tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    root = warehouse(spark, folder, names)
    return {n: bank.exposed(spark, root, n) for n in names}


# ------------------------------------------------------------ the ten loads


def branch_types_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 branch types: the latest image per code, keyed and stamped."""
    return table(spark, folder, "branch_types_dim")


def account_types_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 account types: the latest image per code, keyed and stamped."""
    return table(spark, folder, "account_types_dim")


def transaction_types_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 transaction types: the latest image per code, keyed and stamped."""
    return table(spark, folder, "transaction_types_dim")


def addresses_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 addresses: the latest image per address id, keyed and stamped."""
    return table(spark, folder, "addresses_dim")


def branches_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 branches with address and branch type keys."""
    return table(spark, folder, "branches_dim")


def customers_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 customers from the raw feed, with address and branch version keys."""
    return table(spark, folder, "customers_dim")


def accounts_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 accounts, each day's changes compressed, balance left out."""
    return table(spark, folder, "accounts_dim")


def transactions_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions bound to their type and account version, once per key."""
    return table(spark, folder, "transactions_fact")


def closing_balance_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closing balance per account, idle accounts carried forward."""
    return table(spark, folder, "daily_account_closing_balance_mart")


def month_to_date_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date average closing balance per account and day."""
    return table(spark, folder, "monthly_account_average_balance_mart")


def backfill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all ten tables over every arrival day; one row count per table."""
    return bank.table_counts(spark, warehouse(spark, folder))


# ------------------------------------------------------------ reports


def amount_by_type_account(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount per transaction type and account since 2024-01-01."""
    t = tables(spark, folder, ["transactions_fact", "transaction_types_dim", "accounts_dim"])
    return reports.amount_by_type_account(t["transactions_fact"], t["transaction_types_dim"], t["accounts_dim"])


def customers_by_branch_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers who changed, per day and branch."""
    t = tables(spark, folder, ["customers_dim", "branches_dim"])
    return reports.customers_by_branch_day(t["customers_dim"], t["branches_dim"])


def approx_customers_by_branch_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct customers who changed, per day and branch."""
    t = tables(spark, folder, ["customers_dim", "branches_dim"])
    return reports.approx_customers_by_branch_day(t["customers_dim"], t["branches_dim"])


def first_customers_by_branch_day(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the customers-by-branch-day report."""
    return reports.first_rows(customers_by_branch_day(spark, folder), 10)


def average_balance_at_quarter_end(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's month-to-date average as of 2024-03-31."""
    return reports.average_balance_as_of(month_to_date_mart(spark, folder), _dt.date(2024, 3, 31))


def city_month_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ad hoc SQL over the stored tables as views: volume per branch city and month."""
    names = ["transactions_fact", "accounts_dim", "customers_dim", "branches_dim", "addresses_dim"]
    return reports.sql_over_views(spark, tables(spark, folder, names), reports.CITY_MONTH_VOLUME_SQL)


def star_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction walked through account, customer, branch and address."""
    t = tables(spark, folder, ["transactions_fact", "accounts_dim", "customers_dim", "branches_dim", "addresses_dim"])
    return reports.star_walk(
        t["transactions_fact"], t["accounts_dim"], t["customers_dim"], t["branches_dim"], t["addresses_dim"]
    )


def customers_mid_february(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension as it was at 2024-02-15 00:00."""
    return reports.dimension_as_of(customers_dim(spark, folder), _dt.datetime(2024, 2, 15))


def transaction_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its type key and description."""
    return reports.type_lookup(read_log(spark, folder, "transaction_log"), transaction_types_dim(spark, folder))


def transaction_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with the start of its account version at event time."""
    return reports.account_version_at(read_log(spark, folder, "transaction_log"), accounts_dim(spark, folder))


def month_end_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean closing balance per account and calendar month."""
    return reports.month_end_average(closing_balance_snapshot(spark, folder))


def unresolved_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved (-1) foreign keys per table, key column and partition."""
    return reports.unresolved_keys(tables(spark, folder, list(reports.KEY_COLUMNS)))


def interval_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Broken interval, current-row or foreign-key rules of the type 2 tables."""
    return reports.interval_violations(tables(spark, folder, bank.needed(list(reports.VERSIONED))))


def account_versions_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Stored account versions read with a declared four-column schema."""
    root = warehouse(spark, folder, ["accounts_dim"])
    schema = "account_number bigint, sys_valid_from timestamp_ntz, sys_valid_to timestamp_ntz, sys_is_current boolean"
    return read_table(spark, bank.table_path(root, "accounts_dim"), schema)


def prior_day_snapshot(spark: SparkSession, folder: str, run_day: _dt.date = _dt.date(2024, 3, 31)) -> DataFrame:
    """The closing-balance partition of the day before the run day, read alone."""
    root = warehouse(spark, folder, ["daily_account_closing_balance_mart"])
    prior = (run_day - _dt.timedelta(days=1)).strftime("%Y%m%d")
    part = read_partition(
        spark, bank.table_path(root, "daily_account_closing_balance_mart"), "sys_partition", prior
    )
    return part.select("account_number", "closing_balance", "updated_time", "date_str")


def branches_closed_in_march(spark: SparkSession, folder: str) -> DataFrame:
    """Branch versions stored before March closed by March's incoming rows."""
    logs = bank.BankLogs.read(spark, folder)
    before = logs.where(lambda d: d < "20240301")
    root = run_folder(spark, "close-current")
    bank.backfill(spark, before, root, ["branches_dim"])
    stored = bank.read_stored(spark, root, "branches_dim")
    incoming = logs.branch_log.where(F.col("ymd") >= "20240301")
    return reports.close_stored_current(stored, incoming)


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's monthly statement."""
    names = ["transactions_fact", "accounts_dim", "daily_account_closing_balance_mart"]
    return reports.monthly_statement(*[table(spark, folder, name) for name in names])


def branch_day_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Total closing balance per branch and day."""
    names = ["daily_account_closing_balance_mart", "accounts_dim", "customers_dim", "branches_dim"]
    return reports.balance_by_branch_day(*[table(spark, folder, name) for name in names])
