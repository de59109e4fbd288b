"""Reports, audits and lookups over stored warehouse tables.

Every function takes the stored tables as DataFrames (read with
``bank.exposed`` or any other reader) and returns a DataFrame, so the same
report runs over a warehouse of any size: star joins are equi-joins on
surrogate keys that Spark plans as broadcast or sort-merge joins by measured
size, and every aggregate is a grouped aggregate, combined map-side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.keys import OPEN_END
from starforge.operators.changes import dedup_key_time
from starforge.operators.dimensions import close_current
from starforge.operators.lookups import lookup, lookup_as_of

SINCE = _dt.datetime(2024, 1, 1)


def amount_by_type_account(
    fact: DataFrame, types: DataFrame, accounts: DataFrame, since: _dt.datetime = SINCE
) -> DataFrame:
    """Total amount per (transaction type code, account number) since a time.

    Every status counts. Rows whose type or account key is -1 drop out of the
    inner joins. The time bound is also put on sys_partition, so only the
    partitions on or after its day are read.
    """
    f = fact.where(F.col("sys_partition") >= since.strftime("%Y%m%d")).where(
        F.col("transaction_timestamp") >= F.lit(since).cast("timestamp_ntz")
    )
    f = f.select("transaction_type_skey", "account_skey", "transaction_amount")
    t = types.select("transaction_type_skey", "transaction_type_code")
    a = accounts.select("account_skey", "account_number")
    joined = f.join(t, "transaction_type_skey").join(a, "account_skey")
    return joined.groupBy("transaction_type_code", "account_number").agg(
        F.sum("transaction_amount").alias("total_amount")
    )


def monthly_statement(fact: DataFrame, accounts: DataFrame, closing: DataFrame) -> DataFrame:
    """Opening and closing balance per account and month, with the month's transactions.

    The opening balance is that of the month before's last day. Transactions without a known account
    are left out; only successful ones add to the amount. NULL account numbers are one account.
    """
    day = F.to_date("date_str")
    balances = closing.groupBy("account_number", F.date_format(day, "yyyy-MM").alias("month_str")).agg(
        F.max_by("closing_balance", "date_str").alias("closing_balance")
    )
    month_ends = closing.where(day == F.last_day(day)).select(
        "account_number", F.date_format(F.date_add(day, 1), "yyyy-MM").alias("month_str"), F.col("closing_balance").alias("opening_balance")
    )
    success = F.coalesce(F.col("transaction_status") == "SUCCESS", F.lit(False))
    moved = (
        fact.join(accounts.select("account_skey", "account_number"), "account_skey")
        .groupBy("account_number", F.date_format("transaction_timestamp", "yyyy-MM").alias("month_str"))
        .agg(
            F.count("*").alias("transactions"), F.count_if(success).alias("successful"),
            F.sum(F.when(success, F.col("transaction_amount"))).alias("amount"),
        )
    )
    parts = [balances.withColumn("listed", F.lit(True)), month_ends, moved.withColumn("listed", F.lit(True))]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("transactions", "successful")]
    return (
        joined.groupBy("account_number", "month_str")
        .agg(F.max("opening_balance").alias("opening_balance"), F.max("closing_balance").alias("closing_balance"), *counts,
             F.max("amount").alias("amount"), F.max("listed").alias("listed"))
        .where("listed")
        .drop("listed")
    )


def balance_by_branch_day(closing: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts and their total closing balance per branch and day.

    An account counts for the branch that its own version leads to; unresolved keys drop out.
    """
    owners = (
        accounts.select("account_skey", "customer_skey")
        .join(customers.select("customer_skey", "branch_skey"), "customer_skey")
        .join(branches.select("branch_skey", "branch_id"), "branch_skey")
    )
    return (
        closing.select("account_skey", "sys_partition", "closing_balance")
        .join(owners.select("account_skey", "branch_id"), "account_skey")
        .groupBy("sys_partition", "branch_id")
        .agg(F.count("*").alias("accounts"), F.sum("closing_balance").alias("total_balance"))
    )


def _customers_branches(customers: DataFrame, branches: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "branch_skey", "sys_partition")
    b = branches.select("branch_skey", "branch_id")
    return c.join(b, "branch_skey")


def customers_by_branch_day(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Distinct customers with a version on each day, per branch, over all versions.

    It counts customers who changed that day, not headcount. Rows with an
    unresolved branch (-1) drop out.
    """
    j = _customers_branches(customers, branches)
    out = j.groupBy("sys_partition", "branch_id").agg(F.count_distinct("customer_id").alias("customer_count"))
    return out.orderBy("sys_partition", F.col("branch_id").asc_nulls_first())


def approx_customers_by_branch_day(customers: DataFrame, branches: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As customers_by_branch_day, with a HyperLogLog++ sketch per group.

    Each group keeps a fixed-size sketch instead of its set of ids, so a branch
    with a third of all customers costs no more memory than a small one. A
    group whose ids are all NULL still appears, counted 0 exactly as the exact
    report does.
    """
    j = _customers_branches(customers, branches)
    return j.groupBy("sys_partition", "branch_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customer_count")
    )


def first_rows(report: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of a (sys_partition, branch_id) report for display."""
    return report.orderBy("sys_partition", F.col("branch_id").asc_nulls_first()).limit(n)


def average_balance_as_of(mart: DataFrame, day: _dt.date) -> DataFrame:
    """Each account's month-to-date average on one day (one partition read)."""
    return mart.where(F.col("sys_partition") == day.strftime("%Y%m%d")).select(
        "month_str", "account_number", "average_balance"
    )


def star_walk(
    fact: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Each fact row with its account, customer, branch and branch city.

    Inner joins on surrogate keys; any -1 on the way drops the row.
    """
    f = fact.select("transaction_id", "transaction_timestamp", "account_skey")
    a = accounts.select("account_skey", "account_number", "customer_skey")
    c = customers.select("customer_skey", "customer_id", "branch_skey")
    b = branches.select("branch_skey", "branch_id", "address_skey")
    d = addresses.select("address_skey", "city")
    out = f.join(a, "account_skey").join(c, "customer_skey").join(b, "branch_skey").join(d, "address_skey")
    return out.select("transaction_id", "transaction_timestamp", "account_number", "customer_id", "branch_id", "city")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Names each stored table as a temporary view for ad hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Runs SQL over the stored tables, each under its own name."""
    register_views(tables)
    return spark.sql(query)


# Successful transaction volume per branch city and month, through the star.
CITY_MONTH_VOLUME_SQL = """
SELECT d.city, substr(f.sys_partition, 1, 6) AS month, count(*) AS transactions,
       sum(f.transaction_amount) AS total_amount
FROM transactions_fact f
JOIN accounts_dim a ON f.account_skey = a.account_skey
JOIN customers_dim c ON a.customer_skey = c.customer_skey
JOIN branches_dim b ON c.branch_skey = b.branch_skey
JOIN addresses_dim d ON b.address_skey = d.address_skey
WHERE f.transaction_status = 'SUCCESS'
GROUP BY d.city, substr(f.sys_partition, 1, 6)
"""


def dimension_as_of(customers: DataFrame, at: _dt.datetime) -> DataFrame:
    """The customer versions that were valid at one instant, one per customer."""
    t = F.lit(at).cast("timestamp_ntz")
    return customers.where((F.col("sys_valid_from") <= t) & (t < F.col("sys_valid_to"))).select(
        "customer_id", "updated_time", "date_of_birth", "description"
    )


def type_lookup(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Each transaction with the type key and description of its code."""
    t = types.select("transaction_type_code", "transaction_type_skey", F.col("description").alias("type_description"))
    out = lookup(
        transactions.select("transaction_id", "transaction_timestamp", "transaction_type_code"),
        t,
        "transaction_type_code",
        F.col("transaction_type_skey"),
        "transaction_type_skey",
        keep=["type_description"],
    )
    return out.select("transaction_id", "transaction_timestamp", "transaction_type_skey", "type_description")


def account_version_at(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction with the start of the account version valid at its time.

    NULL account numbers match the NULL account's versions. A time on a
    boundary belongs to the newer version.
    """
    t = transactions.select("transaction_id", "transaction_timestamp", "account_number")
    return lookup_as_of(
        t,
        accounts.select("account_number", "updated_time", "sys_valid_from"),
        on="account_number",
        at="transaction_timestamp",
        name="account_valid_from",
        version_on="account_number",
        version_time="updated_time",
        version_skey="sys_valid_from",
        null_safe=True,
        missing=None,
    )


def close_stored_current(stored: DataFrame, incoming_log: DataFrame) -> DataFrame:
    """Stored current branch versions closed by the key's earliest later incoming row."""
    incoming = dedup_key_time(incoming_log, ["branch_id"], "updated_time")
    closed = close_current(stored, incoming, ["branch_id"], "updated_time")
    return closed.select("branch_id", "updated_time", "sys_valid_from", "sys_valid_to", "sys_is_current")


def month_end_average(snapshot: DataFrame) -> DataFrame:
    """Mean closing balance per account and calendar month, with the days counted."""
    return snapshot.groupBy("account_number", F.substring("date_str", 1, 7).alias("month_str")).agg(
        F.avg("closing_balance").alias("average_balance"), F.count("closing_balance").alias("days")
    )


# Foreign keys of the warehouse: (table, key column, parent table, parent key).
FOREIGN_KEYS = [
    ("branches_dim", "address_skey", "addresses_dim", "address_skey"),
    ("branches_dim", "branch_type_skey", "branch_types_dim", "branch_type_skey"),
    ("customers_dim", "address_skey", "addresses_dim", "address_skey"),
    ("customers_dim", "branch_skey", "branches_dim", "branch_skey"),
    ("accounts_dim", "account_type_skey", "account_types_dim", "account_type_skey"),
    ("accounts_dim", "customer_skey", "customers_dim", "customer_skey"),
    ("transactions_fact", "transaction_type_skey", "transaction_types_dim", "transaction_type_skey"),
    ("transactions_fact", "account_skey", "accounts_dim", "account_skey"),
]
# Tables with foreign keys, and their key columns.
KEY_COLUMNS = {table: [column for owner, column, _, _ in FOREIGN_KEYS if owner == table] for table, *_ in FOREIGN_KEYS}


def load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table its rows, and how many have an unresolved (-1) foreign key; each table is read once."""
    frames = []
    for table, df in tables.items():
        keys = [column for owner, column, _, _ in FOREIGN_KEYS if owner == table]
        open_key = reduce(lambda a, b: a | b, [F.col(c) == -1 for c in keys], F.lit(False))
        frames.append(df.agg(F.count("*").alias("row_count"), F.count_if(open_key).alias("unresolved")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, frames)


# Type 2 tables and their business keys.
VERSIONED = {"branches_dim": "branch_id", "customers_dim": "customer_id", "accounts_dim": "account_number"}


def unresolved_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with -1 in each foreign key column, per table and partition; each table is read once."""
    frames = []
    for table, keys in KEY_COLUMNS.items():
        counts = tables[table].groupBy("sys_partition").agg(
            *[F.count_if(F.col(c) == -1).alias(c) for c in keys], F.count("*").alias("row_count")
        )
        by_key = F.inline(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("unresolved")) for c in keys]))
        frames.append(
            counts.select("sys_partition", "row_count", by_key).select(
                F.lit(table).alias("table_name"), "key_column", "sys_partition", "unresolved", "row_count"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def interval_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per broken rule of the type 2 tables; a sound warehouse gives none.

    'gap' or 'overlap': a version's end is not the next version's start.
    'current': not exactly one current version, or the current one is not open.
    'dangling': a foreign key that is neither -1 nor a key of its parent.
    """
    end = F.lit(OPEN_END).cast("timestamp_ntz")
    frames = []
    for table, key in VERSIONED.items():
        df = tables[table]
        text = F.coalesce(F.col(key).cast("string"), F.lit("NULL")).alias("business_key")
        w = Window.partitionBy(key).orderBy("sys_valid_from")
        nxt = F.lead("sys_valid_from").over(w)
        seq = df.select(key, "sys_valid_to", nxt.alias("__next"))
        bad_seq = seq.where(F.col("__next").isNotNull() & (F.col("sys_valid_to") != F.col("__next"))).select(
            text, F.when(F.col("sys_valid_to") > F.col("__next"), "overlap").otherwise("gap").alias("problem")
        )
        cur = df.groupBy(key).agg(
            F.count(F.when(F.col("sys_is_current"), 1)).alias("__n"),
            F.count(F.when(F.col("sys_is_current") & (F.col("sys_valid_to") != end), 1)).alias("__open"),
        )
        bad_cur = cur.where((F.col("__n") != 1) | (F.col("__open") > 0)).select(text, F.lit("current").alias("problem"))
        frames.append(bad_seq.unionByName(bad_cur).select(F.lit(table).alias("table_name"), "business_key", "problem"))
    for table, column, parent, pkey in FOREIGN_KEYS:
        if table not in VERSIONED:
            continue
        df = tables[table]
        key = VERSIONED[table]
        p = tables[parent].select(F.col(pkey).alias("__pk")).dropDuplicates()
        dangling = df.where(F.col(column) != -1).join(p, F.col(column) == F.col("__pk"), "left_anti")
        frames.append(
            dangling.select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col(key).cast("string"), F.lit("NULL")).alias("business_key"),
                F.lit("dangling").alias("problem"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
