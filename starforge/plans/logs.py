"""Operator jobs over the bank's landed change logs.

Each job reads one or two logs from a folder holding ``<log>.parquet`` and
applies one warehouse operator to the whole log, so its result can be checked
on its own. The SQL constants beside some jobs state the same result in plain
SQL over the logs as tables; tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_reformat, date_spine, month_start, shift_days
from starforge.functions.keys import audit_timestamp, open_interval_flag, partition_label, surrogate_key
from starforge.operators.changes import (
    compress_consecutive,
    compress_first_seen,
    dedup_key_time,
    first_per_key,
    precombine_latest,
    with_validity,
)
from starforge.operators.lookups import fill_unknown_key
from starforge.plans.bank import CUSTOMER_RECORD, LOG_SCHEMAS
from starforge.session import run_folder
from starforge.sources.readers import parse_json_lines
from starforge.sources.tables import overwrite_partitions, read_table


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed log with its declared schema, columns in declared order."""
    ddl = LOG_SCHEMAS[name]
    df = spark.read.schema(ddl).parquet(f"{folder}/{name}.parquet")
    return df.select(*[f.split()[0] for f in ddl.split(", ")])


# ------------------------------------------------------------ dedup and top-1


def account_rows_once(spark: SparkSession, folder: str) -> DataFrame:
    """One account_log row per (account_number, updated_time)."""
    return dedup_key_time(read_log(spark, folder, "account_log"), ["account_number"], "updated_time")


ACCOUNT_ROWS_ONCE_SQL = """
SELECT account_number, account_status_code, account_type_code, customer_id, current_balance, updated_time, ymd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_number, updated_time
    ORDER BY ymd DESC, account_status_code ASC NULLS FIRST, account_type_code ASC NULLS FIRST,
             customer_id ASC NULLS FIRST, current_balance ASC NULLS FIRST) AS rn
  FROM account_log)
WHERE rn = 1
"""


def latest_address_images(spark: SparkSession, folder: str) -> DataFrame:
    """The latest address_log image per address_id."""
    return precombine_latest(read_log(spark, folder, "address_log"), ["address_id"], "updated_time")


LATEST_ADDRESS_IMAGES_SQL = """
SELECT address_id, line_1, line_2, district, city, country, updated_time, ymd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY address_id
    ORDER BY updated_time DESC NULLS LAST, ymd DESC, line_1 ASC NULLS FIRST, line_2 ASC NULLS FIRST,
             district ASC NULLS FIRST, city ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
  FROM address_log)
WHERE rn = 1
"""


def first_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest account_log row per account_number."""
    return first_per_key(read_log(spark, folder, "account_log"), ["account_number"], "updated_time")


FIRST_ACCOUNT_ROWS_SQL = """
SELECT account_number, account_status_code, account_type_code, customer_id, current_balance, updated_time, ymd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_number
    ORDER BY updated_time ASC NULLS LAST, account_status_code ASC NULLS FIRST, account_type_code ASC NULLS FIRST,
             customer_id ASC NULLS FIRST, current_balance ASC NULLS FIRST, ymd ASC NULLS FIRST) AS rn
  FROM account_log)
WHERE rn = 1
"""


def last_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest account_log row per account_number."""
    return precombine_latest(read_log(spark, folder, "account_log"), ["account_number"], "updated_time")


LAST_ACCOUNT_ROWS_SQL = """
SELECT account_number, account_status_code, account_type_code, customer_id, current_balance, updated_time, ymd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_number
    ORDER BY updated_time DESC NULLS LAST, ymd DESC, account_status_code ASC NULLS FIRST,
             account_type_code ASC NULLS FIRST, customer_id ASC NULLS FIRST, current_balance ASC NULLS FIRST) AS rn
  FROM account_log)
WHERE rn = 1
"""

# ------------------------------------------------------------ compression

TRACKED_RAW = ["account_status_code", "account_type_code", "customer_id"]


def compressed_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each (account, arrival day) batch kept to the first row of every tracked
    state plus the batch's last row."""
    rows = account_rows_once(spark, folder)
    return compress_first_seen(rows, ["account_number"], "ymd", "updated_time", TRACKED_RAW)


COMPRESSED_ACCOUNT_CHANGES_SQL = f"""
WITH r AS ({ACCOUNT_ROWS_ONCE_SQL}),
f AS (
  SELECT *,
    row_number() OVER (PARTITION BY account_number, ymd, account_status_code, account_type_code, customer_id
                       ORDER BY updated_time) AS first_rn,
    row_number() OVER (PARTITION BY account_number, ymd ORDER BY updated_time DESC) AS last_rn
  FROM r)
SELECT account_number, account_status_code, account_type_code, customer_id, current_balance, updated_time, ymd
FROM f WHERE first_rn = 1 OR last_rn = 1
"""


def consecutive_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each (account, arrival day) batch kept to rows whose tracked state differs
    from the previous row's, plus the batch's first and last rows."""
    rows = account_rows_once(spark, folder)
    return compress_consecutive(rows, ["account_number"], "ymd", "updated_time", TRACKED_RAW)


CONSECUTIVE_ACCOUNT_CHANGES_SQL = f"""
WITH r AS ({ACCOUNT_ROWS_ONCE_SQL}),
f AS (
  SELECT *,
    lag(account_status_code) OVER w AS p1, lag(account_type_code) OVER w AS p2, lag(customer_id) OVER w AS p3,
    row_number() OVER w AS rn,
    row_number() OVER (PARTITION BY account_number, ymd ORDER BY updated_time DESC NULLS FIRST) AS last_rn
  FROM r
  WINDOW w AS (PARTITION BY account_number, ymd ORDER BY updated_time NULLS LAST))
SELECT account_number, account_status_code, account_type_code, customer_id, current_balance, updated_time, ymd
FROM f
WHERE rn = 1 OR last_rn = 1
   OR account_status_code IS DISTINCT FROM p1 OR account_type_code IS DISTINCT FROM p2
   OR customer_id IS DISTINCT FROM p3
"""

# ------------------------------------------------------------ windows


def address_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of address versions: each ends where the next starts."""
    rows = dedup_key_time(read_log(spark, folder, "address_log"), ["address_id"], "updated_time")
    return with_validity(rows, ["address_id"], "updated_time").select("address_id", "valid_from", "valid_to")


ADDRESS_VALIDITY_SQL = """
SELECT address_id, updated_time AS valid_from,
       lead(updated_time) OVER (PARTITION BY address_id ORDER BY updated_time NULLS FIRST) AS valid_to
FROM (SELECT DISTINCT address_id, updated_time FROM address_log)
"""


def address_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Address validity intervals with the current flag and the closed end."""
    df = address_validity(spark, folder)
    is_current, end = open_interval_flag("valid_to")
    return df.select(
        "address_id",
        F.col("valid_from").alias("sys_valid_from"),
        end.alias("sys_valid_to"),
        is_current.alias("sys_is_current"),
    )


ADDRESS_VALIDITY_FLAGS_SQL = f"""
SELECT address_id, valid_from AS sys_valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59.999') AS sys_valid_to,
       valid_to IS NULL AS sys_is_current
FROM ({ADDRESS_VALIDITY_SQL})
"""


def account_average_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's mean balance over all its rows, put on every row."""
    log = read_log(spark, folder, "account_log")
    means = log.groupBy(F.col("account_number").alias("__a")).agg(F.avg("current_balance").alias("avg_balance"))
    # Averages are summed before the shuffle, so no task holds all rows of a busy account.
    return log.join(means, F.col("account_number").eqNullSafe(F.col("__a"))).select(
        "account_number", "updated_time", "current_balance", "avg_balance"
    )


ACCOUNT_AVERAGE_ON_ROWS_SQL = """
SELECT account_number, updated_time, current_balance,
       avg(current_balance) OVER (PARTITION BY account_number) AS avg_balance
FROM account_log
"""

# ------------------------------------------------------------ aggregates


def amount_by_account_type_status(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount and row count per (account, type code, status)."""
    log = read_log(spark, folder, "transaction_log")
    return log.groupBy("account_number", "transaction_type_code", "transaction_status").agg(
        F.sum("transaction_amount").alias("total_amount"), F.count(F.lit(1)).alias("row_count")
    )


AMOUNT_BY_ACCOUNT_TYPE_STATUS_SQL = """
SELECT account_number, transaction_type_code, transaction_status,
       sum(transaction_amount) AS total_amount, count(*) AS row_count
FROM transaction_log
GROUP BY account_number, transaction_type_code, transaction_status
"""


def distinct_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts and transaction ids per arrival day."""
    log = read_log(spark, folder, "transaction_log")
    return log.groupBy("ymd").agg(
        F.count_distinct("account_number").alias("accounts"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


DISTINCT_PER_DAY_SQL = """
SELECT ymd, count(DISTINCT account_number) AS accounts, count(DISTINCT transaction_id) AS transactions
FROM transaction_log GROUP BY ymd
"""


def heavy_accounts(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all distinct transactions.

    Shares are exact: per-account counts are a grouped aggregate (combined on
    the map side, so the settlement account's tenth of all rows is reduced in
    every task before the shuffle) and the total, one number, is summed from
    those counts.
    """
    log = read_log(spark, folder, "transaction_log")
    once = dedup_key_time(log, ["transaction_id"], "transaction_timestamp")
    counts = once.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    shares = counts.select("account_number", (F.col("n") / F.lit(max(total, 1))).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


# ------------------------------------------------------------ plain frame operations


def union_branches_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """branch_log and address_log rows in one frame, matched by column name."""
    return read_log(spark, folder, "branch_log").unionByName(
        read_log(spark, folder, "address_log"), allowMissingColumns=True
    )


UNION_BRANCHES_ADDRESSES_SQL = """
SELECT branch_id, address_id, branch_type_code, updated_time, ymd,
       NULL::VARCHAR AS line_1, NULL::VARCHAR AS line_2, NULL::VARCHAR AS district, NULL::VARCHAR AS city,
       NULL::VARCHAR AS country
FROM branch_log
UNION ALL
SELECT NULL, address_id, NULL, updated_time, ymd, line_1, line_2, district, city, country FROM address_log
"""


def projected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions narrowed to five columns, one renamed and one literal."""
    log = read_log(spark, folder, "transaction_log")
    return log.select(
        "transaction_id",
        "account_number",
        F.col("transaction_amount").alias("amount"),
        "transaction_timestamp",
        F.lit("core").alias("source"),
    )


PROJECTED_TRANSACTIONS_SQL = """
SELECT transaction_id, account_number, transaction_amount AS amount, transaction_timestamp, 'core' AS source
FROM transaction_log
"""


def february_deposits_and_treasury(spark: SparkSession, folder: str) -> DataFrame:
    """February arrivals that are successful deposits or touch the settlement account."""
    log = read_log(spark, folder, "transaction_log")
    cond = ((F.col("transaction_status") == "SUCCESS") & (F.col("transaction_type_code") == "DEP")) | (
        F.col("account_number") == 1
    )
    return log.where(F.col("ymd").between("20240201", "20240229")).where(F.coalesce(cond, F.lit(False)))


FEBRUARY_DEPOSITS_AND_TREASURY_SQL = """
SELECT * FROM transaction_log
WHERE ymd BETWEEN '20240201' AND '20240229'
  AND coalesce((transaction_status = 'SUCCESS' AND transaction_type_code = 'DEP') OR account_number = 1, false)
"""


def transactions_with_known_account(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with a NULL account number marked -1."""
    log = read_log(spark, folder, "transaction_log").select("transaction_id", "transaction_timestamp", "account_number")
    return fill_unknown_key(log, ["account_number"])


TRANSACTIONS_WITH_KNOWN_ACCOUNT_SQL = """
SELECT transaction_id, transaction_timestamp, coalesce(account_number, -1) AS account_number FROM transaction_log
"""

# ------------------------------------------------------------ column functions


def account_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate key of every distinct (account_number, updated_time)."""
    pairs = read_log(spark, folder, "account_log").select("account_number", "updated_time").dropDuplicates()
    return pairs.select("account_number", "updated_time", surrogate_key(pairs, ["account_number", "updated_time"]).alias("skey"))


def transaction_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's event day as its yyyyMMdd partition label."""
    log = read_log(spark, folder, "transaction_log")
    return log.select("transaction_id", "transaction_timestamp", partition_label("transaction_timestamp").alias("sys_partition"))


TRANSACTION_DAY_LABELS_SQL = """
SELECT transaction_id, transaction_timestamp, strftime(transaction_timestamp, '%Y%m%d') AS sys_partition
FROM transaction_log
"""


def stamped_addresses(spark: SparkSession, folder: str, load_time: _dt.datetime | None = _dt.datetime(2024, 4, 15)) -> DataFrame:
    """Address rows stamped with one load time."""
    log = read_log(spark, folder, "address_log")
    return log.select("address_id", "updated_time", audit_timestamp(load_time).alias("sys_created_time"))


STAMPED_ADDRESSES_SQL = """
SELECT address_id, updated_time, TIMESTAMP '2024-04-15 00:00:00' AS sys_created_time FROM address_log
"""


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "account_log").select("ymd").dropDuplicates()


def day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival day label with its date and month labels."""
    return _days(spark, folder).select(
        "ymd", date_reformat("ymd", "yyyyMMdd", "yyyy-MM-dd").alias("date_str"),
        date_reformat("ymd", "yyyyMMdd", "yyyy-MM").alias("month_str"),
    )


DAY_LABELS_SQL = """
SELECT DISTINCT ymd, strftime(strptime(ymd, '%Y%m%d'), '%Y-%m-%d') AS date_str,
       strftime(strptime(ymd, '%Y%m%d'), '%Y-%m') AS month_str
FROM account_log
"""


def day_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival day with the day before, the day after and its month's first day."""
    d = _days(spark, folder).select(F.to_date("ymd", "yyyyMMdd").alias("day"))
    return d.select("day", shift_days("day", -1).alias("prev_day"), shift_days("day", 1).alias("next_day"),
                    month_start("day").alias("month_start"))


DAY_NEIGHBOURS_SQL = """
SELECT day, day - 1 AS prev_day, day + 1 AS next_day, date_trunc('month', day)::DATE AS month_start
FROM (SELECT DISTINCT strptime(ymd, '%Y%m%d')::DATE AS day FROM account_log)
"""


def arrival_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day from the first to the last arrival day of account_log."""
    bounds = read_log(spark, folder, "account_log").agg(
        F.to_date(F.min("ymd"), "yyyyMMdd").alias("lo"), F.to_date(F.max("ymd"), "yyyyMMdd").alias("hi")
    )
    return date_spine(bounds, "lo", "hi")


ARRIVAL_CALENDAR_SQL = """
SELECT unnest(generate_series(min(strptime(ymd, '%Y%m%d'))::DATE, max(strptime(ymd, '%Y%m%d'))::DATE,
       INTERVAL 1 DAY))::DATE AS day
FROM account_log
"""

# ------------------------------------------------------------ customer feed


def customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the good customer feed lines."""
    good, _ = parse_json_lines(read_log(spark, folder, "customer_feed"), CUSTOMER_RECORD)
    return good


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Customer feed lines that cannot be loaded, with the reason, as stored by arrival day."""
    _, bad = parse_json_lines(read_log(spark, folder, "customer_feed"), CUSTOMER_RECORD)
    path = f"{run_folder(spark, 'quarantine')}/customer_quarantine"
    overwrite_partitions(bad, path, "ymd")
    return read_table(spark, path, bad.schema)
