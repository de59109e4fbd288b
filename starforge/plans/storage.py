"""Storage jobs over the landed logs: each source and sink round-trips a log.

Every job writes into a fresh run folder under the session's checkpoint dir
and returns what it reads back, so a format, save mode, partitioning or
upsert can be checked against the log it started from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.keys import audit_timestamp, partition_label
from starforge.operators.changes import precombine_latest
from starforge.plans import bank
from starforge.plans.bank import LOG_SCHEMAS
from starforge.plans.bank_sql import CLOSING_BALANCES_SQL
from starforge.plans.logs import read_log
from starforge.session import run_folder
from starforge.sources.readers import Source, read, read_date_range
from starforge.sources.sinks import Sink, write
from starforge.sources.tables import (
    append,
    compact,
    data_files,
    merged,
    overwrite_partitions,
    pointer,
    read_table,
    replace_all,
    upsert,
    write_beside,
)

# How each text format writes and reads zone-less millisecond times.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
# White space around a value is part of it.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIME_OPTIONS,
}


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True if two frames hold the same multiset of rows (two distributed diffs)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def format_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_log written as Parquet, ORC and CSV and read back by format name.

    Each copy is read with the declared schema, the Parquet copy also with an
    inferred one; all four reads must hold the same rows, or it raises.
    Returns the CSV read.
    """
    log = read_log(spark, folder, "transaction_log")
    ddl = LOG_SCHEMAS["transaction_log"]
    root = run_folder(spark, "formats")
    opts = {"parquet": {}, "orc": {}, "csv": CSV_OPTIONS}
    reads = {}
    for fmt, o in opts.items():
        write(log, Sink(fmt, f"{root}/{fmt}", mode="error", options=o))
        reads[fmt] = read(spark, Source(fmt, f"{root}/{fmt}", options=o, schema=ddl))
    reads["inferred"] = read(spark, Source("parquet", f"{root}/parquet"))
    for name, df in reads.items():
        if not _same_rows(reads["csv"], df.select(*log.columns)):
            raise AssertionError(f"the {name} read differs from the CSV read")
    return reads["csv"]


def day_range_read(
    spark: SparkSession, folder: str, start: _dt.date = _dt.date(2024, 2, 1), end: _dt.date = _dt.date(2024, 2, 29)
) -> DataFrame:
    """account_log stored one folder per ymd, read back over an inclusive day range."""
    log = read_log(spark, folder, "account_log")
    root = run_folder(spark, "days")
    write(log, Sink("parquet", f"{root}/account_log", mode="error", partition_by=["ymd"]))
    return read_date_range(spark, f"{root}/account_log", start, end, schema=LOG_SCHEMAS["account_log"])


NESTED_SCHEMA = "id bigint, tags array<string>, attrs map<string,int>, owner struct<name:string,credit:decimal(18,2)>"


def nested_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows as nested records, written as JSON lines and read back typed."""
    log = read_log(spark, folder, "account_log")
    nested = log.select(
        F.col("account_number").alias("id"),
        F.array("account_status_code", "account_type_code").alias("tags"),
        F.create_map(F.lit("day"), F.col("ymd").cast("int")).alias("attrs"),
        F.struct(
            F.col("customer_id").alias("name"),
            F.round("current_balance", 2).cast("decimal(18,2)").alias("credit"),
        ).alias("owner"),
    )
    root = run_folder(spark, "nested")
    write(nested, Sink("json", f"{root}/nested", mode="error", options={"ignoreNullFields": "false"}))
    return read(spark, Source("json", f"{root}/nested", schema=NESTED_SCHEMA))


SINK_FORMATS = ["parquet", "orc", "json", "csv"]
SAVE_MODES = ["overwrite", "append", "ignore", "error"]


def save_modes(spark: SparkSession, folder: str) -> DataFrame:
    """address_log written twice per (format, mode); rows read back after the second write.

    overwrite keeps one copy, append two, ignore the first; error raises on
    the second write and keeps the first.
    """
    log = read_log(spark, folder, "address_log")
    ddl = LOG_SCHEMAS["address_log"]
    root = run_folder(spark, "modes")
    counts = []
    for fmt in SINK_FORMATS:
        o = CSV_OPTIONS if fmt == "csv" else TIME_OPTIONS if fmt == "json" else {}
        for mode in SAVE_MODES:
            path = f"{root}/{fmt}-{mode}"
            write(log, Sink(fmt, path, mode="error", options=o))
            try:
                write(log, Sink(fmt, path, mode=mode, options=o))
            except AnalysisException:
                if mode != "error":
                    raise
            back = read(spark, Source(fmt, path, options=o, schema=ddl))
            counts.append((fmt, mode, back.count()))
    return spark.createDataFrame(counts, "format string, mode string, rows bigint")


def partitioned_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """account_log written with one folder per ymd and read back, ymd still text."""
    log = read_log(spark, folder, "account_log")
    root = run_folder(spark, "partitioned")
    write(log, Sink("parquet", f"{root}/account_log", mode="error", partition_by=["ymd"]))
    return read_table(spark, f"{root}/account_log", LOG_SCHEMAS["account_log"])


def capped_writers(spark: SparkSession, folder: str, writers: int = 4) -> DataFrame:
    """transaction_log written by at most ``writers`` tasks: files written and rows read back."""
    log = read_log(spark, folder, "transaction_log")
    path = f"{run_folder(spark, 'capped')}/transaction_log"
    write(log, Sink("parquet", path, mode="error", max_writers=writers))
    back = read_table(spark, path, LOG_SCHEMAS["transaction_log"])
    if not _same_rows(back, log):
        raise AssertionError("rows read back differ from the log")
    return spark.createDataFrame([(len(data_files(spark, path)), back.count())], "data_files bigint, rows bigint")


def _address_upsert(spark: SparkSession, folder: str, partition: str) -> DataFrame:
    log = read_log(spark, folder, "address_log")
    if partition == "sys_partition":
        log = log.withColumn("sys_partition", partition_label("updated_time"))
    path = f"{run_folder(spark, 'upsert')}/addresses"
    stored = precombine_latest(log.where(F.col("ymd") < "20240301"), ["address_id"], "updated_time")
    upsert(spark, stored, path, ["address_id"], partition)
    batch = precombine_latest(log.where(F.col("ymd") >= "20240301"), ["address_id"], "updated_time")
    upsert(spark, batch, path, ["address_id"], partition)
    return read_table(spark, path).select(*log.columns)


def address_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest addresses before March upserted with the latest from March on, stored by arrival day."""
    return _address_upsert(spark, folder, "ymd")


def address_upsert_moving(spark: SparkSession, folder: str) -> DataFrame:
    """As address_upsert, stored by event day, so an updated key moves partition."""
    return _address_upsert(spark, folder, "sys_partition").select("address_id", "updated_time", "sys_partition")


def address_upsert_stopped(spark: SparkSession, folder: str, since: str = "20240301") -> DataFrame:
    """What readers of addresses_dim find after an upsert stopped half way, and after it ran again.

    The rows landed from ``since`` on are upserted into the table of the earlier ones. The first try
    ends when half of the partitions it touches are written.
    """
    logs = bank.BankLogs.read(spark, folder)
    root = run_folder(spark, "stopped-upsert")
    lt = audit_timestamp()
    bank.build_tables(spark, logs.where(lambda day: day < since), root, ["addresses_dim"], lt)
    path = bank.table_path(root, "addresses_dim")

    def seen(moment: str) -> DataFrame:
        rows = read_table(spark, path).select(F.lit(moment).alias("moment"), "address_id", "city", "updated_time", "sys_partition")
        return rows.checkpoint(eager=True)

    late = logs.address_log.where(F.col("ymd") >= since)
    batch = bank.scd1_table(late, "address_id", "address_skey", lt, stored=read_table(spark, path)).persist()
    content, touched = merged(spark, batch, path, ["address_skey"], "sys_partition")
    first = sorted(day for day in touched if day is not None)[: len(touched) // 2]
    write_beside(content.where(F.col("sys_partition").isin(first)), path, "sys_partition", number=pointer(spark, path)["number"] + 1)
    stopped = seen("stopped")
    upsert(spark, batch, path, ["address_skey"], "sys_partition")
    batch.unpersist()
    return stopped.unionByName(seen("finished"))


def daily_appends(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_log appended one arrival day at a time into event-day partitions."""
    log = read_log(spark, folder, "transaction_log").withColumn(
        "sys_partition", partition_label("transaction_timestamp")
    )
    path = f"{run_folder(spark, 'append')}/transactions"
    days = sorted(r[0] for r in log.select("ymd").distinct().collect())
    for d in days:
        append(log.where(F.col("ymd") == d), path, "sys_partition")
    return read_table(spark, path).select(*log.columns)


def compacted(spark: SparkSession, folder: str, slice_rows: int = 1000) -> DataFrame:
    """transaction_log appended day by day in files of at most ``slice_rows`` rows, then compacted."""
    log = read_log(spark, folder, "transaction_log")
    path = f"{run_folder(spark, 'compact')}/transactions"
    for day in sorted(r[0] for r in log.select("ymd").distinct().collect()):
        append(log.where(F.col("ymd") == day), path, "ymd", rows_per_file=slice_rows)
    compact(spark, path, "ymd")
    return read_table(spark, path).select(*log.columns)


# What each storage job must read back, stated in SQL over the landed logs.
FORMAT_ROUND_TRIP_SQL = "SELECT * FROM transaction_log"

DAY_RANGE_READ_SQL = "SELECT * FROM account_log WHERE ymd BETWEEN '20240201' AND '20240229'"

PARTITIONED_ROUND_TRIP_SQL = "SELECT * FROM account_log"

SAVE_MODES_SQL = """
WITH n AS (SELECT count(*) AS n FROM address_log),
modes(mode, copies) AS (VALUES ('overwrite', 1), ('append', 2), ('ignore', 1), ('error', 1)),
formats(format) AS (VALUES ('parquet'), ('orc'), ('json'), ('csv'))
SELECT format, mode, copies * n AS rows FROM formats, modes, n
"""

_LATEST_ADDRESS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY address_id
    ORDER BY updated_time DESC NULLS LAST, ymd DESC NULLS LAST, line_1 NULLS FIRST,
             line_2 NULLS FIRST, district NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS rn
  FROM address_log WHERE {cond}) WHERE rn = 1
"""

ADDRESS_UPSERT_SQL = f"""
WITH stored AS ({_LATEST_ADDRESS.format(cond="ymd < '20240301'")}),
batch AS ({_LATEST_ADDRESS.format(cond="ymd >= '20240301'")})
SELECT * FROM batch
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.address_id IS NOT DISTINCT FROM s.address_id)
"""

ADDRESS_UPSERT_MOVING_SQL = f"""
SELECT address_id, updated_time, strftime(updated_time, '%Y%m%d') AS sys_partition
FROM ({ADDRESS_UPSERT_SQL})
"""

DAILY_APPENDS_SQL = "SELECT *, strftime(transaction_timestamp, '%Y%m%d') AS sys_partition FROM transaction_log"

COMPACTED_SQL = "SELECT * FROM transaction_log"


def snapshot_days_overwritten(spark: SparkSession, folder: str, days: tuple[str, ...] = ("20240330", "20240331")) -> DataFrame:
    """The closing snapshot written by day, then a batch for ``days`` overwritten by partition.

    The batch holds those days' rows of even account numbers with the
    balance cleared; every other day's partition must come back untouched.
    """
    from starforge.plans import warehouse

    cols = ["account_number", "date_str", "closing_balance", "sys_partition"]
    snap = warehouse.closing_balance_snapshot(spark, folder).select(*cols)
    path = f"{run_folder(spark, 'dynamic')}/closing"
    replace_all(snap, path, "sys_partition")
    batch = snap.where(F.col("sys_partition").isin(list(days)) & (F.col("account_number") % 2 == 0)).withColumn(
        "closing_balance", F.lit(None).cast("double")
    )
    overwrite_partitions(batch, path, "sys_partition")
    return read_table(spark, path).select(*cols)

SNAPSHOT_DAYS_OVERWRITTEN_SQL = f"""
WITH s AS ({CLOSING_BALANCES_SQL})
SELECT account_number, date_str, closing_balance, sys_partition FROM s
WHERE sys_partition NOT IN ('20240330', '20240331')
UNION ALL
SELECT account_number, date_str, CAST(NULL AS DOUBLE), sys_partition FROM s
WHERE sys_partition IN ('20240330', '20240331') AND account_number % 2 = 0
"""

_ADDRESSES = """
SELECT '{moment}' AS moment, address_id, city, updated_time, strftime(updated_time, '%Y%m%d') AS sys_partition FROM ({rows})
"""

# The table before the stopped upsert, and after the finished one.
ADDRESS_UPSERT_STOPPED_SQL = " UNION ALL ".join(
    _ADDRESSES.format(moment=moment, rows=_LATEST_ADDRESS.format(cond=cond))
    for moment, cond in (("stopped", "ymd < '20240301'"), ("finished", "true"))
)
