"""The retail bank's warehouse: logs, table definitions and loads.

Eight change logs land one folder per arrival day (``ymd``). They feed ten
tables, parents before children:

    branch_types_dim, account_types_dim, transaction_types_dim, addresses_dim (type 1)
    branches_dim -> customers_dim -> accounts_dim (type 2, snowflaked)
    transactions_fact, daily_account_closing_balance_mart,
    monthly_account_average_balance_mart

A child row only sees parent rows that landed on or before its own arrival
day, so loading a whole range at once gives the same tables as loading the
days one by one. Stored dimensions keep that day in ``sys_landed`` (the day a
type 1 key first landed, or the day a type 2 version landed), which lets a
later load or a replay of an old day look parents up exactly as they were.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import audit_timestamp, key_of, key_text, partition_label, surrogate_key
from starforge.operators.changes import compress_first_seen, dedup_key_time, precombine_latest
from starforge.operators.dimensions import scd2
from starforge.operators.lookups import lookup, lookup_as_of
from starforge.operators.snapshots import daily_closing, month_to_date_average
from starforge.session import shuffles_removed
from starforge.sources.readers import Source, parse_json_lines, read_or_empty
from starforge.sources.tables import is_missing, overwrite_partitions, read_table, replace_all

# Declared schemas of the landed logs (the feed is raw JSON text lines).
LOG_SCHEMAS = {
    "branch_type_log": "branch_type_code string, description string, updated_time timestamp_ntz, ymd string",
    "account_type_log": "account_type_code string, description string, updated_time timestamp_ntz, ymd string",
    "transaction_type_log": "transaction_type_code string, description string, updated_time timestamp_ntz, ymd string",
    "address_log": (
        "address_id string, line_1 string, line_2 string, district string, city string, "
        "country string, updated_time timestamp_ntz, ymd string"
    ),
    "branch_log": "branch_id string, address_id string, branch_type_code string, updated_time timestamp_ntz, ymd string",
    "customer_feed": "ymd string, line string",
    "account_log": (
        "account_number bigint, account_status_code string, account_type_code string, "
        "customer_id string, current_balance double, updated_time timestamp_ntz, ymd string"
    ),
    "transaction_log": (
        "transaction_id string, transaction_type_code string, account_number bigint, "
        "transaction_status string, transaction_amount double, "
        "transaction_timestamp timestamp_ntz, ymd string"
    ),
}

# The record each good customer feed line carries.
CUSTOMER_RECORD = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("updated_time", T.TimestampNTZType()),
    ]
)

# Table names in load order: every parent comes before its children.
TABLES = [
    "branch_types_dim",
    "account_types_dim",
    "transaction_types_dim",
    "addresses_dim",
    "branches_dim",
    "customers_dim",
    "accounts_dim",
    "transactions_fact",
    "daily_account_closing_balance_mart",
    "monthly_account_average_balance_mart",
]

# Columns each table exposes, in order (stored dimensions add sys_landed and sys_arrived).
COLUMNS = {
    "branch_types_dim": ["branch_type_skey", "branch_type_code", "description", "updated_time", "sys_partition", "sys_created_time"],
    "account_types_dim": ["account_type_skey", "account_type_code", "description", "updated_time", "sys_partition", "sys_created_time"],
    "transaction_types_dim": ["transaction_type_skey", "transaction_type_code", "description", "updated_time", "sys_partition", "sys_created_time"],
    "addresses_dim": [
        "address_skey", "address_id", "line_1", "line_2", "district", "city", "country",
        "updated_time", "sys_partition", "sys_created_time",
    ],
    "branches_dim": [
        "branch_skey", "branch_id", "address_skey", "branch_type_skey", "updated_time",
        "sys_valid_from", "sys_valid_to", "sys_is_current", "sys_partition", "sys_created_time",
    ],
    "customers_dim": [
        "customer_skey", "customer_id", "address_skey", "branch_skey", "date_of_birth", "description",
        "updated_time", "sys_valid_from", "sys_valid_to", "sys_is_current", "sys_partition", "sys_created_time",
    ],
    "accounts_dim": [
        "account_skey", "account_number", "account_type_skey", "customer_skey", "account_status_code",
        "updated_time", "sys_valid_from", "sys_valid_to", "sys_is_current", "sys_partition", "sys_created_time",
    ],
    "transactions_fact": [
        "transaction_skey", "transaction_id", "transaction_type_skey", "account_skey", "transaction_status",
        "transaction_amount", "transaction_timestamp", "sys_partition", "sys_created_time",
    ],
    "daily_account_closing_balance_mart": [
        "account_closing_balance_skey", "account_skey", "account_number", "closing_balance",
        "updated_time", "date_str", "sys_partition", "sys_created_time",
    ],
    "monthly_account_average_balance_mart": [
        "account_average_balance_skey", "account_skey", "account_number", "average_balance",
        "updated_time", "month_str", "sys_partition", "sys_created_time",
    ],
}

# Type 1 tables: log, business key, surrogate key column.
SCD1 = {
    "branch_types_dim": ("branch_type_log", "branch_type_code", "branch_type_skey"),
    "account_types_dim": ("account_type_log", "account_type_code", "account_type_skey"),
    "transaction_types_dim": ("transaction_type_log", "transaction_type_code", "transaction_type_skey"),
    "addresses_dim": ("address_log", "address_id", "address_skey"),
}

# Which tables each table reads; a load writes these first.
PARENTS = {
    "branch_types_dim": [],
    "account_types_dim": [],
    "transaction_types_dim": [],
    "addresses_dim": [],
    "branches_dim": ["addresses_dim", "branch_types_dim"],
    "customers_dim": ["addresses_dim", "branches_dim"],
    "accounts_dim": ["account_types_dim", "customers_dim"],
    "transactions_fact": ["transaction_types_dim", "accounts_dim"],
    "daily_account_closing_balance_mart": ["accounts_dim"],
    "monthly_account_average_balance_mart": ["daily_account_closing_balance_mart"],
}

# Tables whose rows come dealt by month, to be written as they are.
BY_MONTH = {"daily_account_closing_balance_mart", "monthly_account_average_balance_mart"}

LANDED = "sys_landed"
# The day the stored image arrived: an earlier day loaded again must not replace it.
ARRIVED = "sys_arrived"


def needed(tables: list[str]) -> list[str]:
    """The tables and all their ancestors, in load order."""
    want: set[str] = set()

    def visit(t: str) -> None:
        if t not in want:
            want.add(t)
            for p in PARENTS[t]:
                visit(p)

    for t in tables:
        visit(t)
    return [t for t in TABLES if t in want]


@dataclass(frozen=True)
class BankLogs:
    """The eight landed logs as DataFrames with declared schemas."""

    branch_type_log: DataFrame
    account_type_log: DataFrame
    transaction_type_log: DataFrame
    address_log: DataFrame
    branch_log: DataFrame
    customer_feed: DataFrame
    account_log: DataFrame
    transaction_log: DataFrame

    @staticmethod
    def read(spark: SparkSession, folder: str, elsewhere: Mapping[str, str] | None = None) -> "BankLogs":
        """Reads ``<folder>/<log>.parquet`` for every log with its declared schema.

        ``elsewhere`` gives the paths of logs that land in other places. A log that never landed is
        empty; any other read error raises.
        """
        paths = {name: f"{folder}/{name}.parquet" for name in LOG_SCHEMAS} | dict(elsewhere or {})
        frames = {name: read_or_empty(spark, Source("parquet", paths[name], schema=ddl)) for name, ddl in LOG_SCHEMAS.items()}
        return BankLogs(**frames)

    def where(self, cond: Callable[[Column], Column]) -> "BankLogs":
        """The same logs restricted by a condition on the arrival day ``ymd``."""
        return BankLogs(**{n: getattr(self, n).where(cond(F.col("ymd"))) for n in LOG_SCHEMAS})

    def with_log(self, name: str, df: DataFrame) -> "BankLogs":
        return replace(self, **{name: df})

    def customers(self) -> DataFrame:
        """Good customer records of the feed (bad lines are set aside)."""
        good, _ = parse_json_lines(self.customer_feed, CUSTOMER_RECORD)
        return good

    def quarantine(self) -> DataFrame:
        """Customer feed lines that cannot be loaded, with the reason."""
        _, bad = parse_json_lines(self.customer_feed, CUSTOMER_RECORD)
        return bad


# ---------------------------------------------------------------- builders


def scd1_table(log: DataFrame, key: str, skey: str, load_time: Column, stored: DataFrame | None = None) -> DataFrame:
    """A type 1 table from its log: latest image per key, keyed, stamped,
    partitioned by event day, with the day the key first landed.

    With ``stored``, the stored rows of the log's keys compete with the log's
    rows: event time decides, and on equal times the latest arrival wins. Only
    rows of keys present in the log are returned (the rows to upsert).
    """
    cols = [c for c in log.columns if c != "ymd"]
    landed = log.groupBy(key).agg(F.min("ymd").alias(LANDED))
    best = precombine_latest(log, [key], "updated_time", "ymd").select(*cols, F.col("ymd").alias(ARRIVED))
    if stored is not None:
        keys = log.select(key).dropDuplicates()
        old = stored.join(keys, stored[key].eqNullSafe(keys[key]), "left_semi")
        old_landed = old.select(key, F.col(LANDED).alias("__old"))
        landed = landed.join(old_landed, landed[key].eqNullSafe(old_landed[key]), "left").select(
            landed[key], F.least(F.col(LANDED), F.col("__old")).alias(LANDED)
        )
        best = precombine_latest(best.unionByName(old.select(*cols, ARRIVED)), [key], "updated_time", ARRIVED)
    best = best.join(landed, best[key].eqNullSafe(landed[key]), "left").drop(landed[key])
    return best.select(
        surrogate_key(best, [key]).alias(skey),
        *cols,
        partition_label("updated_time").alias("sys_partition"),
        load_time.alias("sys_created_time"),
        LANDED,
        ARRIVED,
    )


def _scd1_parent(table: DataFrame, key: str, skey: str) -> DataFrame:
    return table.select(key, skey, LANDED)


def _lookup_scd1(rows: DataFrame, parent: DataFrame, key: str, skey: str, *, as_landed: bool = True) -> DataFrame:
    """Business code -> type 1 key among parent keys landed by the row's day."""
    p = _scd1_parent(parent, key, skey)
    return lookup(
        rows,
        p,
        key,
        F.col(skey),
        skey,
        arrival="ymd" if as_landed else None,
        parent_arrival=LANDED if as_landed else None,
    )


def _versions(table: DataFrame, key: str, skey: str) -> DataFrame:
    return table.select(F.col(key), F.col("updated_time"), F.col(skey), F.col(LANDED))


def _lookup_scd2(
    rows: DataFrame, parent: DataFrame, key: str, skey: str, at: str, *, null_safe: bool, as_landed: bool = True,
    log: DataFrame | None = None,
) -> DataFrame:
    """Business key -> key of the parent version valid at ``at`` among those landed by the row's day."""
    return lookup_as_of(
        rows,
        _versions(parent, key, skey),
        on=key,
        at=at,
        name=skey,
        version_on=key,
        version_time="updated_time",
        version_skey=skey,
        arrival="ymd" if as_landed else None,
        version_arrival=LANDED if as_landed else None,
        null_safe=null_safe,
        log=log,
    )


def _scd2_rows(log: DataFrame, key: str) -> DataFrame:
    """One row per (key, time): the latest landing wins; ``sys_landed`` is the
    first day that (key, time) landed, the day children may start to see it."""
    first = log.groupBy(key, "updated_time").agg(F.min("ymd").alias(LANDED))
    rows = dedup_key_time(log, [key], "updated_time")
    cond = rows[key].eqNullSafe(first[key]) & rows["updated_time"].eqNullSafe(first["updated_time"])
    return rows.join(first, cond, "left").drop(first[key]).drop(first["updated_time"])


def branches_rows(log: DataFrame, addresses: DataFrame, branch_types: DataFrame, *, as_landed: bool = True) -> DataFrame:
    rows = _scd2_rows(log, "branch_id")
    rows = _lookup_scd1(rows, addresses, "address_id", "address_skey", as_landed=as_landed)
    rows = _lookup_scd1(rows, branch_types, "branch_type_code", "branch_type_skey", as_landed=as_landed)
    return rows.select("branch_id", "address_skey", "branch_type_skey", "updated_time", LANDED, F.col("ymd").alias(ARRIVED))


def customers_rows(records: DataFrame, addresses: DataFrame, branches: DataFrame) -> DataFrame:
    rows = _scd2_rows(records, "customer_id")
    rows = _lookup_scd1(rows, addresses, "address_id", "address_skey")
    rows = _lookup_scd2(rows, branches, "branch_id", "branch_skey", "updated_time", null_safe=True)
    return rows.select(
        "customer_id", "address_skey", "branch_skey", "date_of_birth", "description", "updated_time", LANDED,
        F.col("ymd").alias(ARRIVED),
    )


TRACKED = ["account_status_code", "account_type_skey", "customer_skey"]


def accounts_rows(log: DataFrame, account_types: DataFrame, customers: DataFrame) -> DataFrame:
    """Account versions: lookups first, then each (account, arrival day) batch
    compressed to the first row of every tracked state plus its last row."""
    rows = dedup_key_time(log, ["account_number"], "updated_time")
    rows = _lookup_scd1(rows, account_types, "account_type_code", "account_type_skey")
    rows = _lookup_scd2(rows, customers, "customer_id", "customer_skey", "updated_time", null_safe=True)
    rows = rows.select(
        "account_number", "account_type_skey", "customer_skey", "account_status_code", "updated_time", "ymd"
    )
    kept = compress_first_seen(rows, ["account_number"], "ymd", "updated_time", TRACKED)
    return kept.withColumnRenamed("ymd", LANDED).withColumn(ARRIVED, F.col(LANDED))


SCD2 = {
    "branches_dim": (["branch_id"], "branch_skey"),
    "customers_dim": (["customer_id"], "customer_skey"),
    "accounts_dim": (["account_number"], "account_skey"),
}


def scd2_table(name: str, rows: DataFrame, load_time: Column) -> DataFrame:
    key, skey = SCD2[name]
    cols = [c for c in COLUMNS[name][1:] if not c.startswith("sys_")]
    return scd2(rows, key, "updated_time", skey, cols, load_time, extra=[LANDED, ARRIVED])


def fact_rows(
    log: DataFrame, transaction_types: DataFrame, accounts: DataFrame, load_time: Column, *, accounts_as_landed: bool = True
) -> DataFrame:
    """Transactions bound to their type and to the account version valid at
    event time, among versions landed by the row's day (or among all stored
    versions, with ``accounts_as_landed=False``)."""
    rows = dedup_key_time(log, ["transaction_id"], "transaction_timestamp")
    rows = _lookup_scd1(rows, transaction_types, "transaction_type_code", "transaction_type_skey")
    rows = _lookup_scd2(
        rows, accounts, "account_number", "account_skey", "transaction_timestamp",
        null_safe=False, as_landed=accounts_as_landed, log=log,
    )
    return rows.select(
        surrogate_key(rows, ["transaction_id", "transaction_timestamp"]).alias("transaction_skey"),
        "transaction_id",
        "transaction_type_skey",
        "account_skey",
        "transaction_status",
        "transaction_amount",
        "transaction_timestamp",
        partition_label("transaction_timestamp").alias("sys_partition"),
        load_time.alias("sys_created_time"),
    )


SNAPSHOT_PAYLOAD = ["account_status_code", "account_type_code", "customer_id", "current_balance"]


def month_sizes(accounts: DataFrame) -> dict[str, int]:
    """How many rows a month of closing balances has at most, and how many months there are.

    ``accounts``: account_number and ymd of what the balances start from; three values to the driver.
    """
    first, last, n = accounts.agg(F.min("ymd"), F.max("ymd"), F.approx_count_distinct("account_number")).first()
    if first is None:
        return {"month_rows": 0, "months": 1}
    months = 12 * (int(last[:4]) - int(first[:4])) + int(last[4:6]) - int(first[4:6]) + 1
    return {"month_rows": n * (31 if last[:6] != first[:6] else int(last[6:]) - int(first[6:]) + 1), "months": months}


def snapshot_rows(
    log: DataFrame, last_day: Column, load_time: Column, seed: DataFrame | None = None
) -> DataFrame:
    """Closing balance per account and day, idle accounts carried forward."""
    accounts = log.select("account_number", "ymd")
    if seed is not None:
        accounts = accounts.unionByName(seed.select("account_number", F.date_format("day", "yyyyMMdd").alias("ymd")))
    snap = daily_closing(
        log, "account_number", "updated_time", SNAPSHOT_PAYLOAD, last_day, seed=seed, image_key="account_skey", **month_sizes(accounts)
    )
    snap = snap.withColumn("date_str", F.col("day").cast("string"))
    return snap.select(
        key_of("__image", key_text(snap, ["date_str"])).alias("account_closing_balance_skey"),
        "account_skey",
        "account_number",
        F.col("current_balance").alias("closing_balance"),
        "updated_time",
        "date_str",
        F.replace("date_str", F.lit("-"), F.lit("")).alias("sys_partition"),
        load_time.alias("sys_created_time"),
    )


def snapshot_seed(snapshot: DataFrame) -> DataFrame:
    """Stored snapshot rows in the shape daily_closing takes as a seed.

    Only the balance is stored, so the other image columns are left NULL; a
    seed row never ties with a landed row, so they never decide anything.
    """
    return snapshot.select(
        "account_number",
        "updated_time",
        F.lit(None).cast("string").alias("account_status_code"),
        F.lit(None).cast("string").alias("account_type_code"),
        F.lit(None).cast("string").alias("customer_id"),
        F.col("closing_balance").alias("current_balance"),
        F.to_date("date_str").alias("day"),
    )


def mart_rows(snapshot: DataFrame, load_time: Column) -> DataFrame:
    """Month-to-date average closing balance per account and snapshot day."""
    sizes = month_sizes(snapshot.select("account_number", F.col("sys_partition").alias("ymd")))
    s = snapshot.select("account_number", "account_skey", "closing_balance", "updated_time", F.to_date("date_str").alias("__day"))
    avg = month_to_date_average(s, "account_number", "closing_balance", "__day", **sizes)
    avg = avg.withColumn("date_str", F.col("__day").cast("string")).withColumn("month_str", F.substring("date_str", 1, 7))
    return avg.select(
        surrogate_key(avg, ["account_number", "updated_time", "date_str", "month_str"]).alias(
            "account_average_balance_skey"
        ),
        "account_skey",
        "account_number",
        F.col("average").alias("average_balance"),
        "updated_time",
        "month_str",
        F.replace("date_str", F.lit("-"), F.lit("")).alias("sys_partition"),
        load_time.alias("sys_created_time"),
    )


# ---------------------------------------------------------------- storage


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; one that no load has written yet is empty, with its declared columns."""
    path = table_path(root, name)
    if is_missing(spark, path):
        return spark.createDataFrame([], declared_schema(spark, name))
    return read_table(spark, path)


@cache
def _declared(spark: SparkSession, name: str) -> T.StructType:
    logs = BankLogs(**{log: spark.createDataFrame([], ddl) for log, ddl in LOG_SCHEMAS.items()})
    return build_table(spark, logs, None, name, audit_timestamp()).schema


def declared_schema(spark: SparkSession, name: str) -> T.StructType:
    """The columns that a table's load gives it, whatever is in the logs."""
    return _declared(spark, name)


def store_quarantine(logs: BankLogs, root: str) -> str:
    """Writes the feed lines that cannot be loaded, with their reason, by arrival day.

    Loading a day again replaces its lines. Returns the table's path.
    """
    path = f"{root}/customer_quarantine"
    overwrite_partitions(logs.quarantine(), path, "ymd")
    return path


def last_day(log: DataFrame) -> Column:
    """The greatest arrival day of a log, as a date literal (one value to the driver)."""
    value = log.agg(F.max("ymd")).first()[0]
    return F.to_date(F.lit(value), "yyyyMMdd") if value is not None else F.lit(None).cast("date")


def build_table(spark: SparkSession, logs: BankLogs, root: str | None, name: str, load_time: Column) -> DataFrame:
    """The full content of one table from the logs, reading its stored parents (without a root, they are empty)."""

    def stored(t: str) -> DataFrame:
        return spark.createDataFrame([], declared_schema(spark, t)) if root is None else read_stored(spark, root, t)

    if name in SCD1:
        log, key, skey = SCD1[name]
        return scd1_table(getattr(logs, log), key, skey, load_time)
    if name == "branches_dim":
        rows = branches_rows(logs.branch_log, stored("addresses_dim"), stored("branch_types_dim"))
        return scd2_table(name, rows, load_time)
    if name == "customers_dim":
        rows = customers_rows(logs.customers(), stored("addresses_dim"), stored("branches_dim"))
        return scd2_table(name, rows, load_time)
    if name == "accounts_dim":
        rows = accounts_rows(logs.account_log, stored("account_types_dim"), stored("customers_dim"))
        return scd2_table(name, rows, load_time)
    if name == "transactions_fact":
        return fact_rows(logs.transaction_log, stored("transaction_types_dim"), stored("accounts_dim"), load_time)
    if name == "daily_account_closing_balance_mart":
        return snapshot_rows(logs.account_log, last_day(logs.account_log), load_time)
    if name == "monthly_account_average_balance_mart":
        return mart_rows(stored("daily_account_closing_balance_mart"), load_time)
    raise ValueError(f"unknown table {name}")


def backfill(
    spark: SparkSession, logs: BankLogs, root: str, tables: list[str] | None = None, load_time: Column | None = None
) -> dict[str, str]:
    """Loads every arrival day of the logs in one pass per table.

    Tables are written in load order, each partitioned by sys_partition, and
    each child reads its parents back from storage (which also cuts the
    lineage between stages). Starts from empty tables when none exist;
    running it again on the same input leaves every table unchanged apart
    from sys_created_time. Returns table name -> path.
    """
    return build_tables(spark, logs, root, needed(tables or TABLES), load_time)


def build_tables(
    spark: SparkSession, logs: BankLogs, root: str, names: list[str], load_time: Column | None = None
) -> dict[str, str]:
    """Loads exactly the named tables, parents first; other parents are read from root."""
    lt = load_time if load_time is not None else audit_timestamp()

    def load(name: str) -> None:
        if name == "customers_dim":
            store_quarantine(logs, root)
        replace_all(build_table(spark, logs, root, name, lt), table_path(root, name), "sys_partition", spread=name not in BY_MONTH)

    with shuffles_removed(spark):
        side_by_side(names, load)
    return {name: table_path(root, name) for name in names}


def side_by_side(names: Sequence[str], load: Callable[[str], None]) -> None:
    """Calls ``load`` for each table once its parents among ``names`` are loaded.

    Tables that don't depend on each other load at the same time, so that one's small last tasks
    don't leave the cluster idle. ``names`` are in load order; the first failure is raised, and
    tables below it aren't loaded.
    """
    jobs: dict[str, Future] = {}

    def after_parents(name: str, parents: list[Future]) -> None:
        for parent in parents:
            parent.result()
        load(name)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        for name in names:
            jobs[name] = pool.submit(after_parents, name, [jobs[p] for p in PARENTS[name] if p in jobs])
    for job in jobs.values():
        job.result()


def table_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """One row per table: table_name and row_count, as one Spark job."""
    frames = [
        read_stored(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in (tables or TABLES)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exposed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table with its public columns only."""
    return read_stored(spark, root, name).select(*COLUMNS[name])
