"""Running daily totals per transaction type from the landing stream.

A row counts only if it arrived at most ``allowed_days`` after its event
day; rows equal in (transaction_id, transaction_timestamp) count once, the
latest arrival winning. An event day closes once a row of a later arrival
day than its last allowed one has been seen (the logs land in arrival-day
order), and its totals are written then, once.

State lives in Parquet tables under one folder, partitioned by event day:

    pending/  the winning row per transaction key of the days still open
    totals/   one row per (event_day, transaction_type_code) of closed days
    arrivals/ the greatest arrival day seen, one small file per batch

Each micro-batch reads only the pending partitions of the event days it
touches. A closed day takes no more rows, so a batch run again after a
failure leaves the totals as they were; a closed day's pending rows are
removed by the next batch, after the one that closed it has committed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.changes import dedup_key_time
from starforge.plans.bank import LOG_SCHEMAS
from starforge.session import checkpoint_root
from starforge.sources.tables import _exists, drop_partitions, labels, overwrite_partitions, read_table
from starforge.streaming.landing import read_landing, run_to_end

DAY = "event_label"
TOTALS_SCHEMA = "event_day date, transaction_type_code string, amount double, transactions bigint"


def _labels(df: DataFrame, col: str) -> list[str]:
    """Distinct day labels of a frame (at most one per calendar day)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """A state table with its day labels kept as text."""
    return read_table(spark, path, text_partitions=(DAY,))


def _stored_labels(spark: SparkSession, path: str) -> list[str]:
    return labels(spark, path)


def _label_after(label: str, days: int) -> str:
    d = _dt.datetime.strptime(label, "%Y%m%d").date() + _dt.timedelta(days=days)
    return d.strftime("%Y%m%d")


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DAY, "event_day", "transaction_type_code").agg(
        F.sum("transaction_amount").alias("amount"), F.count(F.lit(1)).alias("transactions")
    )


def _close(spark: SparkSession, state: str, days: list[str]) -> None:
    """Writes the totals of ``days`` from their pending rows."""
    if not days:
        return
    pending = _read(spark, f"{state}/pending").where(F.col(DAY).isin(days))
    overwrite_partitions(_totals(pending), f"{state}/totals", DAY)


def stream_daily_totals(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    *,
    allowed_days: int = 2,
    files_per_batch: int | None = None,
) -> None:
    """Runs the stream over everything landed so far, keeping its state under ``state``."""
    checkpoint_root(spark)  # staged rows go under the cluster's checkpoint folder
    source = read_landing(spark, landing, LOG_SCHEMAS["transaction_log"], files_per_batch=files_per_batch)
    pending_path, totals_path, arrivals_path = f"{state}/pending", f"{state}/totals", f"{state}/arrivals"

    def each_batch(df: DataFrame, batch_id: int) -> None:
        closed = set(_stored_labels(spark, totals_path))
        # Pending rows of days closed by an earlier, committed batch are no longer needed.
        stale = [d for d in _stored_labels(spark, pending_path) if d in closed]
        if stale:
            drop_partitions(spark, pending_path, stale)

        event_day = F.to_date("transaction_timestamp")
        lateness = F.datediff(F.to_date("ymd", "yyyyMMdd"), event_day)
        rows = (
            df.where(lateness <= allowed_days)
            .withColumn("event_day", event_day)
            .withColumn(DAY, F.date_format(event_day, "yyyyMMdd"))
        )
        if closed:
            rows = rows.where(~F.col(DAY).isin(sorted(closed)))
        rows = rows.checkpoint(eager=True)
        touched = _labels(rows, DAY)
        if touched:
            merged = rows
            if _stored_labels(spark, pending_path):
                merged = read_table(spark, pending_path, rows.schema, only=touched).unionByName(rows)
            winners = dedup_key_time(merged, ["transaction_id"], "transaction_timestamp")
            overwrite_partitions(winners, pending_path, DAY)

        seen = df.agg(F.max("ymd")).first()[0]
        if seen is not None:
            spark.createDataFrame([(seen, batch_id)], "ymd string, batch_id bigint").coalesce(1).write.mode(
                "append"
            ).parquet(arrivals_path)
        if not _exists(spark, arrivals_path):
            return
        mark = spark.read.parquet(arrivals_path).agg(F.max("ymd")).first()[0]
        open_days = [d for d in _stored_labels(spark, pending_path) if d not in closed]
        _close(spark, state, [d for d in open_days if _label_after(d, allowed_days) < mark])

    run_to_end(source.writeStream.foreachBatch(each_batch), checkpoint)


def close_all(spark: SparkSession, state: str) -> None:
    """Closes every day still open, once the input has ended for good."""
    closed = set(_stored_labels(spark, f"{state}/totals"))
    _close(spark, state, [d for d in _stored_labels(spark, f"{state}/pending") if d not in closed])


def daily_totals(spark: SparkSession, state: str) -> DataFrame:
    """The totals of the closed days."""
    return _read(spark, f"{state}/totals").select(
        "event_day", "transaction_type_code", "amount", "transactions"
    )
