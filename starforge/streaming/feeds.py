"""The customer feed parsed as it lands.

Good lines and set-aside lines go to two Parquet folders through Spark's
file sink, which commits each micro-batch's files in its metadata log: a
batch run again after a failure replaces nothing and duplicates nothing, and
readers see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.bank import CUSTOMER_RECORD, LOG_SCHEMAS
from starforge.sources.readers import parse_json_lines
from starforge.streaming.landing import read_landing, run_to_end


def stream_customer_feed(
    spark: SparkSession,
    landing: str,
    parsed: str,
    quarantine: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Parses newly landed feed lines into ``parsed`` and sets bad lines aside in ``quarantine``."""
    lines = read_landing(spark, landing, LOG_SCHEMAS["customer_feed"], files_per_batch=files_per_batch)
    good, bad = parse_json_lines(lines, CUSTOMER_RECORD)
    run_to_end(good.writeStream.format("parquet").option("path", parsed), f"{checkpoint}/parsed")
    run_to_end(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")


def committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a file sink has committed (its metadata log decides which files count)."""
    return spark.read.schema(schema).parquet(path)
