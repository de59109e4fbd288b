"""Readers: any Spark format by name, day ranges, raw JSON feeds, JDBC."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Schema = str | T.StructType


@dataclass(frozen=True)
class Source:
    """What to read: a format name, where, pass-through options and a schema.

    With a schema the read applies it (and projects to it); without one the
    format infers it. For ``jdbc``, ``options`` carry ``url`` and ``dbtable``
    or ``query`` (the query wins when both are set).
    """

    format: str
    path: str | Sequence[str] | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    schema: Schema | None = None


def _as_struct(spark: SparkSession, schema: Schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def read(spark: SparkSession, source: Source) -> DataFrame:
    """Reads a source; any failure (unknown format, unreadable data) raises."""
    opts = dict(source.options)
    if source.format == "jdbc":
        return read_jdbc(spark, opts)
    reader = spark.read.format(source.format).options(**opts)
    if source.schema is not None:
        reader = reader.schema(source.schema)
    df = reader.load(source.path) if source.path is not None else reader.load()
    if source.schema is not None:
        df = df.select(*_as_struct(spark, source.schema).fieldNames())
    return df


def _is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_or_empty(spark: SparkSession, source: Source) -> DataFrame:
    """Reads a source, or gives a typed empty frame if its path does not exist.

    This is how a first load starts. Only a missing path means empty: any
    other error (corrupt file, unknown format) is raised.
    """
    try:
        return read(spark, source)
    except AnalysisException as err:
        if not _is_missing_path(err) or source.schema is None:
            raise
        return spark.createDataFrame([], _as_struct(spark, source.schema))


def _days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    if start > end:
        raise ValueError(f"date range is reversed: {start} > {end}")
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def read_date_range(
    spark: SparkSession,
    root: str,
    start: _dt.date,
    end: _dt.date,
    *,
    format: str = "parquet",
    schema: Schema | None = None,
    column: str = "ymd",
    pattern: str = "yyyyMMdd",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every day folder ``root/<column>=<day>`` of an inclusive range, as one frame.

    The range is real dates (a reversed range raises). The root is read once
    and filtered on the partition column, so Spark prunes to the days in the
    range, reads each once and skips days that never landed. Declare the
    partition column as a string in ``schema`` to keep labels such as
    20240105 as text.
    """
    _days(start, end)
    fmt = pattern.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
    lo, hi = start.strftime(fmt), end.strftime(fmt)
    reader = spark.read.format(format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root).where(F.col(column).between(lo, hi))


def day_paths(template: str, start: _dt.date, end: _dt.date, pattern: str = "yyyyMMdd") -> list[str]:
    """The distinct paths a ``{{day}}`` template names over a range, in day order.

    A template without a placeholder names one path, not one per day.
    """
    fmt = pattern.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
    seen: list[str] = []
    for d in _days(start, end):
        p = template.replace("{{day}}", d.strftime(fmt))
        if p not in seen:
            seen.append(p)
    return seen


def read_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Reads a database table or query through JDBC; a query wins over a table."""
    opts = dict(options)
    if "query" in opts and "dbtable" in opts:
        opts.pop("dbtable")
    return spark.read.format("jdbc").options(**opts).load()


TIME_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def parse_json_lines(
    feed: DataFrame,
    schema: T.StructType,
    *,
    line: str = "line",
    time_field: str = "updated_time",
    time_pattern: str = "yyyy-MM-dd HH:mm:ss.SSS",
    keep: Sequence[str] = ("ymd",),
) -> tuple[DataFrame, DataFrame]:
    """Splits raw JSON text lines into typed rows and set-aside lines.

    Each line, white space around it ignored, must be one complete JSON object
    with ``time_field`` a string of ``time_pattern``. Good lines give one row
    each, typed by ``schema`` (strings decoded, dates that are not real dates
    become NULL, unknown fields ignored). Bad lines are returned unchanged
    with ``reason``: 'blank', 'not_json' or 'bad_time'. Everything is a JVM
    expression over the line, so it runs in the scan's tasks.
    """
    text = F.regexp_replace(F.col(line), r"^\s+|\s+$", "")
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    # Spark's parser stops after the first object; inside brackets anything after it is an error.
    objects = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(as_text), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    )
    parsed = F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))
    stamp = F.col("__j")[time_field]
    good_time = stamp.rlike(TIME_FORM) & F.try_to_timestamp(stamp, F.lit(time_pattern)).isNotNull()
    whole_object = text.startswith("{") & text.endswith("}") & F.col("__j").isNotNull()
    reason = (
        F.when(F.length(text) == 0, "blank")
        .when(~F.coalesce(whole_object, F.lit(False)), "not_json")
        .when(~F.coalesce(good_time, F.lit(False)), "bad_time")
    )
    staged = feed.withColumn("__j", parsed).withColumn("__reason", reason)

    def typed(f: T.StructField) -> Column:
        raw = F.col("__j")[f.name]
        if isinstance(f.dataType, T.DateType):
            return F.when(raw.rlike(DATE_FORM), F.try_to_date(raw, "yyyy-MM-dd")).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            return F.to_timestamp_ntz(raw, F.lit(time_pattern)).alias(f.name)
        return raw.cast(f.dataType).alias(f.name)

    good = staged.where(F.col("__reason").isNull()).select(*[typed(f) for f in schema.fields], *keep)
    bad = staged.where(F.col("__reason").isNotNull()).select(*keep, F.col(line), F.col("__reason").alias("reason"))
    return good, bad
