"""Keys and system columns stamped on every warehouse row."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# End of an open validity interval: the far-future sentinel of type 2 tables.
OPEN_END = "9999-12-31 23:59:59.999"


def _encoded(c: str, dtype: T.DataType) -> Column:
    """One key part as text that cannot be confused with another part.

    NULL is 'n'; a string carries its byte length, so ('a', NULL) and
    (NULL, 'a') differ and no separator inside a value can shift parts.
    Zone-less times are written as they stand, with microseconds; instants as
    microseconds since 1970. Neither depends on the session's time zone.
    """
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        body = F.concat(F.lit("s"), F.octet_length(col).cast("string"), F.lit(":"), col)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        body = F.concat(F.lit("i"), col.cast("string"))
    elif isinstance(dtype, T.TimestampNTZType):
        # date_format would go through the session's zone, where some wall-clock times don't exist.
        wall = F.rpad(col.cast("string"), 26, "0")
        body = F.concat(F.lit("t"), F.overlay(wall, F.lit("."), 20))
    elif isinstance(dtype, T.TimestampType):
        body = F.concat(F.lit("u"), F.unix_micros(col).cast("string"))
    elif isinstance(dtype, T.DateType):
        body = F.concat(F.lit("d"), F.date_format(col, "yyyy-MM-dd"))
    else:
        text = col.cast("string")
        body = F.concat(F.lit("x"), F.octet_length(text).cast("string"), F.lit(":"), text)
    return F.when(col.isNull(), F.lit("n")).otherwise(body)


def surrogate_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Repeatable non-negative 64-bit key of one or more columns.

    The parts are encoded without ambiguity, hashed with MD5 and the first 60
    bits kept. It depends only on the values, so every run and machine gives
    the same key, and it is built from Spark expressions (no Python per row).
    """
    return key_of(key_text(df, cols))


def key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """The text that the surrogate key of ``cols`` is made of.

    Texts of several lists of columns, given to ``key_of`` in order, make the key of all their
    columns. So a part that many rows share can be written out once.
    """
    if not cols:
        raise ValueError("a surrogate key needs at least one column")
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[_encoded(c, types[c]) for c in cols])


def key_of(*texts: str | Column) -> Column:
    """The surrogate key of columns written out by ``key_text``."""
    return F.conv(F.substring(F.md5(F.concat_ws("|", *texts)), 1, 15), 16, 10).cast("bigint")


def surrogate_key_sql(cols: Sequence[tuple[str, str]]) -> str:
    """The same key as DuckDB SQL, for checks: cols are (expression, kind).

    kind is one of 'string', 'int', 'timestamp', 'date'.
    """
    parts = []
    for expr, kind in cols:
        if kind == "string":
            body = f"'s' || strlen({expr})::VARCHAR || ':' || {expr}"
        elif kind == "int":
            body = f"'i' || ({expr})::VARCHAR"
        elif kind == "timestamp":
            body = f"'t' || strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
        elif kind == "date":
            body = f"'d' || strftime({expr}, '%Y-%m-%d')"
        else:
            raise ValueError(kind)
        parts.append(f"CASE WHEN {expr} IS NULL THEN 'n' ELSE {body} END")
    text = " || '|' || ".join(parts)
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


def partition_label(ts: str | Column) -> Column:
    """The wall-clock day of an event time as yyyyMMdd text.

    On a zone-less timestamp the label never depends on the session zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyyMMdd")


def open_interval_flag(valid_to: str | Column) -> tuple[Column, Column]:
    """(is_current, closed end) for a possibly open interval end.

    A NULL end means the version is current; its end becomes the sentinel.
    """
    col = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    is_current = col.isNull()
    end = F.coalesce(col, F.lit(OPEN_END).cast("timestamp_ntz"))
    return is_current, end


def audit_timestamp(load_time: _dt.datetime | str | None = None) -> Column:
    """The load time to stamp on rows.

    A given load_time is used as is; otherwise the wall clock is read once on
    the driver, so every row written by one run carries the same time.
    """
    if load_time is None:
        return F.lit(_dt.datetime.now(_dt.timezone.utc))
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(load_time).cast("timestamp")


def with_audit(df: DataFrame, load_time: Column | None = None, name: str = "sys_created_time") -> DataFrame:
    """Adds the load-time column."""
    return df.withColumn(name, load_time if load_time is not None else audit_timestamp())
