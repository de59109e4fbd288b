"""Keyed upkeep of day-partitioned tables: upsert, append, overwrite by partition, compaction.

A table is a folder of writes and a pointer::

    <table>/sys_write=7/sys_partition=20240105/part-...   what the seventh write left
    <table>/_live/00000007.json                           which of these folders make up the table

Every change first writes its partitions beside the old ones, then switches readers to them with one
new pointer file. A reader follows the newest pointer, so it sees a change whole or not at all, and
a write that stops half way leaves the table as it was: run it again and it replaces what it left.

A table has one writer at a time. Files that a change replaced stay until the next change, for the
sake of readers that still use them; then the process that wrote them removes them. Those of an
earlier process stay: ``replaced_folders`` lists them for whoever keeps the storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.changes import latest_order, top_one, with_keys_of

#: The folder name of rows without a partition value.
NO_LABEL = "__HIVE_DEFAULT_PARTITION__"
#: Partition folders that this process wrote; it removes no others.
_made: set[str] = set()
#: The last frame read of each table, with its pointer's number: its files are listed once.
_frames: dict[tuple[str, str], tuple[int, DataFrame]] = {}


def _hadoop(spark: SparkSession, path: str):
    """The file system of a path, and the path for it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


# ---------------------------------------------------------------- pointer


def pointer(spark: SparkSession, path: str) -> dict | None:
    """What the table consists of: number, format, partition column, schema, and its writes by partition."""
    names = [n for n in _names(spark, f"{path}/_live") if n.endswith(".json")]
    if not names:
        return None
    fs, p = _hadoop(spark, f"{path}/_live/{names[-1]}")
    stream = fs.open(p)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, old: dict | None, new: dict) -> None:
    """Makes ``new`` the table's content; the rename is the moment at which readers see it."""
    fs, made = _hadoop(spark, f"{path}/_live/{new['number']:08d}.tmp")
    stream = fs.create(made, True)
    try:
        stream.write(bytearray(json.dumps(new).encode()))
    finally:
        stream.close()
    _, final = _hadoop(spark, f"{path}/_live/{new['number']:08d}.json")
    if not fs.rename(made, final):
        raise RuntimeError(f"another writer changed {path}")
    if old is not None:
        _remove(spark, path, set(old["replaced"]) - _folders(new))


def _folders(live: dict, labels: Iterable[str | None] | None = None) -> set[str]:
    """The live partition folders, relative to the table, of all or some labels."""
    wanted = None if labels is None else set(labels)
    return {
        f"sys_write={n}/{name}" for name, writes in live["parts"].items() for n in writes if wanted is None or _label(name) in wanted
    }


def _label(name: str) -> str | None:
    value = unquote(name.split("=", 1)[1])
    return None if value == NO_LABEL else value


def _remove(spark: SparkSession, path: str, folders: Iterable[str]) -> None:
    for folder in {f"{path}/{f}" for f in folders} & _made:
        fs, p = _hadoop(spark, folder)
        fs.delete(p, True)
        _made.discard(folder)


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders that no longer belong to the table, or never did after a stopped write."""
    live = pointer(spark, path)
    writes = [n for n in _names(spark, path) if n.startswith("sys_write=")]
    found = {f"{w}/{name}" for w in writes for name in _names(spark, f"{path}/{w}") if "=" in name}
    return sorted(found - (_folders(live) if live else set()))


def clear_replaced(spark: SparkSession, path: str) -> list[str]:
    """Removes replaced folders at once, as an erasure needs; returns those of other processes, which stay."""
    _remove(spark, path, replaced_folders(spark, path))
    return replaced_folders(spark, path)


def is_missing(spark: SparkSession, path: str) -> bool:
    """Whether no table is there: nothing at all, or only what a stopped first write left."""
    return pointer(spark, path) is None and all(n.startswith("sys_write=") or n == "_live" for n in _names(spark, path))


def labels(spark: SparkSession, path: str) -> list[str]:
    """The table's partition labels in order, without the one for rows that have none."""
    live = pointer(spark, path)
    return sorted(v for v in map(_label, live["parts"]) if v is not None) if live else []


# ---------------------------------------------------------------- reading


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    text_partitions: Sequence[str] = ("sys_partition", "ymd"),
    only: Iterable[str | None] | None = None,
) -> DataFrame:
    """The current content of a stored table; with a schema, only its columns.

    ``only`` names the partition labels to read; the folders of others aren't even listed. A plain
    folder of Parquet files is read too; without a schema, its partition columns named in
    ``text_partitions`` are strings, so that labels such as 20240105 stay text.
    """
    live = pointer(spark, path)
    if live is None:
        return _read_plain(spark, path, schema, text_partitions)
    whole = only is None and schema is None
    key = (spark.sparkContext.applicationId, path)
    if whole and _frames.get(key, (None,))[0] == live["number"]:
        return _frames[key][1]
    if schema is None:
        schema = T.StructType.fromJson(live["schema"])
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    folders = sorted(f"{path}/{f}" for f in _folders(live, only))
    if folders:
        df = spark.read.format(live["format"]).schema(schema).option("basePath", path).load(folders).select(*schema.names)
    else:
        df = spark.createDataFrame([], schema)
    if whole:
        _frames[key] = (live["number"], df)
    return df


def _read_plain(spark: SparkSession, path: str, schema: str | T.StructType | None, text_partitions: Sequence[str]) -> DataFrame:
    if schema is None:
        fields = spark.read.parquet(path).schema.fields
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in text_partitions else f for f in fields])
    names = schema.names if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).names
    return spark.read.schema(schema).parquet(path).select(*names)


def read_partition(
    spark: SparkSession, path: str, column: str, value: str, schema: str | T.StructType | None = None
) -> DataFrame:
    """One partition of a table; only that folder is read."""
    return read_table(spark, path, schema, only=[value]).where(F.col(column) == F.lit(value))


def table_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The stored table, or a typed empty frame when it does not exist yet."""
    return spark.createDataFrame([], schema) if is_missing(spark, path) else read_table(spark, path, schema)


# ---------------------------------------------------------------- writing


def write_beside(
    df: DataFrame, path: str, partition_col: str, *, number: int, format: str = "parquet", spread: bool = True, rows_per_file: int = 0
) -> list[str]:
    """Writes partitions as the table's write ``number``, where no reader looks yet; returns their folder names.

    What an earlier, stopped write of this number left is replaced. Rows are first dealt by
    partition, so that each is written by few tasks; ``spread=False`` keeps the frame's own dealing.
    """
    spark = df.sparkSession
    folder = f"{path}/sys_write={number}"
    rows = df.hint("rebalance", partition_col) if spread else df
    writer = rows.write.format(format).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col)
    writer.option("maxRecordsPerFile", rows_per_file).save(folder)
    names = [n for n in _names(spark, folder) if "=" in n]
    _made.update(f"{folder}/{n}" for n in names)
    return names


def _commit(
    df: DataFrame, path: str, partition_col: str, *, keep: str, gone: Iterable[str | None] = (), format: str = "parquet", **how
) -> None:
    """Writes ``df`` and switches to it. ``keep``: all old files ("all"), those of other partitions ("others") or none."""
    spark = df.sparkSession
    old = pointer(spark, path)
    number = old["number"] + 1 if old else 1
    format = old["format"] if old else format
    names = write_beside(df, path, partition_col, number=number, format=format, **how)
    parts = dict(old["parts"]) if old and keep != "none" else {}
    lost = set(gone)
    parts = {name: writes for name, writes in parts.items() if _label(name) not in lost}
    for name in names:
        parts[name] = [*(parts.get(name, []) if keep == "all" else []), number]
    schema = old["schema"] if old and keep != "none" else json.loads(df.schema.json())
    new = {"number": number, "format": format, "partition": partition_col, "schema": schema, "parts": parts, "replaced": []}
    new["replaced"] = sorted(_folders(old) - _folders(new)) if old else []
    _switch(spark, path, old, new)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, *, format: str = "parquet", spread: bool = True) -> None:
    """Replaces exactly the partitions present in df; all others stay intact."""
    _commit(df, path, partition_col, keep="others", format=format, spread=spread)


def append(df: DataFrame, path: str, partition_col: str, *, rows_per_file: int = 0, format: str = "parquet") -> None:
    """Inserts rows into their partitions with no key lookup."""
    _commit(df, path, partition_col, keep="all", rows_per_file=rows_per_file, format=format)


def replace_all(df: DataFrame, path: str, partition_col: str, *, format: str = "parquet", spread: bool = True) -> None:
    """Makes df the table's whole content. A table without rows keeps its columns."""
    _commit(df, path, partition_col, keep="none", format=format, spread=spread)


def drop_partitions(spark: SparkSession, path: str, values: Sequence[str | None]) -> None:
    """Takes whole partitions out of a table."""
    old = pointer(spark, path)
    if old is None or not values:
        return
    parts = {name: writes for name, writes in old["parts"].items() if _label(name) not in set(values)}
    new = {**old, "number": old["number"] + 1, "parts": parts}
    new["replaced"] = sorted(_folders(old) - _folders(new))
    _switch(spark, path, old, new)


def merged(
    spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str], partition_col: str, *, moves: bool = True
) -> tuple[DataFrame, list[str | None]]:
    """What an upsert of ``batch`` writes: the new content of the partitions it touches, and their labels.

    These are the partitions that hold a replaced row (unless no row ever ``moves``) or receive one;
    their labels, one per day, come to the driver.
    """
    k = list(key)
    keys = batch.select(*k)
    touched = batch.select(partition_col)
    if moves:
        touched = touched.unionByName(with_keys_of(read_table(spark, path), keys, k, "left_semi").select(partition_col))
    found = [r[0] for r in touched.distinct().collect()]
    stored = read_table(spark, path, batch.schema, only=found)
    return with_keys_of(stored, keys, k, "left_anti").unionByName(batch), found


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: Sequence[str],
    partition_col: str,
    *,
    order_by: str | None = None,
    arrival: str | None = None,
    moves: bool = True,
    format: str = "parquet",
) -> DataFrame:
    """Keyed upsert into a partitioned table; returns the rows written.

    The batch is first reduced to one row per key (the greatest ``order_by``
    wins, when given). A batch row replaces the stored row with the same key
    (null-safe) wherever it lives, so a key moving to another partition leaves
    no copy behind; untouched keys stay. Only touched partitions are
    rewritten; one whose rows all moved away is taken out. With
    ``moves=False`` a key is known to stay in its partition (it is derived
    from the partition's value), and the table isn't searched for old rows.
    An empty batch writes nothing.
    """
    k = list(key)
    if order_by is not None:
        batch = top_one(batch, k, latest_order(batch, k, order_by, arrival))
    if pointer(spark, path) is None:
        append(batch, path, partition_col, format=format)
        return batch
    content, touched = merged(spark, batch, path, k, partition_col, moves=moves)
    if touched:
        _commit(content, path, partition_col, keep="others", gone=touched)
    return batch


def compact(
    spark: SparkSession,
    path: str,
    partition_col: str,
    *,
    rows_per_file: int = 1_000_000,
    partitions: Sequence[str] | None = None,
) -> None:
    """Rewrites partitions into few large files with the same rows.

    Each partition gets ceil(rows / rows_per_file) files: rows are spread over
    that many buckets by a hash of the whole row (repeatable if a task is
    retried), so big partitions are still written by several tasks.
    """
    df = read_table(spark, path, only=partitions)
    counts = df.groupBy(F.col(partition_col).alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    files = F.ceil(F.col("__n") / F.lit(rows_per_file)).cast("long")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), files)
    dealt = (
        df.join(F.broadcast(counts), F.col(partition_col).eqNullSafe(F.col("__p")))  # one row per day
        .withColumn("__b", bucket)
        .repartition(partition_col, "__b")
        .select(*df.columns)
    )
    _commit(dealt, path, partition_col, keep="others", spread=False)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files a table's reads touch (Spark's own file index, no listing of our own)."""
    return list(read_table(spark, path).inputFiles())
