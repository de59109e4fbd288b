"""WARC archives written and read as streams of record chunks.

A payload travels as rows (record, chunk number, bytes), each with the SHA-1 state so far, so
neither digests nor archive files need a whole record in memory at once. Of records with equal
payloads only the first stores it; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read, stored
from starforge.session import run_folder

CHUNK = 65536
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def chunked(pages: DataFrame, size: int = CHUNK) -> DataFrame:
    """The html of every row, cut into chunks: all other columns, chunk, last and data.

    The chunks of a record follow each other in one partition. A null or empty page has one
    empty chunk.
    """
    whole = pages.withColumn("_payload", F.coalesce(F.col("html"), F.lit("")).cast("binary")).drop("html")
    last = F.greatest(F.ceil(F.octet_length("_payload") / size) - 1, F.lit(0)).cast("int")
    return (
        whole.withColumn("last", last)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("data", F.substring(F.col("_payload"), F.col("chunk") * size + 1, F.lit(size)))
        .drop("_payload")
    )


def base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and digest of each record, carried from chunk to chunk."""
    sha1, length = hashlib.sha1(), 0
    for frame in frames:
        done = []
        for record, page, chunk, last, data in frame[["record", "page_id", "chunk", "last", "data"]].itertuples(index=False):
            if chunk == 0:
                sha1, length = hashlib.sha1(), 0
            sha1.update(data)
            length += len(data)
            if chunk == last:
                done.append((record, page, length, base32(sha1)))
        out = pd.DataFrame(done, columns=["record", "page_id", "payload_bytes", "payload_digest"])
        yield out.astype({"page_id": "Int64"})


def record_heads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record, payload_bytes, payload_digest, record_type, refers_to) for every distinct row.

    Among equal payloads of at least ``least_bytes`` bytes the smallest page_id is the
    response and the others are revisits of it. Shorter payloads are all responses.
    """
    heads = stored(
        chunked(pages.withColumn("record", _record())).mapInPandas(
            _digests, "record long, page_id long, payload_bytes long, payload_digest string"
        ),
        "warc-heads",
    )
    first = stored(heads.groupBy("payload_digest").agg(F.min("page_id").alias("first")), "warc-first")
    again = (F.col("page_id") != F.col("first")) & (F.col("payload_bytes") >= least_bytes)
    return (
        heads.join(first, "payload_digest")
        .select(
            "record",
            "payload_bytes",
            "payload_digest",
            F.when(again, "revisit").otherwise("response").alias("record_type"),
            F.when(again, F.col("first")).alias("refers_to"),
        )
        .distinct()
    )


def _record():
    return F.xxhash64("page_id", "url", "html")


def _urn(page_id) -> str:
    return "<urn:page:%s>" % ("" if pd.isna(page_id) else int(page_id))


def _head(row) -> bytes:
    """The WARC and HTTP header lines of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    revisit = row.record_type == "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row.record_type}",
        f"WARC-Record-ID: {_urn(row.page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([] if row.url is None else [f"WARC-Target-URI: {quote(row.url, safe=':/?#[]@!$&()*+,;=')}"]),
        f"WARC-Payload-Digest: sha1:{row.payload_digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row.payload_bytes)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_urn(row.refers_to)}",
        ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes one compressed archive per task under ``folder``; returns (path, records).

    ``folder`` must be reachable from all executors. A file counts only if it is in the
    result, so what a failed or repeated task leaves behind is never read. Every row gives a
    record, equal rows equal ones. An empty table gives no records.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        records = 0
        with store.open_output_stream(path, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    if row.chunk == 0:
                        member = zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(member.compress(_head(row)))
                        records += 1
                    if row.record_type == "response":
                        out.write(member.compress(row.data))
                    if row.chunk == row.last:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pd.DataFrame({"path": [path], "records": [records]})

    pages = pages.select("page_id", "url", "html")
    heads = stored(record_heads(pages, least_bytes), "warc-records")
    own = pages.withColumn("record", _record())
    once = heads.where("record_type = 'response'").join(own, "record")
    bare = own.select("page_id", "url", F.lit("").alias("html"), "record").join(heads.where("record_type = 'revisit'"), "record")
    return stored(chunked(once.unionByName(bare)).mapInPandas(write, "path string, records long"), "warc-files")


def record_chunks(stream: io.BufferedIOBase, size: int = CHUNK) -> Iterator[tuple[dict, int, bytes, object]]:
    """(header fields, chunk number, bytes, SHA-1 so far) for every chunk of an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        status = stream.readline()
        http = [status]
        while http[-1] not in (b"\r\n", b""):
            http.append(stream.readline())
        left -= sum(map(len, http))
        fields |= {f"http-{k}": v for k, v in _fields(io.BytesIO(b"".join(http[1:]))).items()}
        sha1, number = hashlib.sha1(), 0
        while True:
            data = stream.read(min(size, left))
            left -= len(data)
            sha1.update(data)
            fields["last"] = left == 0
            yield fields, number, data, sha1
            number += 1
            if not left:
                break
            if not data:
                raise EOFError("the archive ends inside a record")


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(urn: str | None) -> int | None:
    found = re.search(r"-?\d+", urn or "")
    return int(found[0]) if found else None


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives in ``files``, its payload read chunk by chunk.

    Length and digest of a response come from the payload as read; those of a revisit from
    its header. ``folder`` is where the archives were written.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for path in (p for frame in frames for p in frame["path"]):
            rows, length = [], 0
            with store.open_input_stream(path, compression=None) as raw, gzip.open(io.BufferedReader(raw, CHUNK)) as stream:
                for fields, number, data, sha1 in record_chunks(stream):
                    length = len(data) + (length if number else 0)
                    if not fields["last"]:
                        continue
                    whole = fields["warc-type"] == "response"
                    url = fields.get("warc-target-uri")
                    rows.append(
                        (
                            _page(fields["warc-record-id"]),
                            None if url is None else unquote(url),
                            length if whole else int(fields["http-content-length"]),
                            base32(sha1) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
                            fields["warc-type"],
                            _page(fields.get("warc-refers-to")),
                        )
                    )
                    if len(rows) == 10_000:
                        yield _frame(rows)
                        rows = []
            yield _frame(rows)

    full = files.where("records > 0").select("path")
    return full.repartition(max(1, full.count())).mapInPandas(records, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, equal payloads stored once."""
    archive = f"{run_folder(spark, 'warc')}/archives"
    return read_archives(write_archives(read(spark, folder, "pages"), archive), archive).drop("url")
