"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with equal texts form a group that must stay in one shard. Each group falls into a
bundle by the hash of its text, so the number of bundles is fixed whatever the corpus size;
differencing then spreads the bundles over the shards. Only bundle totals reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read, running_start, spread


def difference(sizes: dict[int, int], n_bins: int) -> dict[int, int]:
    """Item -> bin, by repeatedly joining the two partial partitions of largest spread.

    A partial partition holds ``n_bins`` columns. The heaviest column of one is put on the
    lightest of the other, so their differences cancel.
    """
    heap = []
    for item, size in sorted(sizes.items()):
        columns = [(0, [])] * (n_bins - 1) + [(size, [item])]
        heap.append((-size if n_bins > 1 else 0, item, columns))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = []
        for (size_a, items_a), (size_b, items_b) in zip(a, reversed(b)):
            more, less = (items_a, items_b) if len(items_a) >= len(items_b) else (items_b, items_a)
            if less:
                more.extend(less)
            joined.append((size_a + size_b, more))
        joined.sort(key=lambda column: column[0])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], tie, joined))
    return {item: k for _, _, columns in heap for k, (_, items) in enumerate(columns) for item in items}


def balanced_shards(
    docs: DataFrame, n_shards: int = 16, bundles: int = 16384, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds size, text_crc32, shard and slot to every row.

    size: UTF-8 bytes of the text plus 1 (a null text has no bytes). shard: 0 to
    ``n_shards`` - 1, with byte totals as equal as whole groups of equal texts allow; a null
    text counts as an empty one. slot: the row's place in its shard, from 0 without gaps.
    Reruns give the same result. Columns of those names in ``docs`` are replaced; an empty
    table gives an empty result.
    """
    added = ["size", "text_crc32", "shard", "slot"]
    content = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        *[c for c in docs.columns if c not in added],
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(bundles)).cast("int").alias("_bundle"),
    )
    totals = sized.groupBy("_bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    bins = difference({r["_bundle"]: r["size"] for r in totals}, n_shards)
    places = docs.sparkSession.createDataFrame(list(bins.items()), "_bundle int, shard int")
    rows = sized.join(F.broadcast(places), "_bundle").select(
        *[c for c in sized.columns if c != "_bundle"],
        "shard",
        F.pmod(F.xxhash64(doc_id, "text_crc32"), F.lit(spread(sum(r["n"] for r in totals)))).alias("_bucket"),
        F.lit(1).cast("long").alias("_one"),
    )
    order = [doc_id, "text_crc32", "size"]
    return running_start(rows, ["shard"], "_bucket", order, "_one", "slot").select(
        *[c for c in sized.columns if c != "_bundle"], "shard", "slot"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes, copies of a text together."""
    return balanced_shards(read(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
