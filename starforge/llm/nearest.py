"""Nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, so k centroids per half make k * k cells. A
query visits cells in the order of summed half distances until it has seen its share of all
entries, and these are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read, stored

#: Centroids per half: a row of cells fits the bits of one long.
HALF = 64


def centroids(points: np.ndarray, count: int = HALF, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by k-means, started from evenly spaced rows."""
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = distances(points, found).argmin(axis=1)
        for k in np.unique(near):
            found[k] = points[near == k].mean(axis=0)
    return found


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the point's own square, which ranks alike."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs (i, j) by first[i] + second[j], smallest first, from a heap."""
    a, b = first.argsort(), second.argsort()
    x, y = first[a].tolist(), second[b].tolist()
    a, b = a.tolist(), b.tolist()
    heap = [(x[0] + y[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): rows whose vector is finite, not zero and of the usual length."""
    fine = vectors.where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usual = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("vector") == (usual["n"] if usual else 0))


def neighbours(
    vectors: DataFrame, every: int = 20, k: int = 20, share: float = 0.6, least: int = 1000, sample: int = 16384, block: int = 4096
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` entries with the largest inner product.

    Queries are the rows whose vec_id is divisible by ``every``; a row is no candidate of its
    own query. ``share`` of the entries, but at least ``least``, are compared with each query.
    The centroids are fitted to at most ``sample`` rows. Unusable vectors take no part, ties go
    to the smaller vec_id, and rows that share a vec_id are candidates each. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    fine = usable(vectors)
    drawn = fine.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    if drawn.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.stack(drawn["vector"])
    half = points.shape[1] // 2
    left, right = centroids(points[:, :half]), centroids(points[:, half:])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                v = np.stack(frame["vector"])
                yield frame.assign(a=distances(v[:, :half], left).argmin(axis=1), b=distances(v[:, half:], right).argmin(axis=1))

    index = stored(fine.mapInPandas(place, "vec_id long, vector array<double>, a int, b int"), "vector-index")
    filled = np.zeros((len(left), len(right)), "i8")
    for cell in index.groupBy("a", "b").count().collect():  # at most 64 * 64 rows
        filled[cell["a"], cell["b"]] = cell["count"]
    wanted = max(least, k + 1, share * filled.sum())

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per query and row of cells; bit b of ``cells`` is set if cell (a, b) is visited."""
        counts = filled.tolist()
        for frame in frames:
            rows = []
            for query, vector in zip(frame["vec_id"], frame["vector"]):
                v, seen, visited = vector[None, :], 0, [0] * len(left)
                for a, b in cells_by_distance(distances(v[:, :half], left)[0], distances(v[:, half:], right)[0]):
                    if counts[a][b]:
                        visited[a] |= 1 << b
                        seen += counts[a][b]
                        if seen >= wanted:
                            break
                rows += [(query, vector, a, np.uint64(bits).astype("i8")) for a, bits in enumerate(visited) if bits]
            yield pd.DataFrame(rows, columns=["query_id", "query", "a", "cells"])

    queries = index.where(F.col("vec_id") % every == 0)
    query_blocks = max(1, -(-queries.count() // 1024))
    parts = F.element_at(F.array(*[F.lit(max(1, -(-int(n) // block))) for n in filled.sum(axis=1)]), F.col("a") + 1)
    entries = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)).withColumn(
        "queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    visits = (
        queries.select("vec_id", "vector")
        .mapInPandas(visit, "query_id long, query array<double>, a int, cells long")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    )

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The k best entries of one block for each query that visits it."""
        out = []
        if len(rows) and len(asked):
            ids, v = rows["vec_id"].to_numpy("i8"), np.stack(rows["vector"])
            bit = np.uint64(1) << rows["b"].to_numpy("u8")
            rough = np.stack(asked["query"]) @ v.T
            for query, vector, cells, near in zip(asked["query_id"], asked["query"], asked["cells"].to_numpy("i8").view("u8"), rough):
                seen = np.flatnonzero(((bit & cells) != 0) & (ids != query))
                if len(seen) > k:
                    near = near[seen]
                    seen = seen[near >= np.partition(near, -k)[-k] - 1e-9 * (1 + np.abs(near).max())]
                score = (v[seen] * vector).sum(axis=1)  # the same for equal vectors, unlike the product's
                best = np.lexsort((ids[seen], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[seen][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["a", "part", "queries"]
    found = entries.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours(read(spark, folder, "embeddings"))
