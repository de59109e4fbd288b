"""Exact search for the largest inner products, by branch and bound over columns.

Vectors are stored in blocks, one column per dimension. A query adds up its products a few
dimensions at a time. What the remaining dimensions can still add is bounded by the lengths of both
remainders, so an entry that can't reach the best k any more is dropped from the columns that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read, stored


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): each component x as the whole number floor(scale * x).

    Rows without an id or a vector, or with a null or non-finite component, are left out, and so are
    vectors of another length than most have.
    """
    fine = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))
    usual = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("vector") == (usual["n"] if usual else 0))


def as_columns(rows: pd.DataFrame) -> pd.DataFrame:
    """A block of vectors as one row: its ids and its components, dimension by dimension."""
    columns = np.ascontiguousarray(np.stack(rows["vector"]).astype("i8").T)
    return pd.DataFrame(
        {"block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy("i8").tobytes()], "columns": [columns.tobytes()]}
    )


def remainders(columns: np.ndarray, step: int) -> np.ndarray:
    """For each ``step`` dimensions, the length of what follows them, for every vector."""
    squares = (columns**2).sum(axis=0)
    rest = []
    for at in range(0, len(columns), step):
        squares = squares - (columns[at : at + step] ** 2).sum(axis=0)
        rest.append(np.sqrt(np.maximum(squares, 0)))
    return np.stack(rest)


def survivors(columns: np.ndarray, rest: np.ndarray, query: np.ndarray, own: np.ndarray, k: int, floor: float, step: int) -> np.ndarray:
    """Positions of all entries that may be among the k largest products, and at least ``floor``."""
    alive = np.flatnonzero(~own)
    score = np.zeros(len(alive))
    ahead = remainders(query[:, None], step)[:, 0]
    whole = len(alive) == columns.shape[1]
    for i, at in enumerate(range(0, len(columns), step)):
        block = columns[at : at + step]
        score += query[at : at + step] @ (block if whole else block[:, alive])
        reach = ahead[i] * rest[i][alive]
        slack = 1e-9 * (1 + np.abs(score) + reach)
        if len(alive) > k:
            floor = max(floor, np.partition(score - reach - slack, -k)[-k])
        keep = score + reach + slack >= floor
        if not keep.all():
            alive, score, whole = alive[keep], score[keep], False
    return alive


def search(columns: DataFrame, queries: DataFrame, blocks: tuple[int, int], parts: int, k: int, step: int) -> DataFrame:
    """(query_id, vec_id, score): for each of the ``blocks`` (first, last), the entries that may be a query's k best.

    ``queries`` has the columns query_id, part, vector and floor, a score that k entries are known
    to reach. Each pair of a block and a part of the queries is one task's work.
    """

    def compare(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(asked):
            ids = np.frombuffer(entries["ids"].iloc[0], "i8")
            exact = np.frombuffer(entries["columns"].iloc[0], "i8").reshape(-1, len(ids))
            rough = exact.astype("f8")
            rest = remainders(rough, step)
            for query, vector, floor in zip(asked["query_id"], asked["vector"], asked["floor"].astype("f8").fillna(-np.inf)):
                near = survivors(rough, rest, vector.astype("f8"), ids == query, k, floor, step)
                score = (exact[:, near] * vector.astype("i8")[:, None]).sum(axis=0)
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    def each(first: int, last: int):
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    left = columns.where(F.col("block").between(*blocks)).withColumn("part", each(0, parts - 1))
    right = queries.withColumn("block", each(*blocks))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(compare, "query_id long, vec_id long, score long")


def largest_products(
    vectors: DataFrame, every: int = 20, k: int = 20, rows: int = 8192, asked: int = 2048, step: int = 16
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` entries with the largest inner product, exactly.

    ``vectors`` has vec_id and vector, an array of whole numbers; all vectors are equally long. Queries
    are the rows whose vec_id is divisible by ``every``; rows with a query's own id are no candidates
    of it. Ties go to the smaller vec_id; an empty table gives an empty result, and further columns
    are ignored. Products must fit a long.

    Blocks have about ``rows`` entries and parts about ``asked`` queries. The first block is searched
    before the others: its k-th best score already rules out most entries of the rest.
    """
    fine = stored(vectors.select("vec_id", "vector"), "search-vectors")
    found = fine.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    last, parts = found[0] // rows, 1 + found[1] // asked
    block = F.pmod(F.xxhash64("vec_id"), F.lit(last + 1)).cast("int")
    packed = fine.withColumn("block", block).groupBy("block").applyInPandas(as_columns, "block int, ids binary, columns binary")
    columns = stored(packed, "search-columns")
    queries = fine.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"), "vector"
    )
    best = best_of(search(columns, queries.withColumn("floor", F.lit(None).cast("long")), (0, 0), parts, k, step), k)
    if last:
        seeds = stored(best, "search-first-block")
        floors = seeds.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        rest = search(columns, queries.join(floors, "query_id", "left"), (1, last), parts, k, step)
        best = best_of(seeds.drop("rank").unionByName(rest), k)
    return best.select("query_id", "rank", "vec_id", "score")


def best_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest product with every twentieth one, in whole numbers."""
    return largest_products(quantised(read(spark, folder, "embeddings")))
