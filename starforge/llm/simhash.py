"""Near-duplicates by SimHash fingerprints, joined through balls of half the radius.

Two fingerprints at most r bits apart have a value at most r/2 bits from each. So every
fingerprint emits all variants within r/2 flipped bits, and fingerprints that meet on a
variant are a pair. Variants are dealt to tasks by their leading bits. A fingerprint travels
once to each such prefix that its ball touches and unfolds its variants there, so the shuffle
holds dozens of rows a fingerprint, not thousands.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected
from starforge.llm.tables import read, row_key, stored

BITS = 64


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(count)), ">u8", count
    )
    ones = np.zeros(BITS, "i8")
    for start in range(0, count, 65536):
        part = hashes[start : start + 65536]
        ones += np.unpackbits(part.view("u1")).reshape(-1, BITS).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def flips(n_bits: int, most: int) -> np.ndarray:
    """Masks over the low ``n_bits`` bits with at most ``most`` ones."""
    masks = [sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(n_bits), k)]
    return np.array(masks, "u8")


def meeting(prints: np.ndarray, distance: np.ndarray, low_bits: int, radius: int, part: int, parts: int):
    """Index pairs of fingerprints that share a variant under one prefix.

    ``distance``: how many of its flips each fingerprint has spent to reach the prefix. Of
    the variants, only those whose hash falls in ``part`` of ``parts`` are looked at.
    """
    low = prints & np.uint64((1 << low_bits) - 1)
    variants, owners = [], []
    for spent in range(radius // 2 + 1):
        own = np.flatnonzero(distance == spent)
        for mask in flips(low_bits, radius // 2 - spent) if len(own) else ():
            v = low[own] ^ mask
            if parts > 1:
                keep = (v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts) == part
                variants.append(v[keep])
                owners.append(own[keep])
            else:
                variants.append(v)
                owners.append(own)
    v, who = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(v)
    v, who = v[order], who[order]
    same = v[1:] == v[:-1]
    pairs = np.unique(np.stack([who[:-1][same], who[1:][same]]), axis=1)
    near = np.bitwise_count(prints[pairs[0]] ^ prints[pairs[1]]) <= radius
    return pairs[0][near], pairs[1][near]


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the edges a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(prints: DataFrame, radius: int = 4, group: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one column, print. Links within a group form a forest, not all pairs, so
    a crowd of near-equal fingerprints yields about one link for each. Prefixes that hold more
    than ``group`` fingerprints are split by the hash of the variants.
    """
    count = prints.count()
    top = min(16, max(1, math.ceil(math.log2(max(2, count / 1024)))))
    low_bits = BITS - top
    steps = F.array(*[F.lit(int(m)) for m in flips(top, radius // 2)])
    prefix = F.shiftrightunsigned("print", low_bits)
    reached = prints.withColumn("_flip", F.explode(steps)).select(
        "print",
        F.bit_count("_flip").alias("spent"),
        prefix.bitwiseXOR(F.col("_flip")).alias("prefix"),
    )
    sizes = prints.groupBy(prefix.alias("prefix")).agg(
        F.greatest(F.ceil(F.count("*") / group), F.lit(1)).cast("int").alias("parts")
    )
    dealt = (
        reached.join(F.broadcast(sizes), "prefix", "left")  # at most 2^16 prefixes
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf["print"].to_numpy("i8").view("u8")
        a, b = meeting(
            own, pdf["spent"].to_numpy(), low_bits, radius, int(pdf["part"].iat[0]), int(pdf["parts"].iat[0])
        )
        root = forest(len(own), a, b)
        linked = root != np.arange(len(own))
        return pd.DataFrame({"a": own[linked].view("i8"), "b": own[root[linked]].view("i8")})

    return dealt.groupBy("prefix", "part").applyInPandas(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, text_hash, print (the fingerprint), component_id and root of every row.

    component_id is the smallest id among all documents that links of at most ``radius``
    differing bits reach, null if none has an id; root names the group in any case. Null, empty
    and blank texts have fingerprint 0 and link like any other. Equal rows come back as often as
    they came; an empty table gives an empty result.
    """
    mark = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "long")
    marked = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), mark(F.col(text)).alias("print")), "simhash"
    )
    classes = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected(near_links(classes.select("print"), radius))
    placed = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(placed.join(least, "root").select("print", "component_id", "root"), "simhash-members")
    return marked.join(members, "print").select("doc_id", "text_hash", "print", "component_id", "root")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    return near_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each near-duplicate group: that of the smallest id, and of its texts one.

    Rows without an id come last. Of equal rows one stays.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    key = F.struct(F.col("doc_id").alias("id"), "text_hash")
    rows = groups.groupBy("root", key.alias("_kept")).agg(F.count("*").alias("_rows"))
    first = F.struct(F.col("_kept.id").isNull(), "_kept")
    kept = stored(rows.groupBy("root").agg(F.min_by(F.struct("_kept", "_rows"), first).alias("_one")).select("_one.*"), "simhash-kept")

    def found(which: str) -> DataFrame:
        return docs.withColumn("_key", row_key()).join(kept.where(which), F.col("_key") == F.col("_kept"), "left_semi")

    return found("_rows = 1").unionByName(found("_rows > 1").dropDuplicates(["_key"])).drop("_key")
