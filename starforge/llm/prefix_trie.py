"""How conversations share their beginnings: a prefix trie over turns.

Every distinct turn gets a number, so that a conversation is a list of numbers. The lists are sorted
and cut into shards of neighbours. Each shard builds a ternary search tree: a node has one link to
the next turn and two to its siblings. Medians are inserted first, which keeps siblings balanced.
Neighbouring shards share only the nodes on the path between them; these are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import small, stored

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, end long, shared string, shared_parent string"
)


def common(a: list[int], b: list[int] | None) -> int:
    """How many leading turns two paths share; -1 if there is no second path."""
    if b is None:
        return -1
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def medians(n: int) -> Iterator[int]:
    """All of 0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


class Trie:
    """A ternary search tree in parallel lists. Node 0 is the root; as a link, 0 means none."""

    def __init__(self) -> None:
        self.turn, self.size, self.depth, self.parent = [0], [0], [0], [0]
        self.lower, self.next, self.higher = [0], [0], [0]

    def insert(self, path: list[int], sizes: list[int]) -> int:
        """The node where the path ends; its missing nodes are added."""
        at = 0
        for turn, size in zip(path, sizes):
            links, holder = self.next, at
            child = links[holder]
            while child and self.turn[child] != turn:
                links, holder = (self.lower if turn < self.turn[child] else self.higher), child
                child = links[holder]
            if not child:
                child = links[holder] = len(self.turn)
                for column, value in (
                    (self.turn, turn), (self.size, size), (self.depth, self.depth[at] + 1), (self.parent, at),
                    (self.lower, 0), (self.next, 0), (self.higher, 0),
                ):
                    column.append(value)
            at = child
        return at

    def way(self, path: list[int], depth: int) -> list[int]:
        """The nodes on the first ``depth`` turns of a stored path, root included."""
        nodes = [0]
        for turn in path[:depth]:
            child = self.next[nodes[-1]]
            while self.turn[child] != turn:
                child = (self.lower if turn < self.turn[child] else self.higher)[child]
            nodes.append(child)
        return nodes


def grow(rows: pd.DataFrame, borders: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard, each with its totals over the shard.

    Nodes that the shard before has too are counted there: here they only add what is theirs alone.
    So the totals of a node that several shards share can simply be summed.
    """
    if not len(rows):
        return pd.DataFrame(columns=[c.split()[0] for c in NODES.split(", ")])
    paths = sorted(zip((p.tolist() for p in rows["path"]), (s.tolist() for s in rows["sizes"]), rows["first"], rows["n"]))
    before, after = (None if border is None else border.tolist() for border in (borders["before"].iloc[0], borders["after"].iloc[0]))
    trie = Trie()
    ends = {}
    for i in medians(len(paths)):
        path, sizes, first, n = paths[i]
        ends[trie.insert(path, sizes)] = (first, n)
    count = len(trie.turn)
    n_convs, least, children, leaves, saved = [0] * count, [None] * count, [0] * count, [0] * count, [0] * count
    known = common(paths[0][0], before)
    counted = set(trie.way(paths[0][0], known)) if known >= 0 else set()
    ahead = common(paths[-1][0], after)
    shared = trie.way(paths[-1][0], ahead) if ahead >= 0 else []
    # The shard's last path may go on in the next shard; then its end is no leaf.
    goes_on = shared[-1] if shared and ahead == len(paths[-1][0]) else None
    for node in range(count - 1, -1, -1):
        if node in ends:
            first, n = ends[node]
            n_convs[node] += n
            least[node] = first if least[node] is None else min(first, least[node])
        new = node not in counted
        if not trie.next[node] and node != goes_on:
            leaves[node] = 1
        saved[node] += (n_convs[node] - new) * trie.size[node]
        if node:
            up = trie.parent[node]
            n_convs[up] += n_convs[node]
            least[up] = least[node] if least[up] is None else min(least[node], least[up])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    names: dict[int, str] = {}
    for path, nodes in ((paths[0][0], trie.way(paths[0][0], known) if known >= 0 else []), (paths[-1][0], shared)):
        running = hashlib.sha256()
        for turn, node in zip([0, *path], nodes):
            running.update(turn.to_bytes(8, "big"))
            names[node] = running.hexdigest()
    parents = [None] + trie.parent[1:]
    frame = pd.DataFrame(
        {
            "conv_id": least, "depth": trie.depth, "parent_conv_id": [None if up is None else least[up] for up in parents],
            "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "end": [ends[node][0] if node in ends else None for node in range(count)],
            "shared": [names.get(node) for node in range(count)], "shared_parent": [names.get(up) for up in parents],
        }
    )
    return frame.astype({"parent_conv_id": "Int64", "end": "Int64"})


def paths_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): each conversation's numbered turns in order, and their code points."""
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    keyed = keyed.select(
        "conv_id", "turn", F.char_length("text").alias("size"),
        F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("words"),
    )
    numbers = stored(keyed.select("words").distinct().withColumn("number", F.monotonically_increasing_id()), "trie-turns")
    step = F.struct("turn", "number", "size")
    lists = keyed.join(small(numbers), "words").groupBy("conv_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    everyone = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    return everyone.join(lists, "conv_id", "left").select(
        "conv_id",
        F.coalesce("steps.number", F.array().cast("array<long>")).alias("path"),
        F.coalesce("steps.size", F.array().cast("array<int>")).alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the node where each conversation ends.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, those without one first;
    a null role or text counts as empty. ``conversations`` may name more conversations, which have no
    turns. Rows without a conv_id take no part, further columns are ignored, and an empty table gives
    two empty ones.

    Nodes: conv_id (the smallest conversation that begins this way; with depth it names the node),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (code
    points that storing each turn of the subtree once saves), and end, the smallest conversation that
    ends here, or null. Ends: conv_id and end.

    A conversation takes 12 bytes a turn in one task; equal ones are counted before they are sorted.
    """
    everyone = conversations if conversations is not None else turns
    paths = stored(paths_of(turns, everyone), "trie-paths")
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.first("sizes").alias("sizes"))
    distinct = stored(distinct, "trie-distinct-paths")
    total = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ranged = distinct.repartitionByRange(1 + total // turns_per_shard, "path").withColumn("shard", F.spark_partition_id())
    ranged = stored(ranged, "trie-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    borders = ranged.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    grown = ranged.groupBy("shard").cogroup(borders.groupBy("shard")).applyInPandas(grow, NODES)
    nodes = stored(grown, "trie-nodes")
    merged = nodes.where("shared is not null").groupBy("shared", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("end").alias("end"), F.max("shared_parent").alias("shared_parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    merged = stored(merged, "trie-shared-nodes")
    parents = small(merged.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("joint")))
    all_nodes = nodes.where("shared is null").unionByName(merged, allowMissingColumns=True).join(parents, "shared_parent", "left")
    return (
        all_nodes.select(
            "conv_id", "depth", F.coalesce("joint", "parent_conv_id").alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", "end",
        ),
        paths.join(distinct.select("path", "first"), "path").select("conv_id", F.col("first").alias("end")),
    )
