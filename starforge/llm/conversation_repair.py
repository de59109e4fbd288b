"""Repair of damaged conversations at the least cost.

A sound conversation may open with a system turn and then alternates user and assistant turns,
ending with an assistant's. Each turn can be kept, given another role or deleted, and empty turns
can be inserted. The cheapest repair is a lightest derivation: an item says "the first i turns are
repaired and the last role is r", every edit deduces one item from another, and an agenda pops
items by (cost, edits so far), which no deduction ever lowers. So an item is final when first
popped, and the search ends once its goals are.

Long conversations are cut into stretches of turn numbers. Every stretch is solved by itself for
each role that may precede it; a second round of deductions, over stretches instead of turns,
joins the solutions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import stored

#: Which role may follow which, by initial; the empty state is a conversation's start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: States in which a conversation may end.
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE = " \t\n\x0b\x0c\r"
#: Stretch of turns without a number, which come first.
UNNUMBERED = -(2**63)

Value = tuple[int, str]


def deductions(initials: str, faults: str, item: tuple[int, str], value: Value) -> Iterator[tuple[Value, tuple[int, str]]]:
    """Everything that one edit makes of an item: (cost, edits), (turns repaired, last role)."""
    (at, last), (cost, edits) = item, value
    allowed = FOLLOWERS[last]
    for role in allowed:
        if role in NAMES:
            yield (cost + INSERT, edits + "I"), (at, role)
    if at == len(initials):
        return
    yield (cost + DELETE, edits + "D"), (at + 1, last)
    if faults[at] in "bd":
        return
    kept = cost + (CUT_OFF if faults[at] == "t" else 0)
    if initials[at] in allowed:
        yield (kept, edits + "K"), (at + 1, initials[at])
    for role in allowed:
        if role in NAMES:
            yield (kept + RETAG, edits + "R"), (at + 1, role)


@lru_cache(maxsize=4096)
def lightest(initials: str, faults: str, start: str) -> dict[str, Value]:
    """The lightest (cost, edits) to each last role, over one stretch that follows role ``start``."""
    final: dict[tuple[int, str], Value] = {}
    goals = {(len(initials), role) for role in FOLLOWERS}
    agenda: list[tuple[Value, tuple[int, str]]] = [((0, ""), (0, start))]
    while agenda and goals:
        value, item = heapq.heappop(agenda)
        if item not in final:
            final[item] = value
            goals.discard(item)
            for reached in deductions(initials, faults, item, value):
                if reached[1] not in final:
                    heapq.heappush(agenda, reached)
    return {role: value for (at, role), value in final.items() if at == len(initials)}


def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds every way through each stretch: parallel lists of first and last role, cost and edits."""
    for frame in frames:
        ways = [
            [(start, end, *value) for start in FOLLOWERS for end, value in lightest(initials, faults, start).items()]
            for initials, faults in zip(frame["initials"], frame["faults"])
        ]
        for i, name in enumerate(("starts", "ends", "costs", "edits")):
            frame[name] = [[way[i] for way in found] for found in ways]
        yield frame


def joined(stretches: list[list[tuple[str, str, int, str]]]) -> Value:
    """The lightest repair of a conversation from the ways through its stretches, in order."""
    final: dict[tuple[int, str], Value] = {}
    agenda: list[tuple[Value, tuple[int, str]]] = [((0, ""), (0, ""))]
    while agenda:
        value, (at, last) = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = value
        if at == len(stretches):
            if last in ENDS:
                return value
            continue
        for start, end, cost, edits in stretches[at]:
            if start == last and (at + 1, end) not in final:
                heapq.heappush(agenda, ((value[0] + cost, value[1] + edits), (at + 1, end)))
    raise AssertionError("deleting every turn is always a repair")


def replay(initials: str, edits: str, last: str) -> tuple[list[str | None], list[int | None], str]:
    """What each edit leaves: its new role, if any, the turn it works on, and the last role of all."""
    roles: list[str | None] = []
    sources: list[int | None] = []
    at = 0
    for edit in edits:
        new = next((r for r in FOLLOWERS[last] if r in NAMES), None) if edit in "RI" else None
        roles.append(NAMES[new] if new else None)
        sources.append(None if edit == "I" else at)
        if edit != "D":
            last = new or initials[at]
        at += edit != "I"
    return roles, sources, last


def pieces(edits: str, sizes: list[int]) -> Iterator[str]:
    """Cuts a conversation's edits into those of its stretches; the last one takes what is left."""
    begin = 0
    for size in sizes[:-1]:
        end = begin
        while size:
            size -= edits[end] != "I"
            end += 1
        yield edits[begin:end]
        begin = end
    yield edits[begin:]


COLUMNS = (
    "conv_id long, stretch long, edits array<string>, roles array<string>, sources array<int>, audit string, "
    "cost long, blank long, duplicate long, truncated long, illegal long"
)


def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per stretch with its edits; a conversation's first row also holds its totals.

    Takes the stretches of each conversation one after another.
    """
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    out: list[tuple] = []
    for conv_id, parts in groupby(rows, key=lambda row: row.conv_id):
        parts = list(parts)
        cost, audit = joined([list(zip(p.starts, p.ends, p.costs, p.edits)) for p in parts])
        initials, faults = "".join(p.initials for p in parts), "".join(p.faults for p in parts)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        totals: tuple = (audit, cost, faults.count("b"), faults.count("d"), faults.count("t"), illegal)
        last = ""
        for part, edits in zip(parts, pieces(audit, [len(p.initials) for p in parts])):
            roles, sources, last = replay(part.initials, edits, last)
            out.append((conv_id, part.stretch, list(edits), roles, sources, *totals))
            totals = (None,) * 6
        if len(out) >= 1000:
            yield frame_of(out)
            out = []
    yield frame_of(out)


def frame_of(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({c: "Int64" for c in ("cost", "blank", "duplicate", "truncated", "illegal")})


def stretches(turns: DataFrame, length: int) -> DataFrame:
    """(conv_id, stretch, rows, initials, faults): the turns of ``length`` turn numbers each.

    ``initials`` has a letter per turn, - for a role that no sound conversation has. ``faults`` has
    a turn's first fault: blank (b), a repeat of an earlier turn (d), cut off before the end of a
    sentence (t) or none (.).
    """
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    words = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(words == "", "b").when(F.col("copy") > 1, "d").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    )
    rows = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .withColumn("copy", F.row_number().over(seen))
        .select(
            "conv_id",
            F.coalesce(F.floor(F.col("turn") / length), F.lit(UNNUMBERED)).alias("stretch"),
            F.struct(
                "turn", "role", "text", "copy",
                F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"),
            ).alias("row"),
        )
    )
    grouped = rows.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return grouped.select("*", *[F.array_join(f"rows.{c}", "").alias(f"{c}s") for c in ("initial", "fault")])


def repair(turns: DataFrame, length: int = 256) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations; ``turns`` has conv_id, turn, role and text, further columns are ignored.

    Turns are taken by number, those without one first, and by role and text where numbers are
    equal. Keeping a turn is free, another role costs 2, an inserted turn 2 and a deletion 3, which
    blank and repeated turns require; a turn that is cut off costs 1 more unless deleted. Of equally
    cheap repairs, the one whose edits come first in the alphabet is taken.

    Returns two tables. The first has each edit in order: conv_id, stretch, place (its order in the
    stretch), edit (K, R, D or I), and the turn, role and text it leaves (for a deletion, those it
    removes). The second has a row per conversation: gaps (missing turn numbers), blank, duplicate,
    truncated (turns by first fault), illegal (neighbours whose roles can't follow each other), cost
    and audit (all edits). Rows without a conv_id take no part; a null role or text counts as empty;
    an empty table gives two empty ones.

    A conversation's texts are never gathered: only its stretches of ``length`` turn numbers are.
    For the choice between repairs one task holds some 20 bytes for each of its turns.
    """
    cut = stored(stretches(turns, length), "conversation-stretches")
    shapes = cut.select("conv_id", "stretch", "initials", "faults")
    solved = shapes.mapInPandas(
        solve,
        "conv_id long, stretch long, initials string, faults string, "
        "starts array<string>, ends array<string>, costs array<long>, edits array<string>",
    )
    chosen = stored(
        solved.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInPandas(choose, COLUMNS), "conversation-edits"
    )
    source = F.element_at("rows", F.col("found.sources") + 1)
    edits = (
        cut.select("conv_id", "stretch", "rows")
        .join(chosen.select("conv_id", "stretch", F.arrays_zip("edits", "roles", "sources").alias("all")), ["conv_id", "stretch"])
        .select("conv_id", "stretch", "rows", F.posexplode("all").alias("place", "found"))
        .select(
            "conv_id", "stretch", "place", F.col("found.edits").alias("edit"), source["turn"].alias("turn"),
            F.coalesce("found.roles", source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"),
        )
    )
    numbers = F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull()))
    gaps = (
        cut.select("conv_id", numbers.alias("numbers"))
        .groupBy("conv_id")
        .agg((F.max(F.array_max("numbers")) - F.min(F.array_min("numbers")) + 1 - F.sum(F.size("numbers"))).alias("gaps"))
    )
    totals = chosen.where("audit is not null").join(gaps, "conv_id")
    return edits, totals.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
