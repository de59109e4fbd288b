"""Repeated passages, found as runs of consecutive sentences and cut from all but one place.

Every run of several sentences is hashed, and one global count tells which hashes come more than
once. Only the places of these are compared: the first place of a run, by document id and
position, keeps its text; elsewhere its sentences go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read, stored

#: Sentences with more words are cut into pieces of ``PIECE`` words on average, ``MOST`` at most.
LONG, PIECE, MOST = 16, 4, 64
#: Which characters are white space; there are none beyond the last one here.
SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
#: Characters whose runs are hashed at a time, unless one text has more.
AT_ONCE = 300_000
#: More than any run's words: two sentences, or some of fewer than 25 words and one more. So one number
#: holds a run's first word and how many follow.
LENGTHS = 1024
#: Odd factors, one for each part of a run's hash.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text, given as code points, begins and ends."""
    edges = np.flatnonzero(np.diff(SPACE[np.minimum(codes, len(SPACE) - 1)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "u4")


def _bounds(text: str, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each sentence's first word, and how many words there are.

    A sentence ends at a line's end, or at a full stop, exclamation or question mark before white
    space. A long one is cut after certain words, whatever stands before them. So a passage is cut
    alike wherever it stands, except for its first words.
    """
    lines = np.cumsum(codes == ord("\n"))
    stops = np.isin(codes[ends - 1], [ord(c) for c in ".!?"])
    stops[:-1] |= lines[begins[1:]] > lines[ends[:-1] - 1]
    stops[-1] = True
    lengths = np.diff(np.flatnonzero(stops), prepend=-1)
    long = np.repeat(lengths > LONG, lengths)
    stops |= long & (np.fromiter(map(xxhash.xxh32_intdigest, text.split()), "u4", len(begins)) % PIECE == 0)
    lengths = np.diff(np.flatnonzero(stops), prepend=-1)
    inside = np.arange(len(begins)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    stops |= long & (inside % MOST == 0)
    return np.append(0, np.flatnonzero(stops) + 1)


def _runs(bounds: np.ndarray, text: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last sentence of every run that is looked up; ``text`` tells whose each sentence is.

    A run has two sentences or more and is the shortest from its first one, or to its last one,
    that has ``least_words`` words. So every sentence of a longer repeated run lies in such a run,
    which is repeated too.
    """
    n = len(text)
    each = np.arange(n)
    last = np.maximum(np.searchsorted(bounds, bounds[:-1] + least_words) - 1, each + 1)
    onward = (last < n) & (text[np.minimum(last, n - 1)] == text)
    first = np.minimum(np.searchsorted(bounds, bounds[1:] - least_words, "right") - 1, each - 1)
    back = (first >= 0) & (text[first] == text) & (last[first] != each)
    return np.append(each[onward], first[back]), np.append(last[onward], each[back])


def _hash(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """A hash of the characters from each begin to each end.

    It is a sum over the characters, weighted by place, so all runs come from one running sum.
    """
    weights, back = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), f, "u8"))) for f in (factor, pow(factor, -1, 2**64)))
    values = (codes + np.uint64(1)) * np.uint64(factor)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.append(np.uint64(0), np.cumsum((values ^ values >> np.uint64(32)) * weights[:-1]))
    return ((sums[ends] - sums[begins]) * back[begins]).view("i8")


def sentences(text: str) -> list[str]:
    """The sentences of a text, which joined give the text; long ones are cut into pieces."""
    codes = _codes(text)
    begins, ends = _words(codes)
    if not len(begins):
        return [text] if text else []
    at = [0, *begins[_bounds(text, codes, begins, ends)[1:-1]], len(text)]
    return [text[a:b] for a, b in zip(at, at[1:])]


def runs(text: str, least_words: int = 25) -> tuple[list[str], set[tuple[int, int]]]:
    """The sentences of a text, and every run (first, last) of them that is looked up."""
    parts = sentences(text)
    bounds = np.cumsum([0, *(len(s.split()) for s in parts)])
    return parts, set(zip(*(side.tolist() for side in _runs(bounds, np.zeros(len(parts), int), least_words)))) if parts else set()


def _table(texts: list[str], docs: list[tuple[int, int]]) -> pa.RecordBatch:
    """The rows of ``_hashed_runs`` for some texts that have words."""
    joined = "\n".join(texts)
    codes = _codes(joined)
    begins, ends = _words(codes)
    bounds = _bounds(joined, codes, begins, ends)
    starts = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
    text = np.searchsorted(starts, bounds[:-1], "right") - 1
    first, last = _runs(bounds, text, 25)
    text, first, last = text[first], bounds[first], bounds[last + 1] - 1
    run, more = (_hash(codes, begins[first], ends[last], factor) for factor in FACTORS)
    doc, words = np.array(docs, "i8")[text].T
    columns = [run, (more >> 32).astype("i4"), doc, words.astype("i4"), (first - starts[text]) * LENGTHS + last - first]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "more", "doc", "words", "span"])


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, more, doc, words, span) for every run of the batches' (doc, words, text).

    run and more are the parts of its hash, span its place in the text (see ``LENGTHS``).
    """
    for batch in batches:
        texts, docs, held = [], [], 0
        for doc, words, text in zip(*(batch.column(i) for i in range(3))):
            text = text.as_py()
            if not text.isspace():
                texts.append(text)
                docs.append((doc.as_py(), words.as_py()))
                held += len(text)
            if held >= AT_ONCE:
                yield _table(texts, docs)
                texts, docs, held = [], [], 0
        if texts:
            yield _table(texts, docs)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the words inside its spans, and the white space after them."""

    def one(text: str, covered) -> str:
        if covered is None:
            return text
        at = np.append(_words(_codes(text))[0], len(text))
        at[0] = 0
        kept = np.ones(len(at) - 1, bool)
        for span in covered:
            first, more = divmod(span, LENGTHS)
            kept[first : first + more + 1] = False
        edges = at[np.flatnonzero(np.diff(kept, prepend=False, append=False))]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([one(t, c) for t, c in zip(texts, spans)])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from text, and repeated_runs, how many were found.

    Rows with one id and text count as one document, so equal rows stay equal; a row without an id
    goes by its text. Null and empty texts stay as they are. Texts without repeats keep every
    character. Other columns pass through, and an empty table gives an empty one.
    """
    # Half of the text's hash tells texts with one id apart, and makes the many rows of runs shorter.
    words = F.shiftright(F.xxhash64("text"), 32).cast("int")
    doc = F.coalesce("doc_id", F.xxhash64("text"))
    texts = docs.where(F.length("text") > 0).select(doc.alias("doc"), words.alias("words"), "text")
    hashed = texts.mapInArrow(_hashed_runs, "run long, more int, doc long, words int, span long")
    often = stored(hashed.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    places = stored(hashed.join(often, "run", "left_semi"), "run-places")
    place = F.struct("doc", "words", "span")
    kept = places.groupBy("run", "more").agg(F.min(place).alias("kept"))
    later = (
        places.join(kept, ["run", "more"])
        .where(place != F.col("kept"))
        .groupBy(F.col("doc").alias("_doc"), F.col("words").alias("_words"))
        .agg(F.collect_set("span").alias("_spans"))
    )
    cut = F.pandas_udf(_cut, "string")
    spans = stored(later, "repeated-spans")
    return (
        docs.withColumns({"_doc": doc, "_words": words})
        .join(spans, ["_doc", "_words"], "left")
        .withColumn("text", F.when(F.col("_spans").isNotNull(), cut("text", "_spans")).otherwise(F.col("text")))
        .select(*[c for c in docs.columns if c != "repeated_runs"], F.coalesce(F.size("_spans"), F.lit(0)).alias("repeated_runs"))
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage that several of them share left in one place only."""
    return without_repeats(read(spark, folder, "documents"))
