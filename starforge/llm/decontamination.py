"""Benchmark passages in training texts, found through a positional inverted index.

The index holds postings (term, document, position) of training words. A benchmark window can
only occur where its two rarest words stand at the right distance, so only these words'
postings are stored and intersected, each list shifted by its word's offset in the item. What
is left is compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read, row_key, small, stored

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def raw_words(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters; null has none."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def lowered(word: Column) -> Column:
    """The word with A-Z, but no other letters, in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def words(text: str) -> Column:
    """The text's words in lower case."""
    return F.transform(raw_words(text), lowered)


def each_word(docs: DataFrame, *own: Column) -> DataFrame:
    """(own columns, position, term) for every word of every row."""
    placed = docs.select(*own, F.posexplode(raw_words("text")).alias("position", "term"))
    return placed.withColumn("term", lowered(F.col("term")))


def _rarest(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(item, term, offset, needed): the two rarest words of every window of every item."""
    placed = (
        items.select("item", F.size("item_words").alias("n"), F.posexplode("item_words").alias("offset", "term"))
        .join(counts, "term", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
    )
    first = F.greatest(F.col("offset") - window + 1, F.lit(0))
    last = F.greatest(F.least("offset", F.col("n") - window), F.lit(0))
    by_window = placed.withColumn("start", F.explode(F.sequence(first, F.greatest(first, last))))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("count", "offset"))
    return (
        by_window.withColumn("rank", rank)
        .where("rank <= 2")
        .select("item", "term", "offset", F.least("n", F.lit(2)).alias("needed"))
        .distinct()
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 3) -> tuple:
    """(exact, near) matches of benchmark items in ``docs``.

    exact: key, item_id, position for every document word inside an occurrence of ``window``
    consecutive item words (of the whole item if it is shorter). near: key, item_id where two
    rare words of an item stand in order with at most ``slack`` words put in or left out
    between them. key is ``row_key()`` of the document row. Items without words match nothing.
    """
    items = stored(
        benchmark.select("item_id", words("text").alias("item_words"))
        .where(F.size("item_words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "item_words")),
        "benchmark-items",
    )
    terms = stored(items.select(F.explode("item_words").alias("term")).distinct(), "benchmark-terms")
    counts = stored(
        each_word(docs).join(terms, "term").groupBy("term").count(),
        "benchmark-term-counts",
    )
    rare = stored(_rarest(items, counts, window), "benchmark-rare-terms")
    postings = stored(
        each_word(docs, row_key().alias("key")).join(rare.select("term").distinct(), "term"),
        "postings",
    )
    shifted = postings.join(rare, "term").select(
        "key", "item", "offset", "needed", (F.col("position") - F.col("offset")).alias("shift")
    )
    before = Window.partitionBy("key", "item").orderBy("shift", "offset")
    gap = F.col("shift") - F.lag("shift").over(before)
    meets = stored(
        shifted.withColumn("gap", F.when(F.col("needed") == 1, 0).otherwise(gap))
        .where(F.col("gap") <= slack)
        .groupBy("key", "item", "shift")
        .agg(F.min("gap").alias("gap")),
        "postings-met",
    )
    exact = _compared(docs, meets.where("gap = 0"), items, window)
    near = meets.join(items.select("item", "item_id"), "item").select("key", "item_id").distinct()
    return exact, near


def _compared(docs: DataFrame, meets: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Document words inside full windows, where item and document are laid side by side."""
    keys = stored(meets.select("key").distinct(), "benchmark-candidates")
    texts = docs.select(row_key().alias("key"), "text").join(small(keys), "key", "left_semi")
    beside = (
        texts.dropDuplicates(["key"])
        .select("key", words("text").alias("doc_words"))
        .join(meets, "key")
        .join(items, "item")
        .select(
            "key",
            "item_id",
            "shift",
            F.least(F.size("item_words"), F.lit(window)).alias("length"),
            F.transform(
                "item_words",
                lambda word, i: F.coalesce(F.get("doc_words", i + F.col("shift")) == word, F.lit(False)),
            ).alias("same"),
        )
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("same") - F.col("length")),
        lambda s: F.forall(F.slice("same", s + 1, F.col("length")), lambda x: x),
    )
    return (
        beside.withColumn("start", F.explode(starts))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .select("key", "item_id", (F.col("shift") + F.col("start") + F.col("step")).alias("position"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near.

    n_hit counts the words inside any occurrence of a benchmark window, n_items the items
    with such windows, items_sha256 names them, and n_near counts items whose rare words
    stand close together. Null, empty and wordless texts have no words and no hits; empty
    tables give empty results or none contaminated. Other columns are left out.
    """
    exact, near = benchmark_matches(docs.select("doc_id", "text"), benchmark.select("item_id", "text"), window)
    hits = stored(
        exact.groupBy("key").agg(
            F.countDistinct("position").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items")
        ),
        "benchmark-hits",
    )
    close = stored(near.groupBy("key").agg(F.count("*").alias("n_near")), "benchmark-near")
    named = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", row_key().alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
        .join(hits, "key", "left")
        .join(close, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(named).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(named), ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def clean_of_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window."""
    exact, _ = benchmark_matches(docs.select("doc_id", "text"), benchmark.select("item_id", "text"), window)
    hit = stored(exact.select("key").distinct(), "benchmark-hits")
    return docs.withColumn("_key", row_key()).join(small(hit), F.col("_key") == hit["key"], "left_anti").drop("_key")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark in windows of ten words."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
