"""A training mix that draws each source in proportion to a target weight.

The words of a source form one stream, cut into blocks of fixed length. A source gets as many
slots in the mix as its target asks for. Each slot draws its output shard at random, so the
counts by source in a shard are multinomial, and takes a block through a pseudorandom
permutation of the source's block numbers. Every block is taken once before any is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read, row_key, running_start, spread, stored

#: In Spark's expressions, white space is the space and the characters from tab to carriage return.
WORD = r"\S+"
#: A word with the white space after it.
SPACED_WORD = r"(\S+\s*)"
#: Multipliers of the permutations. One of them never divides a block count below 10^18.
PRIMES = (1_000_000_007, 1_000_000_009, 1_000_000_021)


def targets(sizes: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Adds source_no and target to (source, source_size, ...), one row per source.

    Sources in code point order, null last, take the weights in turn and share the total
    size by them. No target passes ``most`` times its source's size: what is over goes to the
    other sources by weight. The common rate is the highest that any number of full sources,
    those with least room for their weight first, leaves to the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))) + 1)
    room = F.col("source_size") * F.lit(most)
    fullest = everything.orderBy(F.col("_room") / F.col("_weight"), "source_no")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(after)
    return (
        sizes.withColumn("source_no", place)
        .withColumn("_weight", weight)
        .withColumn("_room", room)
        .withColumn("_rate", rate)
        .withColumn("target", F.least("_room", F.max("_rate").over(everything) * F.col("_weight")))
        .drop("_weight", "_room", "_rate")
    )


def permuted(index: Column, n: Column, *seeds: Column) -> Column:
    """The place of ``index`` (0 to n - 1) in a permutation chosen by the seeds."""
    usable = F.filter(F.array(*[F.lit(p) for p in PRIMES]), lambda p: n % p != 0)
    factor = F.element_at(usable, (F.pmod(F.xxhash64(*seeds), F.size(usable)) + 1).cast("int"))
    # The product may have twice as many digits as a long holds.
    product = F.pmod(factor, n).cast("decimal(19)") * index.cast("decimal(19)")
    within = F.pmod(product, n.cast("decimal(19)")).cast("long")
    return F.pmod(within + F.pmod(F.xxhash64(F.lit(1), *seeds), n), n)


def slots(sources: DataFrame, n_shards: int, seed: int, step: int = 65536) -> DataFrame:
    """(shard, source_no, slot, block): which block of which source each slot of the mix takes.

    ``sources`` has source_no, blocks (how many it has) and slots (how many it gets).
    """
    runs = sources.where("slots > 0").select(
        "source_no", "blocks", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(step))).alias("first")
    )
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.explode(F.sequence("first", F.least(F.col("first") + step, F.col("slots")) - 1))
    each = runs.repartition(partitions, "source_no", "first").select("source_no", "blocks", slot.alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return each.select(
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(n_shards)).cast("int").alias("shard"),
        "source_no",
        "slot",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block"),
    )


def mixed(
    docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3, block: int = 64, n_shards: int = 64, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """(pieces, drawn): documents cut into blocks, and the blocks that each shard of the mix takes.

    pieces: key, doc_id, source, size, source_no, source_size, target, bucket (the part of the
    source's stream that holds the document), start, length (of a block), block, words. A document
    without words has one piece without a block. drawn: see ``slots``. They join on (source_no, block).
    """
    sized = stored(
        docs.select(
            row_key().alias("key"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ),
        "mix-sizes",
    )
    shares = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, float(most))
    blocks = F.ceil(F.col("source_size") / block)
    sources = stored(
        shares.withColumn("blocks", blocks).withColumn(
            "slots",
            F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long"),
        ),
        "mix-sources",
    )
    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        sized["*"], "source_no", "source_size", "target"
    )
    numbered = numbered.withColumn("bucket", bucket_of(F.col("key"), sized.count()))
    stream = stored(running_start(numbered, ["source_no"], "bucket", ["key"], "size", "start"), "mix-stream")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = (
        stream.withColumn("length", F.lit(block).cast("long"))
        .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block))
    )
    return pieces, slots(sources, n_shards, seed)


def bucket_of(key: Column, n_rows: int) -> Column:
    """The part of its source's stream that holds a document."""
    return F.pmod(F.xxhash64(key), F.lit(spread(n_rows)))


def cut(text: Column, start: Column, length: Column) -> Column:
    """The text's pieces (block, start, text), if its first word is number ``start`` of its source."""

    def pieces(words: Column) -> Column:
        end = start + F.size(words)

        def piece(block: Column) -> Column:
            first = F.greatest(start, block * length)
            held = F.slice(words, (first - start + 1).cast("int"), (F.least(end, (block + 1) * length) - first).cast("int"))
            return F.struct(block.alias("block"), first.alias("start"), F.rtrim(F.array_join(held, ""), F.lit(" \t\n\x0b\x0c\r")).alias("text"))

        blocks = F.sequence(F.floor(start / length), F.floor((end - 1) / length))
        return F.when(F.size(words) > 0, F.transform(blocks, piece))

    # As an element of an array the words are looked for once, not once for each piece.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(1))), pieces)[0]


def packed(docs: DataFrame, pieces: DataFrame, drawn: DataFrame) -> DataFrame:
    """The mix itself: shard, source_no, slot, block and the block's text, one row per slot.

    ``pieces`` and ``drawn`` are those of ``mixed`` for ``docs``. Documents that meet in a block
    are a blank line apart; white space inside a piece stays.

    Texts are shuffled once, to their bucket of the source's stream. The places that take a block
    come to the buckets that hold it, so only blocks across the border of two buckets move again.
    Each block is written once, however often it is taken.
    """
    places = drawn.groupBy("source_no", "block").agg(F.collect_list(F.struct("shard", "slot")).alias("slots"))
    holders = pieces.where("size > 0").groupBy("source_no", "block").agg(F.first("source").alias("source"), F.collect_set("bucket").alias("buckets"))
    taken = holders.join(places.hint("merge"), ["source_no", "block"]).select(
        "source", F.explode("buckets").alias("bucket"), "block", "source_no", "slots", (F.size("buckets") > 1).alias("split")
    )
    # Sorted before all documents, it lets the running count of words start where the bucket does.
    openers = pieces.groupBy("source", "bucket").agg(F.min("start").alias("size"), F.first("length").alias("length"))
    texts = docs.select(
        "source",
        bucket_of(row_key(), docs.count()).alias("bucket"),
        row_key().alias("key"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        "text",
    )
    bucket = Window.partitionBy("source", "bucket").orderBy(F.asc_nulls_first("key")).rowsBetween(Window.unboundedPreceding, -1)
    rows = texts.unionByName(openers, allowMissingColumns=True).unionByName(taken, allowMissingColumns=True)
    placed = rows.withColumn("start", F.sum("size").over(bucket)).withColumn("length", F.max("length").over(bucket))
    own = F.array(F.struct("block", F.lit(None).cast("long").alias("start"), F.lit(None).cast("string").alias("text")))
    parts = placed.where("text is not null or block is not null").select(
        "source", "bucket", "source_no", "slots", "split", F.explode(F.when(F.col("text").isNull(), own).otherwise(cut(F.col("text"), F.col("start"), F.col("length")))).alias("part")
    )

    def in_order(texts: Column) -> Column:
        return F.array_join(F.sort_array(texts)["text"], "\n\n").alias("text")

    def any_of(*names: str) -> list[Column]:
        return [F.first(name, ignorenulls=True).alias(name) for name in names]

    held = F.collect_list(F.when(F.col("part.text").isNotNull(), F.struct("part.start", "part.text")))
    blocks = stored(
        parts.groupBy("source", "bucket", F.col("part.block").alias("block"))
        .agg(*any_of("source_no", "slots", "split"), F.min("part.start").alias("start"), in_order(held))
        .where("slots is not null")
        .drop("source", "bucket"),
        "mix-blocks",
    )
    joined = blocks.where("split").groupBy("source_no", "block").agg(*any_of("slots"), in_order(F.collect_list(F.struct("start", "text"))))
    whole = blocks.where("not split").select(joined.columns).union(joined)
    return whole.select("source_no", "block", "text", F.explode("slots").alias("at")).select("at.shard", "source_no", "at.slot", "block", "text")


def words_taken(docs: DataFrame, **how) -> DataFrame:
    """How many words the mix of ``docs`` takes from each, see ``counted``. Keyword arguments are those of ``mixed``."""
    return counted(*mixed(docs, **how))


def counted(pieces: DataFrame, drawn: DataFrame) -> DataFrame:
    """One row per document row: key, doc_id, size, source_size, target, taken.

    taken counts the words that the mix takes from the document, repeats included, at most
    three times its size. Documents without words are taken 0 times; a null source is a
    source of its own. Equal rows each have their part. ``drawn`` may be the packed mix.
    """
    # Spark takes the slots for as small as the table of sources that they unfold from.
    times = drawn.groupBy("source_no", "block").agg(F.count("*").alias("times")).hint("merge")
    own = ["key", "doc_id", "size", "source_size", "target", "source_no", "start"]
    full = pieces.where("size > 0").join(times, ["source_no", "block"], "left")
    taken = full.groupBy(*own).agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"))
    blank = pieces.where("size = 0").select(*own, F.lit(0).cast("long").alias("taken"))
    return taken.union(blank).drop("source_no", "start")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with every document repeated, kept or left out so that sources meet their targets.

    A document comes as often as the mix takes its words, the broken part rounded by a draw
    on its id. Documents without words stay as they are.
    """
    taken = words_taken(docs, seed=seed).groupBy("key").agg(F.max("size").alias("size"), F.avg("taken").alias("taken"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1_000_000)) / 1_000_000
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + draw)).cast("int")
    kept = stored(taken.select(F.col("key").alias("_mixed"), copies.alias("_copies")).where("_copies > 0"), "mix-copies")
    return (
        docs.withColumn("_key", row_key())
        .join(kept, F.col("_key") == F.col("_mixed"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Packs a mix of all sources by weight, and tells how many words of every document it holds."""
    docs = read(spark, folder, "documents")
    pieces, drawn = mixed(docs)
    return counted(pieces, packed(docs, pieces, drawn)).select("doc_id", "size", "source_size", "target", "taken")
