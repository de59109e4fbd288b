"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by pattern. Words near them can point to the same
person: if a word hardly ever occurs without one entity beside it, it discloses the entity.
Co-occurrence over the whole corpus measures this, and words above a threshold are replaced
as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read, row_key, small, stored

#: Patterns by kind. Possessive quantifiers and the look-behinds only keep long runs of
#: letters or digits from being tried again at each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A word of at least three letters that is no part of an address or a file name.
TERM = r"(?<![\p{L}\p{N}@._%+-])%s(?![\p{L}\p{N}@_-]|\.\p{L})"
ANY_TERM = TERM.replace("%s", r"\p{L}{3,}")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def digit(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + digit(i))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _located(found: str, gaps: str, rank: int, kind: str) -> Column:
    """Spans of the matches ``found`` between the texts ``gaps``; positions in code points."""
    ends = F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1),
        F.array(F.lit(0)),
        lambda done, i: F.concat(
            done, F.array(F.element_at(done, -1) + F.length(F.get(gaps, i)) + F.length(F.get(found, i)))
        ),
    )
    return F.transform(
        F.arrays_zip(F.col(found).alias("value"), F.slice(ends, 2, F.size(found)).alias("end")),
        lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            m["value"].alias("value"),
        ),
    )


def with_base_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds base: the valid matches of all kinds by start, then kind; empty for null texts."""
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(content, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in PATTERNS.items()])
    split = found.select("*", *[F.when(F.size(f"_{k}") > 0, F.split(content, p, -1)).alias(f"_{k}_gaps") for k, p in PATTERNS.items()])
    none = F.array().cast(SPAN)
    spans = [
        F.when(F.size(f"_{k}") > 0, _checked(_located(f"_{k}", f"_{k}_gaps", rank, k), k)).otherwise(none)
        for rank, k in enumerate(PATTERNS)
    ]
    return split.select(*docs.columns, F.array_sort(F.concat(*spans)).alias("base"))


def disclosing_terms(
    docs: DataFrame, based: DataFrame, reach: int = 64, support: int = 3, threshold: float = 0.5
) -> DataFrame:
    """(key, terms): the words of each document row that disclose a protected entity.

    A word discloses an entity if at least ``threshold`` of its occurrences in the corpus lie
    within ``reach`` characters of it, in at least ``support`` different surroundings, so
    copies of one text are no evidence. ``based`` has text and base.
    """
    mention = based.where(F.size("base") > 0).select("text", F.explode("base").alias("m"))
    left = F.regexp_replace(
        F.expr(f"substring(text, greatest(m.start - {reach}, 0) + 1, least(m.start, {reach}))"), r"^\S+", ""
    )
    right = F.regexp_replace(F.expr(f"substring(text, m.end + 1, {reach})"), r"\S+$", "")
    around = mention.select(
        F.struct("m.kind", F.lower("m.value").alias("value")).alias("entity"),
        F.lower(F.concat_ws(" ", left, right)).alias("around"),
    )
    surroundings = around.groupBy("entity", "around").count()
    near = stored(
        surroundings.select("entity", "count", F.explode(F.regexp_extract_all("around", F.lit(ANY_TERM), F.lit(0))).alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("surroundings"), F.sum("count").alias("near"))
        .where(F.col("surroundings") >= support)
        .groupBy("term")
        .agg(F.max("near").alias("near")),
        "terms-near-entities",
    )
    tokens = docs.select(row_key().alias("key"), F.explode(F.regexp_extract_all(F.lower("text"), F.lit(ANY_TERM), F.lit(0))).alias("term"))
    everywhere = tokens.join(small(near.select("term")), "term").groupBy("term").agg(F.count("*").alias("all"))
    told = stored(
        everywhere.join(near, "term").where(F.col("near") >= threshold * F.col("all")).select("term"), "disclosing-terms"
    )
    return tokens.join(small(told), "term").groupBy("key").agg(F.collect_set("term").alias("terms"))


def personal_spans(docs: DataFrame, **how) -> DataFrame:
    """One row per document row: doc_id, text, base, spans.

    base: emails, IP addresses, card and phone numbers. spans: these and the disclosing words
    outside them (kind term), by start, then kind. Null texts count as empty and have none.
    Keyword arguments are those of ``disclosing_terms``.
    """
    own = docs.select("doc_id", "text")
    based = with_base_spans(own)
    terms = stored(disclosing_terms(own, based, **how), "terms-by-document")
    pattern = F.concat(F.lit("(?iu)" + TERM.split("%s")[0] + "(?:"), F.array_join("terms", "|"), F.lit(")" + TERM.split("%s")[1]))
    marked = (
        based.withColumn("key", row_key())
        .join(terms, "key", "left")
        .withColumn("pattern", F.when(F.col("terms").isNotNull(), pattern))
        .withColumn("_found", F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0))))
        .withColumn("_gaps", F.when(F.size("_found") > 0, F.split("text", F.col("pattern"), -1)))
    )
    free = F.filter(
        _located("_found", "_gaps", len(PATTERNS), "term"),
        lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    added = F.when(F.size("_found") > 0, free).otherwise(F.array().cast(SPAN))
    return marked.select("doc_id", "text", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind, such as <email>; overlaps give one mark."""
    done = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, m: F.struct(
            F.when(
                m["start"] >= s["at"],
                F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, m["start"] - s["at"]), F.lit("<"), m["kind"], F.lit(">")),
            ).otherwise(s["out"]).alias("out"),
            F.greatest(s["at"], m["end"]).alias("at"),
        ),
    )
    return F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))


def listed(spans: str) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_spans(read(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
