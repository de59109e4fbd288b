"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder) and returns a table that is written before the next one
reads it. ``folder`` holds the tables that a stage compares the documents with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.decontamination import clean_of_benchmark
from starforge.llm.mixing import mixed_documents
from starforge.llm.quality import good_documents
from starforge.llm.sharding import balanced_shards
from starforge.llm.simhash import one_of_each_group
from starforge.llm.tables import read, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text."""
    return good_documents(docs, read(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return clean_of_benchmark(docs, read(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until each source has its share."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot."""
    return balanced_shards(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
