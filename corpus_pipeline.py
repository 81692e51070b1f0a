"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it kept, whole, and its result is written
before the next begins.  Then what the stage before it wrote is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import leaks, packing, private, similar, toxicity
from anemo.session import discard, limit_batches, settled
from anemo.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents, as learnt from the labelled ones among ``docs``."""
    limit_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    limit_batches(spark)
    return similar.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    limit_batches(spark)
    return leaks.without_leaks(docs, table(spark, folder, "benchmark"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place, and count the characters anew."""
    limit_batches(spark)
    return private.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    limit_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences made from the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, step in STAGES:
        before, docs = docs, settled(spark, lambda: step(spark, docs, folder))
        discard(before)
    return docs
