"""Labelled documents to fit classifiers on: a bounded sample, kept apart from the rows that measure them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
MAX_LABELLED = 16_384


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id; never used for fitting.  A null id is held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))


def sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents outside the held-out quarter.

    The documents are drawn by the hash of their id, so the sample is the same
    in every run.  Ids that are null or carry both labels are left out.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most")).filter("label = most")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "label")
    # At most ``limit`` narrow rows.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id").select("text", "label")
