"""Corpus reports over a folder of tables: each applies one operation to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.llm import articles, centroids, divergence, leaks, packing, private, quality, repeats, sharding, similar, toxicity, urls, vectors
from anemo.session import limit_batches
from anemo.sources.tables import table

#: Shards that the corpus is dealt out to.
SHARDS = [f"shard-{k:03d}" for k in range(64)]
#: Which web hosts and paths may be crawled: verdict, host (with its subdomains) and start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for balanced and lasting placement."""
    return sharding.place(table(spark, folder, "documents"), "doc_id", SHARDS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere too."""
    return repeats.summary(repeats.removals(table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, which a model must not be trained on."""
    return leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return private.summary(private.find(table(spark, folder, "documents")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address and its aliases."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences with little room left over."""
    return packing.pack(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-identical documents."""
    return similar.near_copies(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "kept")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-identical embeddings."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, by the labelled ones most like it."""
    docs = table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs, table(spark, folder, "labels")))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, to find odd or mislabelled ones."""
    return divergence.divergence(table(limit_batches(spark), folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract(table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, for sampling by topic."""
    return centroids.clusters(table(spark, folder, "embeddings"))
