"""Quality of texts by the votes of similar labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.labelled import held_out, sample
from anemo.llm.text import slices, words

THRESHOLD = 0.7
#: Most labelled documents that vote; their vectors are sent to every task (64 floats each).
MAX_VOTERS = 4096
TOPICS = 64
NEIGHBOURS = 24

# Kinds of bytes: lower and upper case letters, digits, white space, end of line, closing marks, other marks, other scripts.
KINDS = np.full(256, 6, np.int64)
for _kind, _held in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"-()"]):
    KINDS[[ord(c) for c in _held]] = _kind
KINDS[128:] = 7
#: Terms that words are spread over by their fingerprints.
WORD_TERMS = 1021
#: Runs of three kinds; words equal to the word before; to the one before that; word lengths; text lengths; words.
STYLE_TERMS = 512 + 2 + 16 + 16
TERMS = STYLE_TERMS + WORD_TERMS
#: Texts whose terms are held in memory at once.
BLOCK = 1024


def counts(column) -> np.ndarray:
    """How often each term of wording and writing style occurs in each text of an Arrow column."""
    out = np.zeros((len(column), TERMS), np.float32)
    for first, offsets, data in slices(column):
        n = len(offsets) - 1
        size = np.diff(offsets)
        if len(data) > 2:
            kinds = KINDS[data]
            rows = np.repeat(np.arange(n), size)
            whole = rows[2:] == rows[:-2]
            codes = (rows[2:] * 512 + kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:])[whole]
            out[first : first + n, :512] = np.bincount(codes, minlength=n * 512).reshape(n, 512)
            starts, ends, prints, at = words(offsets, data)
            for back in (1, 2):
                again = (prints[back:] == prints[:-back]) & (at[back:] == at[:-back])
                out[first : first + n, 511 + back] = np.bincount(at[back:][again], minlength=n)
            codes = at * 16 + np.minimum(ends - starts, 15)
            out[first : first + n, 514:530] = np.bincount(codes, minlength=n * 16).reshape(n, 16)
            codes = at * WORD_TERMS + (prints % np.uint64(WORD_TERMS)).astype(np.int64)
            out[first : first + n, STYLE_TERMS:] = np.bincount(codes, minlength=n * WORD_TERMS).reshape(n, WORD_TERMS)
        out[np.arange(first, first + n), 530 + np.minimum(np.log2(size + 1), 15).astype(int)] = 1
    return out


@dataclass
class Voters:
    """Labelled texts as vectors of latent topics, and the weights that bring other texts there."""

    rarity: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors of topics; a text without terms keeps a zero vector."""
        x = np.log1p(terms) * self.rarity
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        x = x @ self.topics
        return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def score(self, column) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by how much closer they are than the last of them."""
        out = np.zeros(len(column))
        k = min(NEIGHBOURS, len(self.labels) - 1)
        for low in range(0, len(column), BLOCK):
            cosine = self.project(counts(column.slice(low, BLOCK))) @ self.vectors.T
            near = np.argpartition(-cosine, k, axis=1)[:, : k + 1]
            held = np.take_along_axis(cosine, near, 1).astype(float)
            weight = held - held.min(axis=1, keepdims=True) + 1e-4
            out[low : low + BLOCK] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, limit: int = MAX_VOTERS) -> Voters | None:
    """Find latent topics of up to ``limit`` labelled documents outside the held-out quarter.

    Only their term counts reach the driver.  None without any such document.
    """

    def run(batches):
        for batch in batches:
            terms = counts(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(terms), pa.list_(pa.float32())), batch.column(1)], names=["terms", "label"])

    rows = sample(docs, labels, "quality", limit).select("text", F.col("label").cast("int"))
    known = rows.mapInArrow(run, "terms array<float>, label int").toArrow()
    if not known.num_rows:
        return None
    terms = known["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = np.log1p(terms) * rarity
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    _, basis = np.linalg.eigh((x.T @ x).astype(float))
    voters = Voters(rarity, basis[:, ::-1][:, :TOPICS].astype(np.float32), None, known["label"].to_numpy().astype(float))
    voters.vectors = voters.project(terms)
    return voters


def score(docs: DataFrame, voters: Voters | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row.

    Every text is compared with every voter, whole however long it is.  A null
    text counts as empty.  Repeated rows get equal scores, and an empty table
    gives no rows.  Without voters all scores are 0.5.
    """
    ids = docs.select("doc_id", "text")

    def run(batches):
        for batch in batches:
            found = np.full(batch.num_rows, 0.5) if voters is None else voters.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    scored = ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
