"""Near-duplicate texts: a similarity join on word shingles along chosen paths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.graph import bucket_links, compared, components, in_blocks
from anemo.llm.lookup import parted
from anemo.llm.text import BASES, Prints, U, mixed, shingles, slices, words
from anemo.session import stage

#: Words in a shingle, and the Jaccard similarity from which texts are linked.
SHINGLE, SIMILAR = 5, 0.8
#: Times a path splits the texts on a sampled shingle, and the share of links at the threshold to be found.
DEPTH, RECALL = 6, 0.995
#: Paths are repeated until the target recall: a link at the threshold survives one with SIMILAR ** DEPTH.
REPEATS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR**DEPTH))
#: Random orders of all shingles, one for each split; the first shingle of a text in an order is a fair sample of its set.
#: No two splits share an order, or the paths would fail together and miss more links than stated.
ORDERS = REPEATS * DEPTH
#: Members of a group that meet others in one task.
BLOCK = 500


def samples(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least shingle of each text in every order: one row for each order."""
    factors = mixed(np.arange(1, ORDERS + 1, dtype=U) * BASES[1]) | U(1)
    return np.array([np.minimum.reduceat(prints * f, first) for f in factors]) if len(first) else np.zeros((ORDERS, 0), U)


def paths(sampled: np.ndarray) -> np.ndarray:
    """Where each text ends up on each repeated path (one column for each).

    From the root all texts go together.  At each node the texts there take
    a new order and part ways by their least shingle in it.  So texts stay
    together as often as their shingles are shared, at every step.
    """
    out = np.empty((sampled.shape[1], REPEATS), U)
    for r in range(REPEATS):
        node = np.full(sampled.shape[1], mixed(np.array([r + 1], U) * BASES[0])[0])
        for order in range(r * DEPTH, (r + 1) * DEPTH):
            node = mixed(node ^ sampled[order])
        out[:, r] = node
    return out


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print``, the fingerprint of the word sequence (``w1``, ``w2``) and the ``paths`` of every text with words."""
    ids = docs.select("doc_id", F.xxhash64("text").alias("print"), "text")

    def run(batches):
        for batch in batches:
            for first, offsets, data in slices(batch.column(2)):
                _, _, prints, rows = words(offsets, data)
                if not len(rows):
                    continue
                low = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                high = np.r_[low[1:], len(rows)]
                both = [Prints(prints, k).of(low, high) for k in (0, 1)]
                runs, at = shingles(prints, rows, SHINGLE)
                ends = paths(samples(runs, np.flatnonzero(np.r_[True, at[1:] != at[:-1]])))
                held = pa.array(first + rows[low])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(held), batch.column(1).take(held), *(pa.array(p.view(np.int64)) for p in both),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(low) + 1) * REPEATS, pa.int32()), pa.array(ends.ravel().view(np.int64)))],
                    names=["doc_id", "print", "w1", "w2", "paths"],
                )

    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(run, f"doc_id {kind}, print long, w1 long, w2 long, paths array<long>")


def alike(table: pa.Table) -> np.ndarray:
    """Which of the table's texts have a Jaccard similarity of at least SIMILAR."""
    held, owner = [], []
    for first, offsets, data in slices(table["text"]):
        _, _, prints, rows = words(offsets, data)
        runs, at = shingles(prints, rows, SHINGLE)
        held.append(runs)
        owner.append(first + at)
    held, owner = np.concatenate(held), np.concatenate(owner)
    order = np.lexsort((owner, held))
    held, owner = held[order], owner[order]
    new = np.r_[True, (held[1:] != held[:-1]) | (owner[1:] != owner[:-1])]
    held, owner = held[new], owner[new]
    n = table.num_rows
    size = np.bincount(owner, minlength=n).astype(np.float64)
    number = np.cumsum(np.r_[True, held[1:] != held[:-1]]) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], number[shared]
    both = np.zeros((n, n))
    # Shingles that several texts share, a bounded number of columns at a time.
    if len(number):
        column = np.cumsum(np.r_[0, number[1:] != number[:-1]])
        for low in range(0, int(column[-1]) + 1, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            part = np.zeros((n, min(4096, int(column[-1]) + 1 - low)), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            both += part @ part.T
    return both >= SIMILAR * (size[:, None] + size[None, :] - both) - 1e-9


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every row, and whether it is ``kept``.

    Texts are linked if the sets of their five-word shingles have a Jaccard
    similarity of 0.8 or more; a text of fewer words is one shingle.
    ``n_links`` counts the other rows linked directly, and ``class_id`` is the
    least ``doc_id`` reached over any number of links.  The row with that id is
    kept; of repeated rows of that id and text, one is to be kept.  Texts that
    are null or without words link with nothing, nor do rows without an id,
    and all of them are kept.  Rows that share an id count as one document.

    Texts of equal words are one member from the start.  Members that end a
    path together form candidate groups, in which exact similarities are
    computed in blocks, so only counts leave a task, never pairs.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("print"))
    every = stage(signed(docs).filter("doc_id is not null"))
    least = F.min(F.struct("doc_id", "print", "paths"))
    classes = stage(every.groupBy("w1", "w2").agg(least.alias("first"), F.count("*").alias("copies")).select("w1", "w2", "copies", "first.*"))
    groups = components(bucket_links(classes.select(F.explode("paths").alias("bucket"), F.col("doc_id").alias("id"))))
    blocks = in_blocks(stage(groups.select("id", F.col("component").alias("bucket"))), BLOCK)
    members = stage(blocks.join(classes.select(F.col("doc_id").alias("id"), "print", "copies"), "id"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), "text")
    both = [F.col("id"), F.col("print")]
    texts = parted(texts, both, members, both)[0].join(members, ["id", "print"])
    found = stage(compared(texts.select("id", "block", "side", "alone", "copies", "text"), alike))
    linked = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("other"))
    by_class = stage(
        classes.select("w1", "w2", "copies", F.col("doc_id").alias("id")).join(linked, "id", "left").join(counts, "id", "left")
        .select("w1", "w2", F.coalesce("component", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("other", F.lit(0))).alias("n_links"))
        .filter("n_links > 0")
    )
    copies = stage(every.select("doc_id", "print", "w1", "w2").join(by_class, ["w1", "w2"]).groupBy("doc_id", "print").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"), F.count("*").alias("repeats")))
    out = ids.join(copies, ["doc_id", "print"], "left")
    class_id = F.coalesce("class_id", "doc_id")
    return out.select("doc_id", "print", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"), F.coalesce("repeats", F.lit(1)).alias("repeats"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, all columns as they are, and every other row."""
    names = docs.columns
    found = near_copies(docs).filter("not kept or repeats > 1")
    found = stage(found.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), F.col("kept").alias("_kept")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))
    key = [F.col("_row.doc_id"), F.xxhash64("_row.text")]
    likely, others = parted(rows, key, found, [F.col("_id"), F.col("_print")])
    joined = likely.join(found, (key[0] == F.col("_id")) & (key[1] == F.col("_print")), "left")
    once = joined.filter("_kept").dropDuplicates(["_id", "_print"]).select("_row")
    return joined.filter("_kept is null").select("_row").union(once).union(others).select("_row.*")
