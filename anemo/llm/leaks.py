"""Benchmark passages in training texts, found also where words were changed, added or dropped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import PUNCTUATION, Prints, U, mixed, slices, words

#: Words that may differ, as a share of the item's words.
TOLERANCE = 0.2
#: Most words of an item's piece that are looked up in the texts.
PIECE = 5
#: Benchmark items looked for in one pass over the texts; more items take more passes.
ITEMS_AT_ONCE = 20_000


def pieces(size: int, tolerance: float) -> list[tuple[int, int]]:
    """Start and length of one piece more than an item of ``size`` words may have edits.

    An edit changes one piece at most, so every stretch of text within the
    tolerance holds one of the pieces unchanged.
    """
    cuts = np.linspace(0, size, int(tolerance * size) + 2).astype(int).tolist() if size else []
    return [(low, min(high - low, PIECE)) for low, high in zip(cuts, cuts[1:]) if high > low]


class Index:
    """Benchmark items by the fingerprints of their pieces, apart by the pieces' length."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float):
        column = pa.array([text for _, text in items], pa.string())
        self.ids, self.words, self.tolerance = [i for i, _ in items], [np.zeros(0, U)] * len(items), tolerance
        held = {}
        for first, offsets, data in slices(column):
            _, _, prints, rows = words(offsets, data, PUNCTUATION)
            bound, sums = np.searchsorted(rows, np.arange(len(offsets))), Prints(prints)
            for k in range(len(offsets) - 1):
                self.words[first + k] = prints[bound[k] : bound[k + 1]]
                cuts = np.array(pieces(len(self.words[first + k]), tolerance), np.int64).reshape(-1, 2)
                keys = sums.of(bound[k] + cuts[:, 0], bound[k] + cuts.sum(axis=1))
                for key, (start, length) in zip(keys, cuts.tolist()):
                    held.setdefault(length, []).append((key, first + k, start))
        self.different = [set(w.tolist()) for w in self.words]
        self.pieces = {}
        for length, found in held.items():
            keys, owners, starts = (np.array(x) for x in zip(*found))
            keys = mixed(keys.astype(U))
            order = np.argsort(keys, kind="stable")
            likely = np.zeros(1 << 20, bool)
            likely[(keys >> U(44)).astype(np.int64)] = True
            self.pieces[length] = keys[order], owners[order], starts[order], likely

    def candidates(self, prints: np.ndarray, rows: np.ndarray, ends: np.ndarray):
        """Row, item and about the eighth word where the item would start, for every piece that occurs in a row."""
        found, sums = [], Prints(prints)
        for length, (keys, owners, starts, likely) in self.pieces.items():
            at = np.arange(max(0, len(prints) - length + 1))
            here = mixed(sums.of(at, at + length))
            at = np.flatnonzero(likely[(here >> U(44)).astype(np.int64)] & (at + length <= ends[at]))
            low, high = (np.searchsorted(keys, here[at], side) for side in ("left", "right"))
            count = high - low
            at, n = np.repeat(at, count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            # Nearby guesses for one place are checked once.
            found.append(np.stack([rows[at], owners[n], (at - starts[n]) // 8]))
        return np.unique(np.concatenate(found, axis=1), axis=1).T.tolist() if found else []


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between the item and any stretch of the text."""
    line = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        change = np.minimum(line[1:] + 1, line[:-1] + (text != word))
        line = np.minimum.accumulate(np.concatenate(([k], change)) - steps) + steps
    return int(line.min())


def leaks(docs: DataFrame, items: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_edits`` for every benchmark item that a document holds.

    An item is held if some stretch of the text differs from it by at most
    ``tolerance`` of its words, compared without case and punctuation; an item
    too short for one such edit must occur as it is.  All of them are found.  The
    items are a stated query set, compared with all rows in blocks of bounded
    size.  Null or empty texts hold nothing and empty items are never held.
    Repeated rows give repeated results.
    """
    ids = docs.select("doc_id", F.lower("text").alias("text"))
    schema = f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, item_id long, n_edits int"
    out = ids.sparkSession.createDataFrame([], schema)
    for index in blocks(items, tolerance):
        out = out.unionByName(ids.mapInArrow(lambda batches, index=index: held(batches, index), schema))
    return out


def blocks(items: DataFrame, tolerance: float):
    """Indexes of the items, ``ITEMS_AT_ONCE`` at a time."""
    rows = items.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).filter("text is not null").distinct()
    held = []
    for row in rows.toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == ITEMS_AT_ONCE:
            yield Index(held, tolerance)
            held = []
    if held:
        yield Index(held, tolerance)


def held(batches, index: Index):
    """Verified leaks of each batch of (id, text)."""
    for batch in batches:
        doc, item, count = [], [], []
        for (row, k), n in sorted(found_in(batch.column(1), index).items()):
            doc.append(row)
            item.append(index.ids[k])
            count.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()), pa.array(count, pa.int32())],
            names=["doc_id", "item_id", "n_edits"],
        )


def found_in(column, index: Index) -> dict[tuple[int, int], int]:
    """Fewest edits by (row, position of the item), for items within the tolerance."""
    best = {}
    for first, offsets, data in slices(column):
        _, _, prints, rows = words(offsets, data, PUNCTUATION)
        if not len(prints):
            continue
        bound = np.searchsorted(rows, np.arange(len(offsets)))
        for row, k, near in index.candidates(prints, rows, bound[rows + 1]):
            words_in = index.words[k]
            most = int(index.tolerance * len(words_in))
            low, high = max(bound[row], near * 8 - most), min(bound[row + 1], near * 8 + 8 + len(words_in) + most)
            text = prints[low:high]
            # Each word that the text lacks costs an edit.
            if len(index.different[k].difference(text.tolist())) <= most:
                n = edits(words_in, text)
                if n <= most:
                    best[first + row, k] = min(n, best.get((first + row, k), n))
    return best


def without_leaks(docs: DataFrame, items: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold none of the benchmark items."""
    at = docs.columns.index("text")
    kept = docs
    for index in blocks(items, tolerance):
        kept = kept.mapInArrow(lambda batches, index=index: clean(batches, at, index), docs.schema)
    return kept


def clean(batches, at: int, index: Index):
    """The rows of each batch without a leak."""
    for batch in batches:
        lowered = pc.utf8_lower(batch.column(at))
        bad = {row for row, _ in found_in(lowered, index)}
        yield batch.filter(pa.array([k not in bad for k in range(batch.num_rows)], pa.bool_()))
