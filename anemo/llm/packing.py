"""Packing of texts into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths in bytes, as byte-level models read them, with the cost of a step on each:
#: the length itself, attention that grows with its square, and a fixed part.
LENGTHS = (2048, 4096, 8192, 16384)
COSTS = {n: n + n * n / 65536 + 64 for n in LENGTHS}
#: Bytes of text that are packed together, and so held in memory.
BLOCK_BYTES = 8 << 20

SCHEMA = "sequence_id long, length int, used int, pieces array<struct<doc_id: long, start: long, end: long, text: string>>"


def cut(text: bytes, limit: int):
    """Byte ranges of at most ``limit`` that cover a text; a cut falls after white space if it can, never inside a character."""
    low = 0
    while len(text) - low > limit:
        high = low + limit
        space = max(text.rfind(b" ", low + limit // 2, high), text.rfind(b"\n", low + limit // 2, high)) + 1
        while not space and text[high] & 0xC0 == 0x80:
            high -= 1
        yield low, space or high
        low = space or high
    yield low, len(text)


def best_fit(sizes: list[int], costs: dict[int, float] = COSTS) -> list[tuple[int, list[int]]]:
    """Bins (length, positions in ``sizes``), each holding no more than its length.

    Longest first, each item goes to the open bin that it leaves with the
    least room.  Where none fits, a bin opens of the length that costs least
    for each byte it will get, judged by filling it from the items still to
    come.  In the end each bin shrinks to the shortest length that holds its
    contents.  The same is done with bins that open at one length wherever it
    fits, and the cheapest of these packings is taken.  So having several
    lengths never costs more than using the best one alone.
    """
    lengths = sorted(costs)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    falling = [-sizes[i] for i in order]

    def filled(at: int, length: int) -> int:
        """Bytes that a bin opened for the item at ``at`` gets, if it takes the longest fitting item each time."""
        room = length
        while at < len(falling):
            room += falling[at]
            at = bisect_left(falling, -room, at + 1)
        return length - room

    def by_cost(at: int) -> int:
        return min((n for n in lengths if n >= -falling[at]), key=lambda n: (costs[n] / filled(at, n), n))

    def packed(opened) -> list[tuple[int, list[int]]]:
        bins, rooms = [], []
        for at, i in enumerate(order):
            fit = bisect_left(rooms, (sizes[i], -1))
            if fit < len(rooms):
                room, k = rooms.pop(fit)
            else:
                room, k = opened(at), len(bins)
                bins.append([])
            bins[k].append(i)
            if room > sizes[i]:
                insort(rooms, (room - sizes[i], k))
        return [(lengths[bisect_left(lengths, sum(sizes[i] for i in held))], held) for held in bins]

    ways = [by_cost, *(lambda at, n=n: lengths[bisect_left(lengths, max(n, -falling[at]))] for n in lengths)]
    return min(map(packed, ways), key=lambda bins: sum(costs[n] for n, _ in bins))


def pack(docs: DataFrame, costs: dict[int, float] = COSTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Sequences of whole texts and pieces of long ones: ``sequence_id``, ``length``, ``used`` and ``pieces``.

    Reads ``doc_id`` and ``text``.  A piece names its document and its byte
    range there and carries the text; a document's pieces, in order, give its
    text back.  Null and empty texts need no room and are left out; repeated
    rows are packed as often as they occur, and a null id stays null.  An empty
    table gives no sequences.  Texts of equal length are taken in table order.  Every
    partition packs its own rows in blocks of bounded size, without a shuffle,
    so memory does not grow and a lost task is simply run again.
    """
    longest = max(costs)

    def packed(block, number):
        bins = best_fit([high - low for _, low, high, _ in block], costs)
        pieces = [block[i] for _, held in bins for i in held]
        ids, low, high, text = zip(*pieces)
        struct = pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
            names=["doc_id", "start", "end", "text"],
        )
        ends = np.cumsum([0] + [len(held) for _, held in bins])
        used = [sum(block[i][2] - block[i][1] for i in held) for _, held in bins]
        return pa.RecordBatch.from_arrays(
            [pa.array(range(number, number + len(bins)), pa.int64()), pa.array([n for n, _ in bins], pa.int32()), pa.array(used, pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct)],
            names=["sequence_id", "length", "used", "pieces"],
        )

    def run(batches):
        number, block, held = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                for low, high in cut(text, longest) if text else ():
                    block.append((doc_id, low, high, text[low:high]))
                    held += high - low
                    if held >= block_bytes:
                        out = packed(block, number)
                        number, block, held = number + out.num_rows, [], 0
                        yield out
        if block:
            yield packed(block, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
