"""Connected groups and exact comparison within groups, without a task that holds a whole large group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.session import stage

#: Rows of small blocks that are compared in one go.
TOGETHER = 192


def bucket_links(members: DataFrame) -> DataFrame:
    """Link every member ``id`` of a ``bucket`` with the bucket's least id: columns ``a`` > ``b``.

    As many links as members, not pairs.  The least ids are written first, so
    the join has two plain inputs and a large bucket can be split.
    """
    least = stage(members.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("top")).filter("top > b").drop("top"))
    return members.join(least, "bucket").filter("id > b").select(F.col("id").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked ``id`` reaches: columns ``id``, ``component``.

    ``links`` has the long columns ``a`` and ``b``.  Larger neighbours, then
    smaller ones, are handed to each node's least neighbour until every node
    points at the least id of its group; ids without a link do not appear.
    """
    now = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = stage(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = stage(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state


def in_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Deal groups out so that each pair of members meets in one block of about ``2 * limit`` rows at most.

    ``members`` has ``bucket`` and ``id``.  A group beyond ``limit`` is cut
    into parts by the id's hash, and each part meets each other part in a
    block of its own.  Returns ``id``, ``block`` and ``side`` (0, or 1 for the
    second part of a block); rows of one part alone have side 0.
    """
    sizes = stage(members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"))
    parts = F.ceil(F.col("size") / limit).cast("int")
    dealt = members.join(sizes, "bucket").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(
        "id",
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
        (F.col("part") == F.col("other")).alias("alone"),
    )


def compared(rows: DataFrame, linked) -> DataFrame:
    """Compare the members of each block: columns ``id``, ``n_links``, ``component``.

    ``rows`` has ``id``, ``block``, ``side``, ``alone`` and ``copies`` (how
    many equal rows the member stands for) and what ``linked`` needs.
    ``linked(table)`` returns the symmetric boolean matrix of the links among
    the table's rows.  ``n_links`` counts copies of linked members, and
    ``component`` is the least id reached within the block.
    """
    schema = "id long, n_links long, component long"

    def run(batches):
        for table in _blocks(batches):
            yield _compare(table, linked)

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def _blocks(batches):
    """Whole blocks from batches sorted by block; small ones come together, up to ``TOGETHER`` rows."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held["block"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        # The last block may go on in the next batch.
        if len(cuts):
            yield from _together(held.slice(0, cuts[-1]), cuts)
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def _together(table: pa.Table, ends: np.ndarray):
    low = 0
    while low < table.num_rows:
        high = ends[max(np.searchsorted(ends, low + TOGETHER, "right") - 1, np.searchsorted(ends, low, "right"))]
        yield table.slice(low, high - low)
        low = high


def _compare(table: pa.Table, linked) -> pa.RecordBatch:
    _, once = np.unique(np.stack([table["block"].to_numpy(), table["id"].to_numpy()]), axis=1, return_index=True)
    table = table.take(np.sort(once))
    ids, block, side, copies = (table[c].to_numpy() for c in ("id", "block", "side", "copies"))
    alone = table["alone"].to_numpy()
    links = linked(table) & (block[:, None] == block[None, :]) & (alone[:, None] | (side[:, None] != side[None, :]))
    np.fill_diagonal(links, False)
    count = links.astype(np.float64) @ copies.astype(np.float64)
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(before, np.where(links, before[None, :], np.iinfo(np.int64).max).min(axis=1))
    out = np.flatnonzero(count > 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[out]), pa.array(count[out].astype(np.int64)), pa.array(label[out])], names=["id", "n_links", "component"]
    )
