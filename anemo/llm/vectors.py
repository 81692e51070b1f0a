"""Near-duplicate vectors: lattice hashing of random projections, then exact cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.graph import compared, components, in_blocks
from anemo.llm.text import BASES, U, mixed
from anemo.session import stage

#: Cosine from which vectors are linked.
SIMILAR = 0.9
#: Hash tables; lattice points that make up a key; how finely the lattice divides a projected unit vector.
TABLES, POINTS, FINENESS = 24, 2, 1.5
#: Members of a bucket that meet others in one task.
BLOCK = 250


def even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest whole-number points with an even sum, and the next ones, where two more coordinates round the other way."""
    near = np.rint(x)
    off = x - near
    turn = np.where(off >= 0, 1.0, -1.0)
    rank = np.argsort(-np.abs(off), axis=1)
    rows = np.arange(len(x))
    odd = near.sum(axis=1) % 2 != 0
    near[rows[odd], rank[odd, 0]] += turn[rows[odd], rank[odd, 0]]
    # The next point turns the two most doubtful coordinates that are still rounded the near way.
    following = near.copy()
    for k in (0, 1):
        at = rank[rows, k + odd]
        following[rows, at] += turn[rows, at]
    return near, following


def cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of the E8 lattice to each row of eight numbers, and a neighbouring one; doubled, so they are whole.

    The lattice holds the whole-number points with an even sum, and those
    points moved by a half in every coordinate.
    """
    whole = even(x)
    half = [p + 0.5 for p in even(x - 0.5)]
    every = np.stack([*whole, *half])
    order = np.argsort(((every - x) ** 2).sum(axis=2), axis=0)
    rows = np.arange(len(x))
    return tuple((2 * every[order[k], rows]).astype(np.int64) for k in (0, 1))


def keys(x: np.ndarray) -> np.ndarray:
    """Buckets of unit vectors: in each table the own cell, and the cells next to it."""
    size = x.shape[1]
    out = []
    for t in range(TABLES):
        turned = np.linalg.qr(np.random.default_rng(1000 * t + size).standard_normal((max(size, 8 * POINTS), 8 * POINTS)))[0][:size]
        y = x @ turned * (FINENESS * np.sqrt(max(size, 8 * POINTS) / 8))
        found = [cells(y[:, 8 * p : 8 * p + 8]) for p in range(POINTS)]
        factors = mixed(np.arange(1, 9 * POINTS, dtype=U) * BASES[0] + U(t * 1_000_003 + size)) | U(1)
        # The own cell, and those where one of the points is the neighbouring one.
        for other in range(-1, POINTS):
            code = np.concatenate([found[p][p == other] for p in range(POINTS)], axis=1).astype(U)
            out.append(mixed((code * factors[: 8 * POINTS]).sum(axis=1, dtype=U) + factors[-1]))
    return np.stack(out, axis=1)


def usable(column) -> tuple[np.ndarray, list]:
    """Positions and unit vectors of the rows that can be compared."""
    at, held = [], []
    for k, v in enumerate(column):
        if v.is_valid and len(v) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            size = np.linalg.norm(x)
            if np.isfinite(size) and size > 0:
                at.append(k)
                held.append(x / size)
    return np.array(at, np.int64), held


def close(table: pa.Table) -> np.ndarray:
    """Which of the table's vectors have a cosine of at least SIMILAR; vectors of different lengths have none."""
    at, held = usable(table["embedding"])
    out = np.zeros((table.num_rows, table.num_rows), bool)
    sizes = np.array([len(v) for v in held])
    for size in np.unique(sizes):
        some = np.flatnonzero(sizes == size)
        x = np.stack([held[k] for k in some])
        out[np.ix_(at[some], at[some])] = x @ x.T >= SIMILAR
    return out


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts the other vectors with a cosine of 0.9 or more, and
    ``component_id`` is the least ``vec_id`` reached over any number of links.
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do rows without an id; these are kept.  Rows that share
    an id count as one vector.

    Vectors that share a cell of some table are compared exactly, which joins
    them into components; then all vectors of a component are compared, in
    blocks, to count every link.  Only counts leave a task, never pairs.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), "embedding").filter("vec_id is not null")

    def run(batches):
        for batch in batches:
            at, held = usable(batch.column(1))
            for size in {len(v) for v in held}:
                some = np.array([k for k, v in enumerate(held) if len(v) == size])
                found = keys(np.stack([held[k] for k in some]))
                ids = np.repeat(at[some], found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), batch.column(0).take(pa.array(ids))], names=["bucket", "id"])

    members = stage(rows.mapInArrow(run, "bucket long, id long").distinct())

    def links(grouped):
        blocks = in_blocks(grouped, BLOCK).join(rows, "id").withColumn("copies", F.lit(1))
        return stage(compared(blocks, close))

    groups = components(links(members).select(F.col("id").alias("a"), F.col("component").alias("b")).distinct())
    counted = links(stage(groups.select("id", F.col("component").alias("bucket")))).groupBy("id").agg(F.sum("n_links").alias("n"))
    found = groups.join(counted, "id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
