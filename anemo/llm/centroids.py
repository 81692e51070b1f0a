"""Clusters of vectors around centroids, with every distance kept up to date in whole numbers.

Each vector carries its exact dot product with every centroid.  When centroids
move, only the components that changed touch these products, so a round costs
what the centroids moved and not what the vectors hold.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.session import discard, stage

#: Components that a vector must have; clusters; rounds in which centroids move.
COMPONENTS, CLUSTERS, ROUNDS = 64, 40, 5
#: Components become whole numbers of this fraction.
STEPS = 256
#: Largest whole component for which squared distances fit 64 bits.
LARGEST = 1 << 27

STATE = "vec_id long, x array<long>, dots array<long>, cluster int, distance long"


def whole(batches):
    """Ids and whole-number components of the vectors that can be compared."""
    for batch in batches:
        vectors = batch.column(1)
        sized = vectors.value_lengths().fill_null(0).to_numpy() == COMPONENTS
        rows = batch.filter(pa.array(sized))
        numbers = rows.column(1).flatten().cast(pa.float64())
        x = numbers.to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
        # Nulls among the numbers arrive as NaN.
        kept = np.isfinite(x).all(axis=1)
        x = np.floor(STEPS * x[kept])
        if (np.abs(x) > LARGEST).any():
            raise ValueError(f"components beyond {LARGEST // STEPS} have distances that do not fit 64 bits")
        yield pa.RecordBatch.from_arrays([rows.column(0).filter(pa.array(kept)), _lists(x.astype(np.int64))], names=["vec_id", "x"])


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def moved(batches, centroids: np.ndarray, change: np.ndarray):
    """Bring each vector's dot products up to date, then put it with its nearest centroid.

    ``change`` is what each centroid moved by.  Of equally near centroids the
    first is taken.
    """
    lengths = (centroids**2).sum(axis=1)
    for batch in batches:
        x = _matrix(batch.column(1), COMPONENTS)
        dots = _matrix(batch.column(2), len(centroids)).copy()
        for k, by in enumerate(change):
            parts = np.flatnonzero(by)
            dots[:, k] += x[:, parts] @ by[parts]
        far = lengths - 2 * dots
        nearest = far.argmin(axis=1)
        distance = far[np.arange(len(x)), nearest] + (x**2).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), _lists(dots), pa.array(nearest, pa.int32()), pa.array(distance)],
            names=["vec_id", "x", "dots", "cluster", "distance"],
        )


def sums(batches):
    """Number, total distance and component sums of each cluster's vectors, as far as one task sees them."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        cluster, distance = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        rows = np.column_stack([np.ones(len(cluster), np.int64), distance, _matrix(batch.column(0), COMPONENTS)])
        for k in np.unique(cluster).tolist():
            total[k] = total.get(k, 0) + rows[cluster == k].sum(axis=0)
    at = np.arange(COMPONENTS + 2)
    for k, row in total.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), k), pa.int32()), pa.array(at, pa.int32()), pa.array(row)], names=["cluster", "at", "value"])


def clusters(vectors: DataFrame, seed: int = 2, size: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """The cluster of every vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Reads ``vec_id`` and ``embedding``.  Vectors that are null, have other than
    64 components or hold null or non-finite ones are left out; components
    are taken as whole 256ths.  The first centroids are the ``size`` vectors
    whose ids hash lowest with ``seed``, or all if there are fewer; an empty
    table has no clusters.  In each round the vectors go to the nearest
    centroid, and the centroids to the rounded-down mean of their vectors;
    one without vectors stays.  Distances are squared.  Rows that share an id
    all count, and those without one are never first centroids.

    Vectors and their dot products are written anew in each round, and the
    round before is removed.  The driver sees only the centroids and the sums
    of the clusters, and large clusters are summed up where their vectors lie.
    """
    rows = stage(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(whole, "vec_id long, x array<long>"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(lot.asc_nulls_last(), "x").limit(size).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, COMPONENTS)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    zeros = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state, change = rows.select("vec_id", "x", zeros.alias("dots")), centroids
    for turn in range(rounds + 1):
        before, state = state, stage(state.select("vec_id", "x", "dots").mapInArrow(lambda b, c=centroids, d=change: moved(b, c, d), STATE))
        discard(before)
        found = state.select("x", "cluster", "distance").mapInArrow(sums, "cluster int, at int, value long").groupBy("cluster", "at").agg(F.sum("value").alias("value"))
        total = np.zeros((len(centroids), COMPONENTS + 2), np.int64)
        for r in found.collect():
            total[r.cluster, r.at] = r.value
        if turn < rounds:
            held = total[:, :1]
            now = np.where(held > 0, total[:, 2:] // np.maximum(held, 1), centroids)
            centroids, change = now, now - centroids

    # One row for each centroid.
    inertia, names = total[:, 1].tolist(), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(k, inertia[k], sum(inertia), names[k]) for k in range(len(names))]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
