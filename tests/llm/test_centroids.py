"""Clusters against a plain version that computes every distance anew.  All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from anemo.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster int"


def plain(rows, size, rounds=5):
    held = [(i, [math.floor(256 * c) for c in x]) for i, x in rows if x and len(x) == 64 and all(c is not None and math.isfinite(c) for c in x)]
    held.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([v for _, v in held])
    at = [v for _, v in held[:size]]
    for turn in range(rounds + 1):
        far = np.stack([((x - np.array(c)) ** 2).sum(axis=1) for c in at], axis=1)
        near = far.argmin(axis=1)
        if turn < rounds:
            at = [[int(s) // int((near == k).sum()) for s in x[near == k].sum(axis=0)] if (near == k).any() else c for k, c in enumerate(at)]
    distance = far.min(axis=1)
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    return sorted((i, int(k), int(d), int(distance[near == k].sum()), int(distance.sum()), name[k]) for (i, _), k, d in zip(held, near, distance))


@pytest.mark.parametrize("size", [7, 200])
def test_matches_a_plain_version(spark, size):
    rng = np.random.default_rng(1)
    rows = [(k, (rng.standard_normal(64) + 3 * (k % 5)).tolist()) for k in range(90)]
    # Ties, copies, an id twice, and vectors that cannot be compared.
    rows += [(100 + k, rows[3][1]) for k in range(20)] + [rows[4], (200, [0.0] * 64), (201, None), (202, [1.0]), (203, [None] + [1.0] * 63), (204, [math.nan] * 64), (205, [math.inf] * 64), (206, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, centroids.clusters(df, size=size).collect())) == plain(rows, size)


def test_no_vectors_and_too_large_ones(spark):
    assert centroids.clusters(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="do not fit 64 bits"):
        centroids.clusters(spark.createDataFrame([(1, [1e30] * 64, 1)], SCHEMA))
