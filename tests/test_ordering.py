"""Piece-wise numbering and interval joins against plain single-window versions."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from anemo.operators.ordering import interval_join, sequence_rows


def make_rows(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 27, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        dev = "hot" if rnd.random() < 0.6 else f"d{rnd.randint(0, 9)}"
        at = base + timedelta(seconds=rnd.randint(0, 10 * 86400))
        rows.append((dev, at, i, rnd.choice([None, rnd.random()])))
    rows += rows[:50]
    return spark.createDataFrame(rows, "k string, t timestamp, id long, v double")


def test_positions_match_one_window(spark):
    df = make_rows(spark)
    df = df.withColumn("c", F.when(F.col("v").isNotNull(), F.col("id") % 5))
    got = sequence_rows(df, ["k"], ["t", "id"], previous=["v", "id"], following=["id"], cumulative=["c"])
    w = Window.partitionBy("k").orderBy("t", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ref = df.select(
        "k", "id", (F.row_number().over(w) - 1).alias("pos"), F.lag("v").over(w).alias("prev_v"),
        F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"),
        F.coalesce(F.sum("c").over(upto), F.lit(0)).alias("cum_c"),
    )
    cols = ["k", "id", "pos", "prev_v", "prev_id", "next_id", "cum_c"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, ref.select(*cols).collect()))


def test_hot_pieces_are_split_and_stitched(spark):
    df = make_rows(spark, n=2000, seed=3)
    base = datetime(2026, 3, 27, tzinfo=timezone.utc)
    # A burst: many rows of the hot key inside one hour, some at equal times.
    burst = spark.createDataFrame(
        [("hot", base + timedelta(seconds=(i * 7) % 3000), 100_000 + i, float(i % 5)) for i in range(900)],
        "k string, t timestamp, id long, v double")
    df = df.unionByName(burst)
    got = sequence_rows(df, ["k"], ["t", "id"], previous=["id"], max_piece_rows=50)
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = df.select("k", "id", (F.row_number().over(w) - 1).alias("pos"), F.lag("id").over(w).alias("prev_id"))
    cols = ["k", "id", "pos", "prev_id"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, ref.select(*cols).collect()))


def test_positions_without_keys(spark):
    df = make_rows(spark, n=500).dropDuplicates(["id"])
    got = sorted(tuple(r) for r in sequence_rows(df, [], ["t", "id"]).select("id", "pos").collect())
    ref = sorted(tuple(r) for r in df.select("id", (F.row_number().over(Window.orderBy("t", "id")) - 1)
                                             .alias("pos")).collect())
    assert got == ref


def test_interval_join_matches_brute_force(spark):
    df = make_rows(spark, n=800)
    base = datetime(2026, 3, 27, tzinfo=timezone.utc)
    iv = spark.createDataFrame(
        [("hot", base + timedelta(days=1), base + timedelta(days=3), 1),
         ("hot", base + timedelta(days=5), None, 2),
         ("d1", base, base + timedelta(hours=7), 3)],
        "k string, s timestamp, e timestamp, label int")
    inside = (F.col("t") >= F.col("s")) & (F.col("e").isNull() | (F.col("t") < F.col("e")))
    brute = df.join(iv.withColumnRenamed("k", "k2"), (F.col("k") == F.col("k2")) & inside, "left").drop("k2")
    got = {how: interval_join(df, iv, "t", "s", "e", keys=["k"], how=how)
           for how in ("left", "inner", "left_anti", "left_semi")}

    def rows(frame):
        return sorted(map(tuple, frame.collect()), key=str)

    assert rows(got["left"]) == rows(brute)
    assert rows(got["inner"]) == rows(brute.where("label is not null"))
    assert rows(got["left_anti"]) == rows(brute.where("label is null").select(df.columns))
    assert rows(got["left_semi"]) == rows(brute.where("label is not null").select(df.columns))


def test_rows_with_null_keys_or_times_are_numbered_too(spark):
    rows = [("a", 1), ("a", None), (None, 5), (None, 7)]
    got = sequence_rows(spark.createDataFrame(rows, "k string, t long"), ["k"], ["t"]).collect()
    assert sorted((str(r.k), str(r.t), r.pos) for r in got) == [("None", "5", 0), ("None", "7", 1), ("a", "1", 1), ("a", "None", 0)]
