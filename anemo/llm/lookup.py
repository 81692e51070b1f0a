"""Joining wide rows with the few ids that concern them, without shuffling the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of wanted keys; it is broadcast, and takes 2 MB at most whatever the size of the tables.
BITS = 1 << 24


def parted(rows: DataFrame, key: list[Column], wanted: DataFrame, wanted_key: list[Column]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key may be among the wanted ones, and those whose key is not.

    The first part holds every row with a wanted key, and few others unless
    the wanted keys outnumber the map's bits, when it nears the whole table.
    """
    place = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(BITS))
    # Dealt out by block first, so that each block's map is made once and not by every task.
    bits = wanted.select(place(wanted_key).alias("_bit")).select("_bit", F.expr("_bit div 32768").alias("_block")).repartition("_block")
    bits = bits.groupBy("_block").agg(F.bitmap_construct_agg(F.col("_bit") % 32768).alias("_map"))
    names = [F.col(f"`{c}`") for c in rows.columns]
    held = rows.withColumn("_at", place(key)).join(F.broadcast(bits), F.expr("_at div 32768") == F.col("_block"), "left")
    byte = F.conv(F.hex(F.expr("substring(_map, cast(_at % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    likely = F.coalesce(F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1, F.lit(False))
    return held.filter(likely).select(*names), held.filter(~likely).select(*names)
