"""Nearest stations on the globe, and each station's temperature beside that of its neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.session import stage

AXES = ("x", "y", "z")
#: Each step of the search cuts a cell into 2 ** STEP_BITS parts along each axis, down to cells under a metre.
STEP_BITS, MOST_BITS = 2, 24
#: The search ends when no place has more stations than this left to choose from.
FEW = 64


def _placed(stations: DataFrame) -> DataFrame:
    # One pair of coordinates for each place: at a pole every longitude is the same, and so are 180 and -180.
    ok = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lon = F.when((F.abs("latitude") == 90) | (F.col("longitude") == 0), 0.0).when(F.col("longitude") == -180, 180.0)
    return stations.where(ok).select(
        "device_id", (F.col("latitude") + 0.0).alias("lat"), F.coalesce(lon, "longitude").alias("lon")
    )


def _cell(axis: str, bits: int) -> Column:
    # The far edge belongs to the last cell.
    return F.least(F.floor((F.col(axis) + 1) * 2.0 ** (bits - 1)), F.lit(2**bits - 1)).alias(f"c{axis}")


def _bounds(bits: int) -> tuple[Column, Column]:
    """Squared distance from a point to the nearest and to the farthest point of a cell."""
    near = far = F.lit(0.0)
    for a in AXES:
        low = F.col(f"c{a}") * 2.0 ** (1 - bits) - 1
        below, above = low - F.col(a), F.col(a) - low - 2.0 ** (1 - bits)
        near += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
    return near, far


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other stations nearest to each: ``device_id``, ``neighbour``.

    Distances are great-circle distances, told apart to the micrometre; at
    equal distance the lesser id comes first.  Stations without a valid
    position neither have neighbours nor are any.

    The globe is cut into ever smaller cells.  At each step a place keeps only
    the cells that can still hold one of its nearest stations, a few dozen
    however crowded its surroundings are, so no station meets all others.
    """
    placed = stage(_placed(stations))
    # Of stations at one place only the least ids can be among the nearest of any station.
    by_id = Window.partitionBy("lat", "lon").orderBy("device_id")
    near_ids = placed.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
    lat, lon = F.radians("lat"), F.radians("lon")
    places = stage(
        near_ids.groupBy("lat", "lon").agg(F.count("*").alias("held"), F.collect_list("device_id").alias("ids"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    )
    key = [f"c{a}" for a in AXES]
    point = ["lat", "lon", *AXES]
    # At first every place looks at the whole globe.
    search = places.select(*point, *[F.lit(0).cast("long").alias(c) for c in key])
    bits = 0
    while True:
        bits += STEP_BITS
        parent = [F.shiftright(c, STEP_BITS).alias(f"_{c}") for c in key]
        cells = places.select("held", *[_cell(a, bits) for a in AXES]).groupBy(*key).agg(F.sum("held").alias("held"))
        cells = cells.select("*", *parent)
        near, far = _bounds(bits)
        met = search.drop("held").withColumnsRenamed({c: f"_{c}" for c in key}).join(cells, [f"_{c}" for c in key])
        met = met.select(*point, *key, "held", near.alias("near"), far.alias("far"))
        at = Window.partitionBy("lat", "lon")
        met = met.withColumn("_sum", F.sum("held").over(at.orderBy("far")))
        # So far away at most is the last of the nearest; rounding errors are far below the margin.
        reach = F.min(F.when(F.col("_sum") > k, F.col("far"))).over(at)
        met = met.withColumn("_reach", reach).where(F.col("_reach").isNull() | (F.col("near") <= F.col("_reach") + 1e-12))
        search = stage(met.select(*point, *key, "held"))
        most = search.groupBy("lat", "lon").agg(F.sum("held").alias("n")).agg(F.max("n")).first()[0]
        if most is None or most <= FEW or bits >= MOST_BITS:
            break
    others = places.select(
        *[_cell(a, bits) for a in AXES],
        *[F.col(a).alias(f"o{a}") for a in AXES], F.explode("ids").alias("neighbour"),
    )
    chord = F.sqrt(sum((F.pow(F.col(a) - F.col(f"o{a}"), 2) for a in AXES), F.lit(0.0)))
    # Straight lines through the globe order stations as great circles do; 13 digits are under a micrometre.
    order = Window.partitionBy("lat", "lon").orderBy("chord", "neighbour")
    ranked = (
        search.join(others, key).select("lat", "lon", "neighbour", F.round(chord, 13).alias("chord"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    )
    # A place's list holds one more than asked for, as a station is not its own neighbour.
    lists = ranked.groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour"))).alias("list"))
    rest = F.filter("list", lambda e: e["neighbour"] != F.col("device_id"))
    return placed.join(lists, ["lat", "lon"]).select("device_id", F.explode(F.slice(rest, 1, k)).alias("_e")).select(
        "device_id", "_e.neighbour"
    )


def neighbour_check(messages: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Mean outdoor temperature per station and UTC hour, beside the median of its ``k`` nearest stations.

    A station far off its neighbours hour after hour is faulty or badly
    placed.  Neighbours are chosen by position alone; ``neighbours`` counts
    those with a temperature in that hour.  Stations without a valid position
    are left out, as are messages without an arrival time.
    """
    hour = F.date_trunc("hour", "enqueued_at").alias("hour_start")
    seen = messages.where(F.col("enqueued_at").isNotNull() & F.col("temp_out").isNotNull())
    hourly = stage(
        seen.groupBy("device_id", hour).agg(F.avg("temp_out").alias("temp_avg"))
        .join(_placed(stations).select("device_id"), "device_id", "left_semi")
    )
    around = nearest_stations(stations, k).join(hourly.withColumnRenamed("device_id", "neighbour"), "neighbour")
    around = around.groupBy("device_id", "hour_start").agg(
        F.count("*").alias("neighbours"), F.median("temp_avg").alias("neighbour_temp")
    )
    return hourly.join(around, ["device_id", "hour_start"], "left").select(
        "device_id", "hour_start", "temp_avg", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
        "neighbour_temp",
    )
