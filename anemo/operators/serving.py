"""Dashboard and serving-table queries.

Calendar roll-ups of the hourly table, trailing-hour rainfall, live tiles,
chart series and rerun-safe writes into the hourly serving table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.columns import half_up_mean, hour_ending
from anemo.schemas import HOURLY_COLUMNS
from anemo.session import stage

_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000
PERIODS = ("hour", "day", "week", "month")
CHART_MEASURES = ("temp_out", "abs_pres", "wind_gust")


def rollup(hourly: DataFrame, period: str) -> DataFrame:
    """Hourly serving rows rolled up by local hour, day, week (from Monday) or month.

    Identical rows count once; rows that differ all count.  Each hour row is
    placed by ``rec_datetime - 1 hour``, so the hour ending at midnight stays
    in its own day.  Rain is summed, extremes are min of mins and max of
    maxes, and wind is the unweighted mean of the hourly means.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    base = F.col("rec_datetime") - F.expr("INTERVAL 1 HOUR")
    start = base if period == "hour" else F.date_trunc(period, base).cast(T.TimestampNTZType())
    rows = hourly.select(*HOURLY_COLUMNS).distinct()
    return rows.groupBy("deviceID", start.alias("period_start")).agg(
        F.sum("rainfall_hour").alias("rainfall"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.max("wind_gust_max").alias("wind_gust_max"),
        half_up_mean(F.sum((F.col("wind_avg") * 10).cast("long")), F.count("wind_avg")).alias("wind_avg"),
        F.min("humidity_min").alias("humidity_min"),
        F.max("humidity_max").alias("humidity_max"),
        F.min("air_pressure_min").alias("air_pressure_min"),
        F.max("air_pressure_max").alias("air_pressure_max"),
        F.count(F.lit(1)).alias("hours"),
    )


def _minute(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(_MINUTE_US))


def _earlier_minutes(gauge: DataFrame) -> DataFrame:
    # Per device and minute with readings: counter range over the 59 minutes before it.
    # Each minute is copied into the next hour, which then holds all it looks back on.
    minutes = (
        gauge.groupBy("device_id", _minute("_t").alias("_minute"))
        .agg(F.min("rain_total").alias("_min"), F.max("rain_total").alias("_max"))
        .withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_hour", F.floor(F.col("_minute") / 60) + F.col("_copy"))
    )
    before = Window.partitionBy("device_id", "_hour").orderBy("_minute").rangeBetween(-59, -1)
    return minutes.select(
        "device_id", "_minute", "_copy", F.min("_min").over(before).alias("_low"), F.max("_max").over(before).alias("_high")
    ).where(F.col("_copy") == 0).drop("_copy")


def rain_last_hour(readings: DataFrame) -> DataFrame:
    """Rain-counter range over the trailing hour of each delivery, both ends included.

    Takes one row per delivery.  The hour is put together from the part of a
    minute at each end and the 59 whole minutes between, so a task holds a
    minute of a device's readings, or two hours of its minutes, and the work
    grows in step with the readings however often a device reports.
    """
    # Staged, since both the ends and the whole minutes read it.
    gauge = stage(readings.where(F.col("rain_total").isNotNull()).select(
        "partition_id", "sequence_number", "device_id", "enqueued_at", "rain_total",
        F.unix_micros("enqueued_at").alias("_t"),
    ))
    # Both ends of each delivery's hour; the early end carries no reading of its own.
    ends = (
        gauge.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(_HOUR_US))))
        .withColumn("_t", F.col("_t") - F.col("_back"))
        .withColumn("_minute", _minute("_t"))
    )
    late = F.col("_back") == 0
    counter = F.when(late, F.col("rain_total"))
    minute = Window.partitionBy("device_id", "_minute")
    until, since = minute.orderBy("_t"), minute.orderBy(F.desc("_t"))
    ends = ends.select(
        "partition_id", "sequence_number", "device_id", "enqueued_at", "_minute", "_back",
        F.when(late, F.min(counter).over(until)).otherwise(F.min(counter).over(since)).alias("_from"),
        F.when(late, F.max(counter).over(until)).otherwise(F.max(counter).over(since)).alias("_to"),
    )
    whole = ends.join(_earlier_minutes(gauge), ["device_id", "_minute"], "left")
    low = F.least("_from", F.when(late, F.col("_low")))
    high = F.greatest("_to", F.when(late, F.col("_high")))
    return whole.groupBy("partition_id", "sequence_number", "device_id", "enqueued_at").agg(
        (F.max(high) - F.min(low)).alias("rain_last_hour")
    )


def live_tiles(readings: DataFrame) -> DataFrame:
    """Latest conditions per device and the rain of the hour before the latest reading.

    Each device's last arrival time is found first.  Only readings of the hour
    before it go on to the aggregate that picks the latest one, so the rest of
    a device's history is neither sorted nor shuffled for it.
    """
    # Staged, since both steps read it.
    rows = stage(readings.select("device_id", "enqueued_at", "sequence_number", "partition_id", "temp_out",
                                 "hum_out", "abs_pres", "wind_avg", "wind_gust", "rain_total"))
    last = rows.groupBy(F.col("device_id").alias("_device")).agg(F.max("enqueued_at").alias("_at"))
    recent = rows.join(last, F.col("device_id").eqNullSafe(F.col("_device"))
                       & (F.col("enqueued_at") >= F.col("_at") - F.expr("INTERVAL 1 HOUR")))
    shown = ["enqueued_at", "temp_out", "hum_out", "abs_pres", "wind_avg", "wind_gust"]
    order = F.struct("enqueued_at", "sequence_number", "partition_id")
    return recent.groupBy("device_id").agg(
        F.max_by(F.struct(*shown, "rain_total"), order).alias("_latest"),
        (F.max("rain_total") - F.min("rain_total")).alias("_range"),
    ).select(
        "device_id", *[f"_latest.{c}" for c in shown],
        F.when(F.col("_latest.rain_total").isNotNull(), F.col("_range")).alias("rain_last_hour"),
    )


def chart_series(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Temperature, pressure and gust points with ``start <= enqueued_at < end``, ordered per device."""
    return (
        readings.where((F.col("enqueued_at") >= F.lit(start)) & (F.col("enqueued_at") < F.lit(end)))
        .select("device_id", "enqueued_at", "partition_id", "sequence_number",
                "temp_out", "abs_pres", "wind_gust")
        .orderBy("device_id", "enqueued_at", "sequence_number")
    )


def chart_downsample(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """Per device and epoch-aligned bucket: mean temperature and pressure, peak gust, count."""
    sec = F.lit(int(minutes) * 60)
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("enqueued_at") / sec) * sec)
    return readings.groupBy("device_id", bucket.alias("bucket_start")).agg(
        F.avg("temp_out").alias("temp_avg"),
        F.avg("abs_pres").alias("pres_avg"),
        F.max("wind_gust").alias("gust_max"),
        F.count(F.lit(1)).alias("readings"),
    )


def chart_peaks(readings: DataFrame, minutes: int = 30, measures: tuple[str, ...] = CHART_MEASURES) -> DataFrame:
    """The points that a long line chart needs to show every peak.

    Per device, measure and epoch-aligned interval these are the first and the
    last reading, the lowest and the highest.  Of equal values the earliest is
    taken.  All measures come from one aggregate, so a busy device's readings
    are reduced before they are shuffled.
    """
    sec = F.lit(int(minutes) * 60)
    order = ["enqueued_at", "sequence_number", "partition_id"]

    def kept(measure: str) -> Column:
        value = F.col(measure).alias("value")
        point = F.struct(*order, value)
        held = lambda x: F.when(F.col(measure).isNotNull(), x)
        lowest = F.min(held(F.struct(F.col(measure).alias("by"), point.alias("point"))))
        highest = F.min(held(F.struct((-F.col(measure)).alias("by"), point.alias("point"))))
        points = F.array(F.min(held(point)), F.max(held(point)), lowest["point"], highest["point"])
        return F.transform(F.array_distinct(F.array_compact(points)), lambda p: F.struct(F.lit(measure).alias("measure"), p.alias("point")))

    peaks = readings.groupBy("device_id", F.floor(F.unix_seconds("enqueued_at") / sec)).agg(F.concat(*[kept(m) for m in measures]).alias("kept"))
    return peaks.select("device_id", F.explode("kept").alias("k")).select(
        "device_id", "k.measure", "k.point.enqueued_at", "k.point.partition_id", "k.point.sequence_number", "k.point.value"
    )


def serving_audit(serving: DataFrame, summary: DataFrame) -> DataFrame:
    """Device hours whose serving rows differ from the summary of the archive.

    ``finding`` is ``unbacked`` (no records behind the rows), ``missing``,
    ``wrong`` (no row is right), ``mixed`` (some are) or ``repeated``.
    ``stored`` counts an hour's rows and ``matching`` the right ones.  Both
    tables go through one aggregate instead of a join, which counts repeats
    before they are shuffled.
    """
    held = serving.select(*HOURLY_COLUMNS, F.lit(1).alias("held"), F.lit(0).alias("right"))
    right = summary.select(*HOURLY_COLUMNS, F.lit(0).alias("held"), F.lit(1).alias("right"))
    rows = held.unionByName(right).groupBy(*HOURLY_COLUMNS).agg(F.sum("held").alias("held"), F.max("right").alias("right"))
    hours = rows.groupBy("deviceID", "enq_utctime").agg(
        F.sum("held").alias("stored"), F.sum(F.col("held") * F.col("right")).alias("matching"), F.max("right").alias("backed")
    )
    finding = (
        F.when(F.col("backed") == 0, "unbacked").when(F.col("stored") == 0, "missing").when(F.col("matching") == 0, "wrong")
        .when(F.col("matching") < F.col("stored"), "mixed").when(F.col("stored") > 1, "repeated")
    )
    return hours.select("deviceID", "enq_utctime", finding.alias("finding"), "stored", "matching").where(F.col("finding").isNotNull())


def new_hours(summary: DataFrame, serving: DataFrame) -> DataFrame:
    """Summary rows whose (deviceID, enq_utctime) the serving table does not hold yet."""
    held = serving.select("deviceID", "enq_utctime").distinct()
    return summary.join(held, ["deviceID", "enq_utctime"], "left_anti").select(*HOURLY_COLUMNS)


def merge_serving(serving: DataFrame, new: DataFrame) -> DataFrame:
    """Serving table after an upsert of ``new`` rows keyed by (deviceID, enq_utctime).

    New rows replace every existing row of their key; other rows stay, with
    identical copies reduced to one.  Merging the same rows again changes
    nothing.
    """
    new_rows = new.select(*HOURLY_COLUMNS).distinct()
    kept = serving.select(*HOURLY_COLUMNS).join(
        new_rows.select("deviceID", "enq_utctime").distinct(), ["deviceID", "enq_utctime"], "left_anti"
    )
    return kept.select(*HOURLY_COLUMNS).unionByName(new_rows).distinct()


def hourly_with_rain_probability(serving: DataFrame, scored: DataFrame) -> DataFrame:
    """Each distinct hourly serving row with the mean rain probability scored in its device-hour."""
    per_hour = scored.where(F.col("rain_probability").isNotNull()).groupBy(
        F.col("device_id").alias("deviceID"), hour_ending("enqueued_at").alias("enq_utctime")
    ).agg(F.avg("rain_probability").alias("rain_probability_avg"), F.count(F.lit(1)).alias("scored"))
    rows = serving.select(*HOURLY_COLUMNS).distinct()
    return rows.join(per_hour, ["deviceID", "enq_utctime"], "left").select(
        "deviceID", "rec_datetime", "enq_utctime", "rainfall_hour", "temp_min", "temp_max",
        "rain_probability_avg", F.coalesce(F.col("scored"), F.lit(0)).cast("long").alias("scored"),
    )


def pressure_tendency(hourly: DataFrame, hours: int = 3, threshold_hpa: float = 1.0) -> DataFrame:
    """Barometric tendency per device and UTC hour from the hourly table.

    The hour's pressure is the midpoint of its min and max; the tendency is
    that minus the midpoint ``hours`` earlier for the same device (an
    equi-join on device and shifted hour, so no device's history is sorted
    in one task).  ``trend`` is 'rising' or 'falling' beyond
    ``threshold_hpa``, else 'steady'; hours without an earlier row are left
    out.  Identical repeated rows count once; several differing rows of one
    device-hour are averaged.
    """
    mid = (F.col("air_pressure_min") + F.col("air_pressure_max")) / 2
    per_hour = hourly.select(*HOURLY_COLUMNS).distinct().groupBy("deviceID", "enq_utctime").agg(
        F.avg(mid).alias("pressure")
    )
    earlier = per_hour.select(
        "deviceID",
        (F.col("enq_utctime") + F.make_dt_interval(hours=F.lit(int(hours)))).alias("enq_utctime"),
        F.col("pressure").alias("_before"),
    )
    change = F.col("pressure") - F.col("_before")
    return per_hour.join(earlier, ["deviceID", "enq_utctime"]).where(change.isNotNull()).select(
        "deviceID", "enq_utctime", "pressure", change.alias("tendency_hpa"),
        F.when(change > threshold_hpa, "rising").when(change < -threshold_hpa, "falling").otherwise("steady")
        .alias("trend"),
    )
