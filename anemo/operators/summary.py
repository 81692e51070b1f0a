"""Hourly summaries of archived messages, and the marker-join form of them.

The hourly row per device and UTC enqueue hour carries rainfall (range of the
cumulative counter), temperature/humidity/pressure extremes, peak gust, mean
wind and two hour-ending labels.  :func:`hourly_summary` computes it in one
aggregate with one shuffle.  :func:`marker_join` reproduces the three-view
join on message markers, whose rows depend on marker text order and can drop
or repeat devices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import half_up_mean, hour_ending, hour_ending_local, message_marker, tenths
from anemo.schemas import HOURLY_COLUMNS
from anemo.session import materialize
from anemo.sources.archive import folder_of


def _rainfall() -> Column:
    diff = F.max("rain_total") - F.min("rain_total")
    return F.round(diff, 1).try_cast("decimal(10,1)").alias("rainfall_hour")


def _mean_wind() -> Column:
    return half_up_mean(F.sum(tenths("wind_avg")), F.count("wind_avg")).alias("wind_avg")


def _extremes() -> list[Column]:
    return [
        F.min("temp_out").alias("temp_min"),
        F.max("temp_out").alias("temp_max"),
        F.max("wind_gust").alias("wind_gust_max"),
        F.min("hum_out").alias("humidity_min"),
        F.max("hum_out").alias("humidity_max"),
        F.min("abs_pres").alias("air_pressure_min"),
        F.max("abs_pres").alias("air_pressure_max"),
    ]


def summary_aggregates() -> list[Column]:
    """The nine measure aggregates of an hourly row."""
    return [_rainfall(), *_extremes(), _mean_wind()]


def _with_hour(messages: DataFrame) -> DataFrame:
    return messages.withColumn("enq_utctime", hour_ending("enqueued_at"))


def hourly_summary(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per device and UTC enqueue hour (plus ``extra_keys``), twelve columns.

    ``rec_datetime`` is the hour-ending label of the latest local read time.
    Nulls are ignored; repeated messages count each time.
    """
    keys = [*extra_keys, "device_id", "enq_utctime"]
    out = _with_hour(messages).groupBy(*keys).agg(
        hour_ending_local(F.max("rec_time")).alias("rec_datetime"), *summary_aggregates()
    )
    return out.withColumnRenamed("device_id", "deviceID").select(*extra_keys, *HOURLY_COLUMNS)


def partial_hours(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """What hourly rows are made of, per device, UTC enqueue hour and ``extra_keys``, for :func:`merge_hours` to put together."""
    ranges = {"rain": "rain_total", "temp": "temp_out", "hum": "hum_out", "pres": "abs_pres"}
    return _with_hour(messages).groupBy(*extra_keys, "device_id", "enq_utctime").agg(
        F.max("rec_time").alias("rec_time"), F.max("wind_gust").alias("gust"),
        *[F.min(c).alias(f"{name}_low") for name, c in ranges.items()],
        *[F.max(c).alias(f"{name}_high") for name, c in ranges.items()],
        F.sum(tenths("wind_avg")).alias("wind_tenths"), F.count("wind_avg").alias("wind_readings"),
    )


def merge_hours(partials: DataFrame, *more: Column) -> DataFrame:
    """The hourly rows, as in :func:`hourly_summary`, of partial ones; ``more`` are further aggregates over these."""
    rain = F.round(F.max("rain_high") - F.min("rain_low"), 1).try_cast("decimal(10,1)")
    return partials.groupBy(F.col("device_id").alias("deviceID"), "enq_utctime").agg(
        hour_ending_local(F.max("rec_time")).alias("rec_datetime"), rain.alias("rainfall_hour"),
        F.min("temp_low").alias("temp_min"), F.max("temp_high").alias("temp_max"), F.max("gust").alias("wind_gust_max"),
        half_up_mean(F.sum("wind_tenths"), F.sum("wind_readings")).alias("wind_avg"),
        F.min("hum_low").alias("humidity_min"), F.max("hum_high").alias("humidity_max"),
        F.min("pres_low").alias("air_pressure_min"), F.max("pres_high").alias("air_pressure_max"), *more,
    )


def rainfall(messages: DataFrame) -> DataFrame:
    """Range of the cumulative rain counter per device and UTC enqueue hour."""
    return _with_hour(messages).groupBy("device_id", "enq_utctime").agg(_rainfall())


def extremes(messages: DataFrame) -> DataFrame:
    """Min and max of temperature, humidity and pressure, and max gust, per device and hour."""
    return _with_hour(messages).groupBy("device_id", "enq_utctime").agg(*_extremes()).select(
        "device_id", "enq_utctime", "temp_min", "temp_max", "humidity_min", "humidity_max",
        "air_pressure_min", "air_pressure_max", "wind_gust_max",
    )


def mean_wind(messages: DataFrame) -> DataFrame:
    """Unweighted mean wind per device and hour, half up to one decimal, with its count."""
    return _with_hour(messages).groupBy("device_id", "enq_utctime").agg(
        _mean_wind(), F.count("wind_avg").alias("readings")
    )


def with_folder(records: DataFrame) -> DataFrame:
    """Archive records with their ``YYYY/MM/DD/HH`` folder and message marker."""
    return records.withColumn("folder", folder_of("source_file")).withColumn(
        "marker", message_marker("message_id")
    )


def device_markers(records: DataFrame, scope: str = "folder") -> DataFrame:
    """Greatest marker per device within each scope value, in text order."""
    return with_folder(records).groupBy(scope, "device_id").agg(F.max("marker").alias("marker"))


def local_hour_markers(records: DataFrame, scope: str = "folder") -> DataFrame:
    """Greatest marker per local hour-ending label within each scope value, across devices."""
    return (
        with_folder(records)
        .withColumn("rec_datetime", hour_ending_local("rec_time"))
        .groupBy(scope, "rec_datetime")
        .agg(F.max("marker").alias("marker"))
    )


def enqueue_hour_markers(records: DataFrame, scope: str = "folder") -> DataFrame:
    """Greatest marker per UTC enqueue hour-ending label within each scope value."""
    return (
        with_folder(records)
        .withColumn("enq_utctime", hour_ending("enqueued_at"))
        .groupBy(scope, "enq_utctime")
        .agg(F.max("marker").alias("marker"))
    )


def marker_join(records: DataFrame, scope: str = "folder") -> DataFrame:
    """Hourly rows as the three-view marker join gives them.

    ``scope`` is ``folder`` (one hour folder per run) or ``file`` (each file
    on its own).  Device aggregates meet the local-hour and enqueue-hour
    markers on equal marker text, so a device whose marker is not greatest in
    some hour vanishes and a repeated marker multiplies rows.

    The three aggregates come from one grouping-sets aggregate, so the
    archive is scanned and parsed once; the small aggregated result is
    checkpointed and the three sides of the join read it.
    """
    key = {"folder": "folder", "file": "source_file"}[scope]
    recs = (
        with_folder(records)
        .withColumn("rec_datetime", hour_ending_local("rec_time"))
        .withColumn("enq_utctime", hour_ending("enqueued_at"))
    )
    by_device, by_local, by_enqueue = [key, "device_id"], [key, "rec_datetime"], [key, "enq_utctime"]
    groups = recs.groupingSets(
        [by_device, by_local, by_enqueue], key, "device_id", "rec_datetime", "enq_utctime"
    ).agg(F.max("marker").alias("marker"), *summary_aggregates(), F.grouping_id().alias("_set"))
    # grouping_id bits follow (key, device_id, rec_datetime, enq_utctime); a
    # set bit marks a column the set does not group by.
    marked = materialize(groups.where(F.col("marker").isNotNull()))
    a = marked.where(F.col("_set") == 0b0011).drop("rec_datetime", "enq_utctime", "_set")
    b = marked.where(F.col("_set") == 0b0101).select(key, "rec_datetime", "marker")
    c = marked.where(F.col("_set") == 0b0110).select(key, "enq_utctime", "marker")
    joined = a.join(b, [key, "marker"]).join(c, [key, "marker"])
    return joined.withColumnRenamed("device_id", "deviceID").select(*HOURLY_COLUMNS)


def backfill_per_file(records: DataFrame) -> DataFrame:
    """Hourly rows computed over each archive file on its own."""
    return hourly_summary(records, extra_keys=["source_file"])
