"""Device-side reading rules, applied to a whole fleet's table of raw readings.

Rows with equal ``reading_id`` are identical copies (a re-read repeats the
whole row), so per-reading results project the needed columns and take a
``distinct``: a hash aggregate that folds copies map-side.

A station driver returns readings with a nested connection status and nine
measures.  The device sends a reading only when the connection flag is
exactly false and every measure is present; it converts units, labels the
wind direction, rounds to one decimal, numbers the messages and encodes a
twelve-field JSON body.  Remote ``start``/``stop`` commands switch sending on
and off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import (
    SITE_PRESSURE_OFFSET_HPA,
    compass_point,
    relative_pressure,
    round1,
    temperature_alert,
    wind_kph,
)
from anemo.operators.ordering import interval_join, sequence_rows
from anemo.schemas import BODY_FIELDS, RAW_MEASURES

# Reasons a reading is not sent, tested in this order.
REJECT_REASONS = ["lost_connection", "no_data", "null_measure"]

# Methods a device obeys, spelled exactly.
SWITCH_METHODS = ["start", "stop"]

LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
STATION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def rejection_reason() -> Column:
    """The first reason a raw reading is not sent, or null for a valid one."""
    lost = F.col("status.lost_connection")
    any_null = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in RAW_MEASURES])
    return (
        F.when(lost, F.lit("lost_connection"))
        .when(F.col("status").isNull() | lost.isNull(), F.lit("no_data"))
        .when(any_null, F.lit("null_measure"))
    )


def is_valid() -> Column:
    """Connection flag exactly false and all nine measures present.

    Written as a plain conjunction of comparisons and null checks, so the
    Parquet scan receives it as pushed filters.
    """
    checks = [F.col("status").isNotNull(), F.col("status.lost_connection") == F.lit(False)]
    checks += [F.col(m).isNotNull() for m in RAW_MEASURES]
    return reduce(lambda a, b: a & b, checks)


def valid_readings(raw: DataFrame) -> DataFrame:
    """Readings whose connection flag is exactly false and whose measures are all present."""
    return raw.where(is_valid())


def rejected_readings(raw: DataFrame) -> DataFrame:
    """The other readings, each with the first reason that applies."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def convert_readings(raw: DataFrame, pressure_offset: Column | float = SITE_PRESSURE_OFFSET_HPA) -> DataFrame:
    """Project valid readings to message fields.

    The alert is computed on the unrounded temperature, so 40.04 alerts but is
    sent as 40.0.  ``pressure_offset`` may be a column (a per-site offset).
    """
    return valid_readings(raw).select(
        "device_id",
        "reading_id",
        "idx",
        "rec_time",
        "hum_out",
        round1("temp_out").alias("temp_out"),
        "hum_in",
        round1("temp_in").alias("temp_in"),
        round1(relative_pressure("abs_pressure", pressure_offset)).alias("abs_pres"),
        round1(wind_kph("wind_gust")).alias("wind_gust"),
        round1(wind_kph("wind_ave")).alias("wind_avg"),
        "wind_dir",
        compass_point("wind_dir").alias("wind_pos"),
        round1("rain").alias("rain_total"),
        temperature_alert("temp_out").alias("temperature_alert"),
    )


def quantize_measures(raw: DataFrame) -> DataFrame:
    """Round the six decimal measures to one decimal, as the message format carries them."""
    cols = ["temp_out", "temp_in", "abs_pressure", "wind_gust", "wind_ave", "rain"]
    return raw.select(*[round1(c).alias(c) if c in cols else F.col(c) for c in raw.columns])


def format_times(raw: DataFrame) -> DataFrame:
    """Add the local read time as ISO text with microseconds and station time to the second."""
    return raw.withColumn("rec_time_text", F.date_format("rec_time", LOCAL_TIME_FORMAT)).withColumn(
        "idx_text", F.date_format("idx", STATION_TIME_FORMAT)
    )


def effective_commands(commands: DataFrame) -> DataFrame:
    """Commands a device obeys: ``start`` and ``stop`` spelled exactly."""
    return commands.where(F.col("method").isin(*SWITCH_METHODS)).select(
        "device_id", "command_id", "ts", "method"
    )


def command_switch_periods(commands: DataFrame) -> DataFrame:
    """Periods a device spent switched off, from a stop until the next start.

    A period begins at a stop that finds the device enabled (devices begin
    enabled); further stops change nothing, and it ends at the next start.
    Commands are ordered per device by (ts, command_id).  Consecutive stops
    share the running count of starts before them, which names their period;
    the command after the period's last stop is the start that ends it.
    """
    eff = effective_commands(commands).withColumn(
        "_start", F.when(F.col("method") == "start", 1).otherwise(0)
    )
    seq = sequence_rows(eff, ["device_id"], ["ts", "command_id"], following=["ts"], cumulative=["_start"],
                        max_piece_rows=None)
    stops = seq.where(F.col("method") == "stop")
    return stops.groupBy("device_id", "cum__start").agg(
        F.min_by(F.struct("command_id", "ts"), "pos").alias("_first"),
        F.max_by("next_ts", "pos").alias("resumed_at"),
    ).select(
        "device_id",
        F.col("_first.command_id").alias("stop_command_id"),
        F.col("_first.ts").alias("stopped_at"),
        "resumed_at",
    )


def gate_readings(raw: DataFrame, commands: DataFrame) -> DataFrame:
    """Drop readings taken while their device was switched off by a stop command.

    A command in the same second as a reading already applies to it.  The
    readings meet the switch periods in an anti-join on device and hour, so
    each is tested only against the periods of its own hour.
    """
    periods = command_switch_periods(commands).select("device_id", "stopped_at", "resumed_at")
    return interval_join(raw, periods, "idx", "stopped_at", "resumed_at", keys=["device_id"], how="left_anti")


def number_messages(sent: DataFrame) -> DataFrame:
    """Number sent readings per device from 0 in (idx, reading_id) order.

    Adds ``n``, ``message_id`` = 'message_<n>' and ``correlation_id`` =
    'correlation_<n>'.  Each copy of a repeated reading takes its own number.
    """
    return (
        sequence_rows(sent, ["device_id"], ["idx", "reading_id"], pos_col="n")
        .withColumn("message_id", F.concat(F.lit("message_"), F.col("n").cast("string")))
        .withColumn("correlation_id", F.concat(F.lit("correlation_"), F.col("n").cast("string")))
    )


def encode_body(unknown_direction: str = "None") -> Column:
    """The twelve-field JSON body of a converted reading, in the device's field order.

    Unknown wind directions are written as the text the device writes.
    """
    values = {
        "deviceId": F.col("device_id"),
        "rec_time": F.date_format("rec_time", LOCAL_TIME_FORMAT),
        "wind_pos": F.coalesce(F.col("wind_pos"), F.lit(unknown_direction)),
    }
    fields = [values.get(f, F.col(f)).alias(f) for f in BODY_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(converted: DataFrame) -> DataFrame:
    """Envelope and body of every converted, numbered reading."""
    numbered = number_messages(converted)
    return numbered.select(
        "device_id",
        "reading_id",
        "message_id",
        "correlation_id",
        F.when(F.col("temperature_alert"), "true").otherwise("false").alias("temperature_alert"),
        encode_body().alias("body"),
    )


def sample_readings(raw: DataFrame, period_seconds: int = 300) -> DataFrame:
    """The first reading per device and epoch-aligned period of station time."""
    sec = F.lit(int(period_seconds))
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("idx") / sec) * sec)
    return (
        raw.withColumn("bucket_start", bucket)
        .groupBy("device_id", "bucket_start")
        .agg(F.min(F.struct("idx", "reading_id")).alias("_first"))
        .select("device_id", "bucket_start", "_first.reading_id", "_first.idx")
    )


def rain_counter_resets(raw: DataFrame) -> DataFrame:
    """Readings whose cumulative rain counter is below the device's previous reading.

    One row per distinct reading with non-null rain, in (idx, reading_id)
    order per device; equal values are no reset.
    """
    distinct = raw.where(F.col("rain").isNotNull()).select("device_id", "reading_id", "idx", "rain").distinct()
    seq = sequence_rows(distinct, ["device_id"], ["idx", "reading_id"], previous=["rain"])
    return seq.where(F.col("rain") < F.col("prev_rain")).select(
        "device_id",
        "reading_id",
        "idx",
        F.col("prev_rain").alias("rain_before"),
        F.col("rain").alias("rain_after"),
    )


def clock_skew(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each registered device's wall clock strays from its site's local time.

    skew = rec_time - (idx + utc_offset_minutes) in seconds.  The median is
    exact: running counts over the distinct skews find the one or two that
    hold the middle positions.
    """
    wall = F.unix_micros(F.col("rec_time").cast("timestamp"))
    local = F.unix_micros("idx") + F.col("utc_offset_minutes").cast("long") * 60_000_000
    readings = raw.select("device_id", "reading_id", "idx", "rec_time").distinct().join(
        stations.select("device_id", "utc_offset_minutes"), "device_id", "inner"
    ).select("device_id", ((wall - local) / 1_000_000.0).alias("skew"))
    # A steady clock repeats few skews, so equal ones are counted before any are ordered.
    counted = readings.groupBy("device_id", "skew").agg(F.count(F.lit(1)).alias("n"))
    stats = counted.groupBy("device_id").agg(
        F.sum("n").alias("readings"),
        F.min("skew").alias("skew_min_s"),
        F.max("skew").alias("skew_max_s"),
    )
    ranked = sequence_rows(counted, ["device_id"], ["skew"], bucket=F.floor("skew"), cumulative=["n"])

    def holds(position: Column) -> Column:
        return (position >= F.col("cum_n") - F.col("n")) & (position < F.col("cum_n"))

    middle = (
        ranked.join(stats.select("device_id", "readings"), "device_id")
        .where(holds(F.floor((F.col("readings") - 1) / 2)) | holds(F.ceil((F.col("readings") - 1) / 2)))
        .groupBy("device_id")
        .agg(F.avg("skew").alias("skew_median_s"))
    )
    return stats.join(middle, "device_id").select(
        "device_id", "readings", "skew_median_s", "skew_min_s", "skew_max_s"
    )


def site_relative_pressure(raw: DataFrame, stations: DataFrame,
                           default_offset: float = SITE_PRESSURE_OFFSET_HPA) -> DataFrame:
    """Relative pressure of each valid reading with its own station's offset."""
    valid = valid_readings(raw).select("reading_id", "device_id", "abs_pressure").distinct()
    joined = valid.join(stations.select("device_id", "pressure_offset_hpa"), "device_id", "left")
    offset = F.coalesce(F.col("pressure_offset_hpa"), F.lit(float(default_offset)))
    return joined.select(
        "reading_id",
        "device_id",
        offset.alias("offset_used"),
        round1(F.col("abs_pressure") + offset).alias("abs_pres"),
    )


def station_daily_quality(raw: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, repeated copies, valid ones and rejects by reason.

    Copies are folded per reading first; the reason travels as a small
    integer code so both steps plan as hash aggregates.
    """
    reason = rejection_reason()
    code = F.coalesce(
        F.when(reason == REJECT_REASONS[0], 1).when(reason == REJECT_REASONS[1], 2)
        .when(reason == REJECT_REASONS[2], 3),
        F.lit(0),
    )
    per_reading = raw.groupBy("device_id", F.to_date("idx").alias("day"), "reading_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(code).alias("_code"),
        F.first(F.col("wind_dir")).alias("_dir"),
    )
    valid = F.col("_code") == 0
    return per_reading.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(valid, 1)).alias("valid"),
        *[F.count(F.when(F.col("_code") == i + 1, 1)).alias(r) for i, r in enumerate(REJECT_REASONS)],
        F.count(F.when(valid & ~F.col("_dir").between(0, 15), 1)).alias("bad_direction"),
    )


def daily_summary(converted: DataFrame) -> DataFrame:
    """Per device and local calendar day of converted readings: counts and extremes."""
    return converted.groupBy("device_id", F.to_date("rec_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_out").alias("temp_min"),
        F.max("temp_out").alias("temp_max"),
        F.max("wind_gust").alias("gust_max"),
        (F.max("rain_total") - F.min("rain_total")).alias("rain_range"),
        F.count(F.when(F.col("temperature_alert"), 1)).alias("alerts"),
    )


def daily_temperature_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of outdoor temperature per device and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds every task; with ``accuracy`` 10,000 the rank error is
    at most n/10,000 and groups under 100 readings come out exact.
    """
    valid = valid_readings(raw).select("device_id", "reading_id", "idx", "temp_out").distinct()
    return valid.groupBy("device_id", F.to_date("idx").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp_out", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "device_id", "day", "readings",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


