"""Rain from the cumulative gauge counter, in the order of each device's own clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.operators.ordering import sequence_rows
from anemo.session import stage

# Farther than this from the arrival time, a device's clock was not set.
MAX_CLOCK_GAP_HOURS = 24


def clock_is_set() -> Column:
    """Whether a message's local time and its arrival are near enough for the device's clock to be set."""
    gap = F.unix_micros(F.col("rec_time").cast("timestamp")) - F.unix_micros("enqueued_at")
    return F.abs(gap) <= MAX_CLOCK_GAP_HOURS * 3_600_000_000


def rain_rises(messages: DataFrame) -> DataFrame:
    """Distinct gauge readings with ``rise``, the rain since the device's reading before, and its time ``since``.

    A counter that dropped was reset: its rise is 0, as is that of a device's
    first reading.  Readings taken with an unset clock are left out, since
    their place in the order is unknown.
    """
    gauge = stage(
        messages.where(F.col("rain_total").isNotNull() & clock_is_set())
        .select("device_id", "rec_time", "rain_total").distinct()
    )
    ordered = sequence_rows(gauge, ["device_id"], ["rec_time", "rain_total"], previous=["rain_total", "rec_time"])
    rise = F.greatest(F.col("rain_total") - F.col("prev_rain_total"), F.lit(0.0))
    return ordered.select("device_id", "rec_time", rise.alias("rise"), F.col("prev_rec_time").alias("since"))


def rain_events(messages: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Spells of rain per device: start, end and amount in mm.

    A spell goes on while each rise of the counter follows the one before it
    by at most ``max_gap_hours``.
    """
    wet = stage(rain_rises(messages).where(F.col("rise") > 0).drop("since"))
    follows = F.col("rec_time") <= F.col("prev_rec_time") + F.make_dt_interval(hours=F.lit(max_gap_hours))
    marked = stage(
        sequence_rows(wet, ["device_id"], ["rec_time", "rise"], previous=["rec_time"])
        .select("device_id", "rec_time", "rise", "pos", F.when(follows, 0).otherwise(1).alias("starts"))
    )
    numbered = sequence_rows(marked, ["device_id"], ["rec_time", "pos"], cumulative=["starts"])
    return numbered.groupBy("device_id", "cum_starts").agg(
        F.min("rec_time").alias("started_at"),
        F.max("rec_time").alias("ended_at"),
        F.sum("rise").alias("rain_mm"),
    ).drop("cum_starts")


def rain_by_hour(messages: DataFrame) -> DataFrame:
    """Rain in mm per device and clock hour of its local time; hours without rain have no row.

    The hourly summary takes the counter's range within an hour and so misses
    what falls between two hours' readings.  Here every rise counts, spread
    evenly over the time since the reading before, so that a device's hours
    add up to all its rain.
    """
    hour = F.lit(3_600_000_000)
    micros = lambda time: F.unix_micros(F.col(time).cast("timestamp"))
    wet = rain_rises(messages).where(F.col("rise") > 0).select("device_id", "rise", micros("since").alias("a"), micros("rec_time").alias("b"))
    hours = wet.select("*", F.explode(F.sequence(F.floor(F.col("a") / hour), F.floor(F.col("b") / hour))).alias("h"))
    within = F.least("b", (F.col("h") + 1) * hour) - F.greatest("a", F.col("h") * hour)
    share = F.when(F.col("a") == F.col("b"), 1.0).otherwise(within / F.nullif(F.col("b") - F.col("a"), F.lit(0)))
    start = F.timestamp_micros(F.col("h") * hour).cast("timestamp_ntz")
    return (
        hours.select("device_id", start.alias("hour_start"), (F.col("rise") * share).alias("mm")).where("mm > 0")
        .groupBy("device_id", "hour_start").agg(F.sum("mm").alias("rain_mm"))
    )
