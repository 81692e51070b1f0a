"""Temperature percentiles of days, weeks and months from stored hourly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.operators.rain import clock_is_set

#: Values that a sketch keeps: up to as many readings are exact, and beyond that ranks are off by some 0.3 %.
SKETCH_SIZE = 1000
CLIMATE_PERIODS = ("day", "week", "month")
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def temperature_hours(messages: DataFrame) -> DataFrame:
    """``device_id``, ``hour_start``, ``readings`` and ``sketch`` of outdoor temperature per clock hour of local time.

    These rows are made to be stored: any longer period comes from them
    without a look at the records.  Readings taken with an unset clock are
    left out.
    """
    held = messages.where(F.col("temp_out").isNotNull() & clock_is_set())
    return held.groupBy("device_id", F.date_trunc("hour", "rec_time").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("temp_out", SKETCH_SIZE).alias("sketch")
    )


def period_temperature_quantiles(hours: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile per device and calendar day, week (from Monday) and month of stored hours."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour_start").cast("date").alias("period_start")) for p in CLIMATE_PERIODS])
    merged = hours.select("device_id", F.explode(starts).alias("p"), "readings", "sketch").groupBy("device_id", "p").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return merged.select(
        "device_id", "p.period", "p.period_start", "readings",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()],
    )
