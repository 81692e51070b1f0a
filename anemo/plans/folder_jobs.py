"""Jobs over a folder of the project's Parquet tables.

Each function takes a session and the folder holding ``raw_readings``,
``hub_messages``, ``archive_lines``, ``device_commands``, ``stations``,
``hourly_serving`` and ``rain_model`` tables, and returns the job's result as
a DataFrame.  ``archive_lines`` holds the archive as (path, line_no, line)
rows; jobs that need real archive files read them with
:mod:`anemo.sources.archive` instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.columns import (
    compass_point as _compass_point,
    dew_point as _dew_point,
    hour_ending as _hour_ending,
    marker_seq,
    message_marker as _message_marker,
    relative_pressure as _relative_pressure,
    temperature_alert as _temperature_alert,
    wind_kph as _wind_kph,
)
from anemo.operators import climate, neighbours, quality, rain, readings as rd, scoring, serving, summary
from anemo.plans import jobs, views
from anemo.session import configure, stage
from anemo.sources import archive, hub
from anemo.sources.tables import table

CHART_START = datetime(2026, 3, 30, tzinfo=timezone.utc)
CHART_END = datetime(2026, 3, 31, tzinfo=timezone.utc)
STALE_AS_OF = datetime(2026, 4, 5, 12, tzinfo=timezone.utc)


def _raw(spark, folder):
    configure(spark)
    return table(spark, folder, "raw_readings")


def _hub(spark, folder):
    configure(spark)
    return table(spark, folder, "hub_messages")


def _records(spark, folder):
    configure(spark)
    return archive.parse_records(table(spark, folder, "archive_lines"))


def _readings(spark, folder, *cols):
    # Project before collapsing replays: a distinct cannot be pruned later,
    # so each job shuffles only the columns it reads.
    decoded = hub.decode_messages(_hub(spark, folder))
    keep = ["partition_id", "sequence_number", *cols] if cols else decoded.columns
    return hub.distinct_deliveries(decoded.select(*keep))


# Reading rules -------------------------------------------------------------

def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.valid_readings(_raw(spark, folder))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.rejected_readings(_raw(spark, folder))


def convert_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.convert_readings(_raw(spark, folder))


def _per_reading(spark, folder, *cols):
    # Rows with equal reading_id are identical copies, so a distinct over the
    # projected columns keeps one row per reading (a hash aggregate that
    # combines copies map-side).
    return _raw(spark, folder).select("reading_id", *cols).distinct()


def temperature_alert(spark: SparkSession, folder: str, threshold: float = 40.0) -> DataFrame:
    alert = _temperature_alert("temp_out", threshold)
    return _per_reading(spark, folder, "temp_out").select(
        "reading_id", "temp_out", alert.alias("alert"),
        F.when(alert, "true").when(~alert, "false").alias("alert_text"),
    )


def relative_pressure(spark: SparkSession, folder: str, offset: float = 9.6) -> DataFrame:
    return _per_reading(spark, folder, "abs_pressure").select(
        "reading_id", "abs_pressure", _relative_pressure("abs_pressure", offset).alias("abs_pres")
    )


def wind_kph(spark: SparkSession, folder: str) -> DataFrame:
    return _per_reading(spark, folder, "wind_gust", "wind_ave").select(
        "reading_id", _wind_kph("wind_gust").alias("wind_gust_kph"), _wind_kph("wind_ave").alias("wind_avg_kph")
    )


def compass_point(spark: SparkSession, folder: str) -> DataFrame:
    return _per_reading(spark, folder, "wind_dir").select(
        "reading_id", "wind_dir", _compass_point("wind_dir").alias("wind_pos")
    )


def quantize_measures(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["temp_out", "temp_in", "abs_pressure", "wind_gust", "wind_ave", "rain"]
    return rd.quantize_measures(_per_reading(spark, folder, *cols)).select("reading_id", *cols)


def format_times(spark: SparkSession, folder: str) -> DataFrame:
    return rd.format_times(_per_reading(spark, folder, "rec_time", "idx")).select(
        "reading_id", "rec_time_text", "idx_text"
    )


def gate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.gate_readings(_raw(spark, folder), table(spark, folder, "device_commands"))


def number_messages(spark: SparkSession, folder: str) -> DataFrame:
    sent = rd.valid_readings(rd.gate_readings(_raw(spark, folder), table(spark, folder, "device_commands")))
    return rd.number_messages(sent).select("device_id", "n", "reading_id", "message_id", "correlation_id")


def sample_readings(spark: SparkSession, folder: str, period_seconds: int = 300) -> DataFrame:
    return rd.sample_readings(_raw(spark, folder), period_seconds)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return rd.encode_messages(rd.convert_readings(_raw(spark, folder)))


def device_publish_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    envelopes, _ = jobs.publish(_raw(spark, folder), table(spark, folder, "device_commands"))
    return envelopes


def command_switch_periods(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return rd.command_switch_periods(table(spark, folder, "device_commands"))


def rain_counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return rd.rain_counter_resets(_raw(spark, folder))


def clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    return rd.clock_skew(_raw(spark, folder), table(spark, folder, "stations"))


def site_relative_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return rd.site_relative_pressure(_raw(spark, folder), table(spark, folder, "stations"))


def station_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    return rd.station_daily_quality(_raw(spark, folder))


def daily_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_temperature_quantiles(_raw(spark, folder))


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.device_daily_summary(_raw(spark, folder), table(spark, folder, "device_commands"))


# Hub messages --------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return hub.decode_messages(_hub(spark, folder))


def hourly_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary over every decoded hub delivery, the batch twin of the hourly stream."""
    return summary.hourly_summary(hub.decode_messages(_hub(spark, folder)))


def hub_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return hub.hub_bad_messages(_hub(spark, folder))


def message_marker(spark: SparkSession, folder: str) -> DataFrame:
    ids = _hub(spark, folder).where(F.col("message_id").isNotNull()).select("message_id").distinct()
    marker = _message_marker("message_id")
    return ids.select("message_id", marker.alias("marker"), marker_seq(marker).alias("seq"))


def hour_ending(spark: SparkSession, folder: str) -> DataFrame:
    return _hub(spark, folder).select("enqueued_at").distinct().select(
        "enqueued_at", _hour_ending("enqueued_at").alias("hour_end")
    )


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_messages(_hub(spark, folder))


def device_restarts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.device_restarts(hub.decode_messages(_hub(spark, folder), keep_body=True))


def message_loss(spark: SparkSession, folder: str) -> DataFrame:
    return quality.message_loss(_hub(spark, folder))


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return quality.delivery_gaps(table(spark, folder, "delivery_log"))


def unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unregistered_devices(_hub(spark, folder), table(spark, folder, "stations"))


def stale_devices(spark: SparkSession, folder: str, as_of: datetime = STALE_AS_OF,
                  threshold_minutes: float = 30) -> DataFrame:
    readings = hub.decode_messages(_hub(spark, folder))
    return quality.stale_devices(table(spark, folder, "stations"), readings, as_of, threshold_minutes)


def rain_last_hour(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rain_last_hour(_readings(spark, folder, "device_id", "enqueued_at", "rain_total"))


def live_tiles(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["device_id", "enqueued_at", "temp_out", "hum_out", "abs_pres", "wind_avg", "wind_gust", "rain_total"]
    return serving.live_tiles(_readings(spark, folder, *cols))


def chart_series(spark: SparkSession, folder: str, start: datetime = CHART_START,
                 end: datetime = CHART_END) -> DataFrame:
    cols = ["device_id", "enqueued_at", "temp_out", "abs_pres", "wind_gust"]
    return serving.chart_series(_readings(spark, folder, *cols), start, end)


def chart_downsample(spark: SparkSession, folder: str, minutes: int = 10) -> DataFrame:
    cols = ["device_id", "enqueued_at", "temp_out", "abs_pres", "wind_gust"]
    return serving.chart_downsample(_readings(spark, folder, *cols), minutes)


def chart_peaks(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Few points per device for long charts, but every peak."""
    return serving.chart_peaks(_readings(spark, folder, "device_id", "enqueued_at", *serving.CHART_MEASURES), minutes)


def temperature_alert_episodes(spark: SparkSession, folder: str, threshold: float = 40.0) -> DataFrame:
    cols = ["device_id", "enqueued_at", "temp_out"]
    return quality.temperature_alert_episodes(_readings(spark, folder, *cols), threshold)


def rain_probability(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rain_probability(hub.decode_messages(_hub(spark, folder)), table(spark, folder, "rain_model"))


def rain_onset_alerts(spark: SparkSession, folder: str, threshold: float = 60.0, dry_hours: int = 6) -> DataFrame:
    readings = _readings(spark, folder, "device_id", "enqueued_at", *scoring.FEATURES)
    return scoring.rain_onset_alerts(readings, table(spark, folder, "rain_model"), threshold, dry_hours)


def hourly_with_rain_probability(spark: SparkSession, folder: str) -> DataFrame:
    scored = rain_probability(spark, folder)
    return serving.hourly_with_rain_probability(table(spark, folder, "hourly_serving"), scored)


# Archive -------------------------------------------------------------------

def archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed messages of every archive line (the lines table read as the archive)."""
    return _records(spark, folder).drop("source_file", "line_no")


def dew_point(spark: SparkSession, folder: str) -> DataFrame:
    """Dew point of every archived reading from its outdoor temperature and humidity."""
    return _records(spark, folder).select(
        "device_id", "message_id", "enqueued_at", "temp_out", "hum_out",
        _dew_point("temp_out", "hum_out").alias("dew_point"),
    )


def archive_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return archive.bad_lines(table(spark, folder, "archive_lines"))


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.hourly_summary(_records(spark, folder))


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rows through SQL: register the archive views, then query them by name."""
    views.register_views(_records(spark, folder), prefix="wx_")
    return spark.sql(
        "SELECT h.* FROM wx_hourly_summary h"
        " WHERE EXISTS (SELECT 1 FROM wx_device_markers m WHERE m.device_id = h.deviceID)"
    )


def rainfall(spark: SparkSession, folder: str) -> DataFrame:
    return summary.rainfall(_records(spark, folder))


def extremes(spark: SparkSession, folder: str) -> DataFrame:
    return summary.extremes(_records(spark, folder))


def mean_wind(spark: SparkSession, folder: str) -> DataFrame:
    return summary.mean_wind(_records(spark, folder))


def device_markers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.device_markers(_records(spark, folder))


def local_hour_markers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.local_hour_markers(_records(spark, folder))


def enqueue_hour_markers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.enqueue_hour_markers(_records(spark, folder))


def marker_join(spark: SparkSession, folder: str, scope: str = "folder") -> DataFrame:
    return summary.marker_join(_records(spark, folder), scope)


def backfill_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return summary.backfill_per_file(_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_records(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_hours(_records(spark, folder))


def fleet_hourly_overview(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fleet_hourly_overview(_records(spark, folder))


def wind_rose_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.wind_rose_daily(_records(spark, folder))


def neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.neighbour_check(_records(spark, folder), table(spark, folder, "stations"))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    return rain.rain_events(_records(spark, folder))


def rain_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """All rain of every device by local hour, also what fell between two hours' readings."""
    return rain.rain_by_hour(_records(spark, folder))


def period_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature percentiles of days, weeks and months, from hourly results that are stored first."""
    return climate.period_temperature_quantiles(stage(climate.temperature_hours(_records(spark, folder))))


def rain_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rain_model_backtest(_records(spark, folder), table(spark, folder, "rain_model"))


def rain_model_fit(spark: SparkSession, folder: str, model_version: int = 4) -> DataFrame:
    """Fit a rain model on the whole archive, in force from the end of its history."""
    recs = archive_messages(spark, folder)
    last = recs.agg(F.max("enqueued_at")).first()[0]
    return scoring.fit_rain_model(recs, model_version, last)


# Serving table -------------------------------------------------------------

def _serving(spark, folder):
    configure(spark)
    return table(spark, folder, "hourly_serving")


def pressure_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Three-hour pressure tendency of every hourly summary row of the archive."""
    return serving.pressure_tendency(hourly_summary(spark, folder))


def rollup_hour(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rollup(_serving(spark, folder), "hour")


def rollup_day(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rollup(_serving(spark, folder), "day")


def rollup_week(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rollup(_serving(spark, folder), "week")


def rollup_month(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rollup(_serving(spark, folder), "month")


def serving_merge(spark: SparkSession, folder: str) -> DataFrame:
    return serving.merge_serving(_serving(spark, folder), hourly_summary(spark, folder))


def serving_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the serving table that are missing, repeated, wrong or without records in the archive."""
    return serving.serving_audit(_serving(spark, folder), hourly_summary(spark, folder))


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows of the whole archive that the serving table does not hold yet."""
    return serving.new_hours(hourly_summary(spark, folder), _serving(spark, folder))


