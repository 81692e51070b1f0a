"""Data-quality and fleet-health reports over hub deliveries and the archive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.columns import COMPASS_LABELS, TEMPERATURE_ALERT_C, hour_ending, marker_seq, message_marker
from anemo.operators.ordering import interval_join, sequence_rows
from anemo.operators.rain import MAX_CLOCK_GAP_HOURS
from anemo.session import stage
from anemo.sources.archive import folder_hour
from anemo.sources.records import local_time


def dedupe_messages(hub: DataFrame) -> DataFrame:
    """One row per distinct (device_id, message_id, body), keeping its first arrival.

    Deliveries are first reduced per (partition, sequence number), so a
    message replayed many times is combined map-side before the shuffle.
    """
    per_delivery = hub.where(F.col("message_id").isNotNull()).groupBy(
        "device_id", "message_id", "body", "partition_id", "sequence_number"
    ).agg(F.count(F.lit(1)).alias("_rows"), F.min("enqueued_at").alias("_at"))
    return per_delivery.groupBy("device_id", "message_id", "body").agg(
        F.min(F.struct("_at", "partition_id", "sequence_number")).alias("_first"),
        F.sum("_rows").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_deliveries"),
    ).select(
        "device_id", "message_id", "body",
        F.col("_first._at").alias("first_enqueued_at"),
        F.col("_first.partition_id").alias("first_partition_id"),
        F.col("_first.sequence_number").alias("first_sequence_number"),
        "deliveries", "distinct_deliveries",
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Archive records filed under another hour folder than their enqueue hour."""
    fh = folder_hour("source_file")
    enq_hour = F.date_trunc("hour", "enqueued_at")
    hours = ((F.unix_seconds(fh) - F.unix_seconds(enq_hour)) / 3600).cast("long")
    return records.select(
        "source_file", "line_no", "device_id", "enqueued_at",
        fh.alias("folder_hour"), hours.alias("hours_late"),
    ).where(F.col("folder_hour") != F.date_trunc("hour", "enqueued_at"))


def device_restarts(readings_with_body: DataFrame) -> DataFrame:
    """Device boots: distinct first messages (seq 0) per device."""
    boots = readings_with_body.where(F.col("seq") == 0).groupBy("device_id", "body").agg(
        F.min("enqueued_at").alias("_first"), F.max("enqueued_at").alias("_last")
    )
    return boots.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("boots"),
        F.min("_first").alias("first_boot_at"),
        F.max("_last").alias("last_boot_at"),
    )


def _number(column: str) -> Column:
    return marker_seq(message_marker(column))


def message_loss(envelopes: DataFrame) -> DataFrame:
    """Estimated messages lost between device and hub, per device and boot.

    Every delivery counts as arrived, whatever its body holds.  A message is
    numbered by its message id or else by its correlation id, and the counter
    starts at 0 with every boot.  ``lost`` is the count of numbers up to the
    boot's highest that never arrived, less the ``unnumbered`` messages that
    did.  Messages sent before any known boot form boot 0.

    Buffered messages can arrive after the next boot, so messages are placed
    by the time they were sent: the device clock in the body, or, where that
    is missing or unset, the arrival time moved by the device's usual offset.
    """
    clock = F.unix_micros(local_time(F.get_json_object("body", "$.rec_time")).cast("timestamp"))
    arrived = F.unix_micros("enqueued_at")
    ahead = F.when(F.abs(clock - arrived) <= MAX_CLOCK_GAP_HOURS * 3_600_000_000, clock - arrived)
    arrivals = stage(envelopes.select(
        "device_id", F.coalesce(_number("message_id"), _number("correlation_id")).alias("seq"),
        arrived.alias("arrived"), ahead.alias("ahead"), F.xxhash64("body").alias("body_hash"),
    ).distinct())
    # The least delayed message shows how far the device clock is ahead of UTC.
    offsets = arrivals.groupBy("device_id").agg(F.coalesce(F.max("ahead"), F.lit(0)).alias("offset"))
    sent = F.timestamp_micros(F.col("arrived") + F.coalesce("ahead", "offset"))
    msgs = stage(arrivals.join(offsets, "device_id").select("device_id", "seq", "body_hash", sent.alias("sent_at")))

    # A retry repeats the body; bodies without a clock are told apart by their hour.
    hour = F.date_trunc("hour", "sent_at")
    boots = msgs.where(F.col("seq") == 0).groupBy("device_id", "body_hash", hour).agg(F.min("sent_at").alias("boot_at"))
    boots = sequence_rows(boots.select("device_id", "boot_at").distinct(), ["device_id"], ["boot_at"], pos_col="boot",
                          following=["boot_at"]).withColumn("boot", F.col("boot") + 1)
    placed = interval_join(msgs, boots, "sent_at", "boot_at", "next_boot_at", keys=["device_id"])
    unseen = F.col("expected") - F.col("received") - F.col("unnumbered")
    return placed.groupBy("device_id", F.coalesce("boot", F.lit(0)).alias("boot")).agg(
        F.min("boot_at").alias("boot_at"),
        F.countDistinct("seq").alias("received"),
        F.countDistinct(F.when(F.col("seq").isNull(), F.struct("body_hash", "sent_at"))).alias("unnumbered"),
        F.coalesce(F.max("seq") + 1, F.lit(0)).alias("expected"),
    ).withColumn("lost", F.greatest(unseen, F.lit(0)))


def delivery_gaps(log: DataFrame) -> DataFrame:
    """Messages missing from the delivery log, per device and boot.

    The log names each boot, so the counts are exact up to the highest number
    that arrived.  A message is numbered by its message id or else by its
    correlation id; deliveries with neither are counted as ``unnumbered``.
    """
    deliveries = log.select(
        "device_id", "boot_id", "partition_id", "sequence_number",
        F.coalesce(_number("message_id"), _number("correlation_id")).alias("seq"),
    ).distinct()
    per_number = deliveries.groupBy("device_id", "boot_id", "seq").agg(F.count(F.lit(1)).alias("_n"))
    return per_number.groupBy("device_id", "boot_id").agg(
        F.count("seq").alias("received"),
        F.coalesce(F.sum(F.when(F.col("seq").isNull(), F.col("_n"))), F.lit(0)).alias("unnumbered"),
        F.coalesce(F.max("seq") + 1, F.lit(0)).alias("expected"),
    ).withColumn("missing", F.col("expected") - F.col("received"))


def missing_hours(records: DataFrame) -> DataFrame:
    """UTC hours of the archive's span in which a reporting device has no record.

    Work grows with the gaps, not with devices x hours: each device's present
    hours are sorted (one row per device-hour) and the hours between
    neighbours, before the first and after the last are generated.
    """
    seen = records.select("device_id", F.date_trunc("hour", "enqueued_at").alias("h")).distinct()
    hours = seen.where(F.col("h").isNotNull())
    # The span comes from the same distinct device-hours, so the subqueries
    # share its exchange instead of reading the records again.
    span_start = hours.select(F.min("h")).scalar()
    span_end = hours.select(F.max("h")).scalar()
    w = Window.partitionBy("device_id").orderBy("h")
    one = F.expr("INTERVAL 1 HOUR")
    gaps = hours.select(
        "device_id",
        F.coalesce(F.lag("h").over(w) + one, span_start).alias("_from"),
        (F.col("h") - one).alias("_to"),
        F.lead("h").over(w).isNull().alias("_last"),
        F.col("h"),
    )
    inner = gaps.select("device_id", "_from", "_to")
    tail = gaps.where("_last").select("device_id", (F.col("h") + one).alias("_from"), span_end.alias("_to"))
    # Devices whose records all lack an enqueue time miss every hour.
    undated = seen.groupBy("device_id").agg(F.max("h").alias("h")).where(F.col("h").isNull())
    undated = undated.select("device_id", span_start.alias("_from"), span_end.alias("_to"))
    ranges = inner.unionByName(tail).unionByName(undated).where(F.col("_from") <= F.col("_to"))
    return ranges.select("device_id", F.explode(F.sequence("_from", "_to", one)).alias("hour_start"))


def unregistered_devices(hub: DataFrame, stations: DataFrame) -> DataFrame:
    """Devices sending to the hub that the station registry does not list (exact ids)."""
    per_device = hub.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )
    return per_device.join(stations.select("device_id"), "device_id", "left_anti")


def stale_devices(stations: DataFrame, readings: DataFrame, as_of: datetime,
                  threshold_minutes: float = 30) -> DataFrame:
    """Active stations silent for longer than the threshold at ``as_of``."""
    cutoff = F.lit(as_of)
    seen = readings.where(F.col("enqueued_at") <= cutoff).groupBy("device_id").agg(
        F.max("enqueued_at").alias("last_seen")
    )
    active = stations.where(F.col("status") == "active").select("device_id")
    silent = (F.unix_micros(cutoff) - F.unix_micros("last_seen")) / 60_000_000.0
    return active.join(seen, "device_id", "left").select(
        "device_id", "last_seen", silent.alias("minutes_silent")
    ).where(
        F.col("last_seen").isNull()
        | (F.col("last_seen") < F.lit(as_of - timedelta(minutes=float(threshold_minutes))))
    )


def fleet_hourly_overview(records: DataFrame, threshold: float = TEMPERATURE_ALERT_C) -> DataFrame:
    """Per UTC hour: devices reporting, records, temperature range and heat alerts."""
    hot = F.col("temp_out") > F.lit(float(threshold))
    per_device = records.groupBy(hour_ending("enqueued_at").alias("enq_utctime"), "device_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("temp_out").alias("_tmin"),
        F.max("temp_out").alias("_tmax"),
        F.count(F.when(hot, 1)).alias("_alerts"),
    )
    return per_device.groupBy("enq_utctime").agg(
        F.count("device_id").alias("devices"),
        F.sum("_rows").alias("readings"),
        F.min("_tmin").alias("temp_min"),
        F.max("_tmax").alias("temp_max"),
        F.sum("_alerts").alias("alerts"),
        F.count(F.when((F.col("_alerts") > 0) & F.col("device_id").isNotNull(), 1)).alias("devices_alerting"),
    )


def wind_rose_daily(records: DataFrame) -> DataFrame:
    """Per device and local day: how often each compass direction occurred and its mean wind."""
    rows = records.where(F.col("wind_pos").isin(*COMPASS_LABELS) & F.col("rec_time").isNotNull())
    rose = rows.groupBy("device_id", F.to_date("rec_time").alias("day"), "wind_pos").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("wind_avg").alias("wind_avg_mean")
    )
    total = F.sum("readings").over(Window.partitionBy("device_id", "day"))
    return rose.withColumn("share", F.col("readings") / total)


def temperature_alert_episodes(readings: DataFrame, threshold: float = TEMPERATURE_ALERT_C) -> DataFrame:
    """Maximal runs of consecutive over-threshold temperatures per device.

    Readings are ordered per device by (enqueued_at, sequence_number); every
    hot reading of one run has seen the same number of cool readings before
    it, so that running count names the run, and one numbering pass finds
    all episodes.  The narrow readings are staged once, so the passes of
    the numbering read columns instead of decoding messages again.
    """
    order = ["enqueued_at", "sequence_number", "partition_id"]
    hot = F.col("temp_out") > F.lit(float(threshold))
    r = stage(readings.where(F.col("temp_out").isNotNull()).select(
        "device_id", *order, "temp_out", F.when(hot, 0).otherwise(1).alias("_cool")
    ))
    runs = sequence_rows(r, ["device_id"], order, cumulative=["_cool"]).where(F.col("_cool") == 0)
    return runs.groupBy("device_id", "cum__cool").agg(
        F.min_by("enqueued_at", "pos").alias("started_at"),
        F.max_by("enqueued_at", "pos").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temp_out").alias("temp_max"),
    ).drop("cum__cool")
