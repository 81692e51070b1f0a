"""When devices were heard of, and how long they were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours without a message after which a device counts as silent.
SILENT_HOURS = 2.0


def signs_of_life(messages: DataFrame) -> DataFrame:
    """First and last message of every device and minute (``heard_from``, ``heard_until``)."""
    return messages.groupBy("device_id", F.date_trunc("minute", "enqueued_at")).agg(
        F.min("enqueued_at").alias("heard_from"), F.max("enqueued_at").alias("heard_until")
    ).select("device_id", "heard_from", "heard_until")


def stretches(heard: DataFrame, hours: float = SILENT_HOURS) -> DataFrame:
    """Rows of one device merged wherever less than ``hours`` (a minute at least) lie between them.

    Stretches can be merged again with later ones, in any order and with
    overlaps, and give what all messages at once would give.
    """
    if hours < 1 / 60:
        raise ValueError("a silence lasts a minute at least")
    # Sessions that touch are merged, so one ends a microsecond before its silence is long enough.
    lasts = F.unix_micros("heard_until") - F.unix_micros("heard_from") + F.lit(round(hours * 3_600_000_000) - 1)
    gap = F.make_interval(secs=(lasts / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return heard.groupBy("device_id", F.session_window("heard_from", gap)).agg(
        F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until")
    ).select("device_id", "heard_from", "heard_until")


def silent_spells(heard: DataFrame, hours: float = SILENT_HOURS) -> DataFrame:
    """Spells of at least ``hours`` without a message, per device.

    ``silent_until`` is null while a spell lasts: the device's last message
    lies that far before the newest one of any device.
    """
    newest = heard.agg(F.max("heard_until")).first()[0]
    # A device has one row for each of its spells here, however much it sends.
    following = F.lead("heard_from").over(Window.partitionBy("device_id").orderBy("heard_from"))
    spells = stretches(heard, hours).select("device_id", F.col("heard_until").alias("silent_from"), following.alias("silent_until"))
    silence = F.unix_micros(F.coalesce("silent_until", F.lit(newest).cast("timestamp"))) - F.unix_micros("silent_from")
    return spells.where(silence >= round(hours * 3_600_000_000))
