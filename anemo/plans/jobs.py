"""Scheduled and device-side jobs composed from the operators.

Each job reads its inputs, builds one lazy plan and writes once, so Catalyst
sees the whole job.  Writes are appends unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators.readings import (
    convert_readings,
    daily_summary,
    encode_messages,
    gate_readings,
    rejected_readings,
)
from anemo.operators.serving import merge_serving, new_hours
from anemo.operators.summary import backfill_per_file, hourly_summary
from anemo.session import configure, stage
from anemo.sources.archive import bad_lines, parse_records, read_archive, read_previous_hour
from anemo.sources.sinks import ARCHIVE_PARTITIONS


def publish(raw: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Device side over a fleet: (envelopes of sent readings, rejected readings with reason).

    Readings taken while a device was stopped are neither sent nor
    quarantined; the rest are validated, converted, numbered per device and
    encoded.
    """
    gated = gate_readings(raw, commands)
    return encode_messages(convert_readings(gated)), rejected_readings(gated)


def device_publish_job(spark: SparkSession, raw: DataFrame, commands: DataFrame,
                       envelopes_path: str, quarantine_path: str) -> DataFrame:
    """Write the envelopes and the quarantine; returns the envelopes as written."""
    configure(spark)
    envelopes, rejected = publish(raw, commands)
    envelopes.write.mode("append").parquet(envelopes_path)
    rejected.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(envelopes_path)


def device_daily_summary(raw: DataFrame, commands: DataFrame) -> DataFrame:
    """Daily report per device and local day from raw readings: gate, validate, convert, summarise."""
    return daily_summary(convert_readings(gate_readings(raw, commands)))


def _append(rows: DataFrame, serving: str | Callable[[DataFrame], None]) -> DataFrame:
    # Computed once, for the append and for the caller.
    rows = stage(rows)
    if callable(serving):
        serving(rows)
    else:
        rows.write.mode("append").parquet(serving)
    return rows


def hourly_summary_job(spark: SparkSession, archive_root: str, now: datetime,
                       serving: str | Callable[[DataFrame], None]) -> DataFrame:
    """Summarise the last completed UTC hour's folder and append it to the serving table.

    ``serving`` is the folder of a Parquet table, or a function that appends
    rows elsewhere, such as ``partial(write_jdbc, url=..., table=...)``.
    Returns the rows appended.
    """
    configure(spark)
    return _append(hourly_summary(read_previous_hour(spark, archive_root, now)), serving)


def backfill_job(spark: SparkSession, archive_root: str, serving_path: str) -> DataFrame:
    """Summarise every archive file in one job; append only hours the serving table lacks.

    Returns the rows appended; a rerun right after appends nothing.
    """
    configure(spark)
    records = read_archive(spark, archive_root, line_numbers=False)
    return _append(new_hours(hourly_summary(records), spark.read.parquet(serving_path)), serving_path)


def backfill_files_job(spark: SparkSession, archive_root: str,
                       serving: str | Callable[[DataFrame], None]) -> DataFrame:
    """Summarise every archive file on its own and append all of the rows.

    An hour whose records lie in several files gets a partial row from each;
    the roll-ups merge them.  ``serving`` is as in :func:`hourly_summary_job`.
    """
    configure(spark)
    records = read_archive(spark, archive_root, line_numbers=False)
    return _append(backfill_per_file(records).drop("source_file"), serving)


def compact_archive(spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Write the archive as one typed table without repeats, filed by enqueue hour.

    Records that agree in every column become one row with their number in
    ``copies``; a record that landed in a later folder moves to the hour it
    belongs to.  Unreadable lines go to ``quarantine_path`` with the reason.
    Both folders must be new, so every run makes a whole table of its own.
    """
    configure(spark)
    records = parse_records(lines).drop("source_file", "line_no", "temperature_alert")
    hour = F.date_trunc("hour", "enqueued_at")
    messages = records.groupBy(hour.alias("hour_start"), *records.columns).agg(F.count(F.lit(1)).alias("copies"))
    parts = {part: F.date_format("hour_start", fmt) for part, fmt in
             zip(ARCHIVE_PARTITIONS, ["yyyy", "MM", "dd", "HH"])}
    # Rebalanced by hour, so an hour's rows lie in few files and a busy hour is still split.
    (messages.hint("rebalance", "hour_start").withColumns(parts)
     .write.partitionBy(*ARCHIVE_PARTITIONS).parquet(out_path))
    bad_lines(lines).write.parquet(quarantine_path)
    return spark.read.parquet(out_path).select(*messages.columns)


def serving_merge_job(spark: SparkSession, serving: DataFrame, new: DataFrame, out_path: str) -> DataFrame:
    """Write the upserted serving table as a new table version at ``out_path``.

    The merged table is written to its own folder, never over the folder it
    is read from; readers then switch to the new version.
    """
    configure(spark)
    merge_serving(serving, new).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


