"""Continuous queries over the hub stream.

Each function builds a streaming DataFrame or starts a query with its own
checkpoint, so a stopped query resumes where it left off.  File sinks are
exactly-once; ``foreachBatch`` sinks write each micro-batch to a folder named
by its batch id with overwrite, so a replayed batch replaces itself instead of
adding rows twice.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from anemo.functions.columns import hour_ending_local
from anemo.operators.presence import SILENT_HOURS, signs_of_life, silent_spells, stretches
from anemo.operators.scoring import rain_probability
from anemo.operators.summary import summary_aggregates
from anemo.schemas import ENVELOPE, HOURLY_COLUMNS
from anemo.sources.hub import bad_messages, decode_messages

DEFAULT_DELAY = "10 minutes"

# The stateful tile function runs in Python workers, which need not have this
# package installed; ship this module's functions with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_envelopes(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hub envelopes landing as files in ``path``, as an unbounded stream with a declared schema."""
    reader = spark.readStream.schema(ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(envelopes: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = False) -> list[StreamingQuery]:
    """Typed readings to one Parquet sink, non-reading envelopes (unchanged, plus reason) to another."""
    readings = _trigger(
        decode_messages(envelopes).writeStream.format("parquet").option("path", readings_path)
        .option("checkpointLocation", f"{checkpoint}/readings"), available_now)
    quarantine = _trigger(
        bad_messages(envelopes).writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine"), available_now)
    return [readings.start(), quarantine.start()]


# Live tiles ----------------------------------------------------------------

TILE_FIELDS = ["enqueued_at", "temp_out", "hum_out", "abs_pres", "wind_avg", "wind_gust", "rain_last_hour"]
#: Shares that a device's readings are dealt out to, so that a busy device's stream is spread over tasks.
TILE_SHARES = 8

# What each share of a device keeps: its latest reading, and the rain counter of the hour before as two staircases.
# ``lows`` holds the readings that no later one undercuts, ``highs`` those that no later one exceeds, as times and values.
_LATEST = [
    T.StructField("t", T.LongType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("temp_out", T.DoubleType()),
    T.StructField("hum_out", T.LongType()),
    T.StructField("abs_pres", T.DoubleType()),
    T.StructField("wind_avg", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("rain_total", T.DoubleType()),
]
_STAIRS = [
    T.StructField("low_t", T.ArrayType(T.LongType())),
    T.StructField("lows", T.ArrayType(T.DoubleType())),
    T.StructField("high_t", T.ArrayType(T.LongType())),
    T.StructField("highs", T.ArrayType(T.DoubleType())),
]
TILE_STATE = T.StructType(_LATEST + _STAIRS)
TILE_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("share", T.IntegerType()), *TILE_STATE])

_HOUR_US = 3_600_000_000


def _stairs(t: np.ndarray, values: np.ndarray, since: int) -> tuple[list, list]:
    """The readings from ``since`` on that are lower than all later ones, by time."""
    order = np.lexsort((-values, t))
    t, values = t[order], values[order]
    later = np.r_[np.minimum.accumulate(values[::-1])[::-1][1:], np.inf]
    kept = (values < later) & (t >= since)
    return t[kept].tolist(), values[kept].tolist()


class TileKeeper(StatefulProcessor):
    """Keeps the tile of one share of a device.

    An older reading never replaces the latest, but still counts towards the
    rain of its hour.  The counter mostly rises, so the staircases have a step
    for each value it took and not for each reading.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tile = handle.getValueState("tile", TILE_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names = [f.name for f in _LATEST]
        whole = {f.name for f in _LATEST if isinstance(f.dataType, T.LongType)}
        held = self.tile.get()
        latest, stairs = (tuple(held[:9]), held[9:]) if held else (None, ([], [], [], []))
        for batch in rows:
            columns = {c: batch[c].to_numpy() for c in names}
            at = np.lexsort([columns[c] for c in reversed(names[:3])])[-1]
            last = [columns[c][at] for c in names]
            last = tuple(None if pd.isna(v) else int(v) if c in whole else float(v) for c, v in zip(names, last))
            latest = last if latest is None else max(latest, last, key=lambda tile: tile[:3])
            t, values = columns["t"].astype(np.int64), columns["rain_total"].astype(float)
            t, values = t[~np.isnan(values)], values[~np.isnan(values)]
            low_t, lows, high_t, highs = stairs
            since = latest[0] - _HOUR_US
            low_t, lows = _stairs(np.array([*low_t, *t], np.int64), np.array([*lows, *values]), since)
            high_t, highs = _stairs(np.array([*high_t, *t], np.int64), -np.array([*highs, *values]), since)
            stairs = (low_t, lows, high_t, [-v for v in highs])
        if latest:
            self.tile.update((*latest, *stairs))
            # One block of objects: for a single row, finding a type for each column takes longer than all the rest.
            row = np.empty((1, len(TILE_SCHEMA)), object)
            row[0, :] = (*key, *latest, *stairs)
            yield pd.DataFrame(row, columns=TILE_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def live_tiles_stream(readings: DataFrame, shares: int = TILE_SHARES) -> DataFrame:
    """Latest conditions of each share of a device, updated as readings arrive (update output mode).

    :func:`current_tiles` puts the shares together.
    """
    slim = readings.select(
        "device_id", F.pmod(F.xxhash64("partition_id", "sequence_number"), F.lit(shares)).cast("int").alias("share"),
        F.unix_micros("enqueued_at").alias("t"), "sequence_number", F.col("partition_id").cast("long").alias("partition_id"),
        "temp_out", "hum_out", "abs_pres", "wind_avg", "wind_gust", "rain_total",
    )
    return slim.groupBy("device_id", "share").transformWithStateInPandas(TileKeeper(), TILE_SCHEMA, "Update", "None")


def _batch_folder_writer(path: str, checkpoint: str):
    """Write each batch to a folder of its own, so a batch that is run again replaces only itself.

    Batches are numbered from 0 in every checkpoint, so the folder also names
    the stream by its checkpoint.
    """
    stream = "s" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/stream={stream}/batch_id={batch_id}")
    return write


#: Keyed state of the live tiles needs this store.
_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_live_tiles(readings: DataFrame, updates_path: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Write tile updates per micro-batch; :func:`current_tiles` reads the current tiles."""
    writer = (live_tiles_stream(readings).writeStream.outputMode("update")
              .foreachBatch(_batch_folder_writer(updates_path, checkpoint)).option("checkpointLocation", checkpoint))
    conf, (name, store) = readings.sparkSession.conf, _STORE
    before = conf.get(name, None)
    conf.set(name, store)
    try:
        # A query keeps the settings that it started with.
        return _trigger(writer, available_now).start()
    finally:
        conf.set(name, before) if before else conf.unset(name)


def current_tiles(spark: SparkSession, updates_path: str) -> DataFrame:
    """Every device's tile from the newest update of each of its shares."""
    columns = [c for c in TILE_SCHEMA.fieldNames() if c not in ("device_id", "share")]
    # A share's latest reading never gets older, but later batches may add rain to its hour.
    newest = F.struct("t", "sequence_number", "partition_id", "batch_id")
    shares = spark.read.parquet(updates_path).groupBy("device_id", "share").agg(F.max_by(F.struct(*columns), newest).alias("s"))
    tiles = shares.groupBy("device_id").agg(F.max(F.struct(*[f"s.{c}" for c in columns[:9]])).alias("d"), F.collect_list("s").alias("all"))

    def within_hour(times: str, values: str) -> Column:
        steps = F.flatten(F.transform("all", lambda s: F.arrays_zip(s[times].alias("t"), s[values].alias("v"))))
        return F.transform(F.filter(steps, lambda x: x["t"] >= F.col("d.t") - _HOUR_US), lambda x: x["v"])

    rain = F.array_max(within_hour("high_t", "highs")) - F.array_min(within_hour("low_t", "lows"))
    return tiles.select(
        "device_id", F.timestamp_micros("d.t").alias("enqueued_at"), *[f"d.{c}" for c in TILE_FIELDS[1:-1]],
        F.when(F.col("d.rain_total").isNotNull(), rain).alias("rain_last_hour"),
    )


# Outages -------------------------------------------------------------------

def start_presence(envelopes: DataFrame, path: str, checkpoint: str, hours: float = SILENT_HOURS,
                   available_now: bool = False) -> StreamingQuery:
    """Keep when each device was heard of; :func:`current_outages` reads its silent spells.

    A micro-batch adds one row for each stretch of a device's messages.  There
    is no state to lose, and messages may come in any order and repeatedly.
    """
    write = _batch_folder_writer(path, checkpoint)
    writer = envelopes.select("device_id", "enqueued_at").writeStream.foreachBatch(
        lambda batch, number: write(stretches(signs_of_life(batch), hours), number)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_outages(spark: SparkSession, path: str, hours: float = SILENT_HOURS) -> DataFrame:
    """Silent spells of every device up to now, those still lasting included, with a null end.

    ``hours`` may be more than what :func:`start_presence` was given, but not less.
    """
    return silent_spells(spark.read.parquet(path), hours)


# Windows -------------------------------------------------------------------

def rain_windows_stream(readings: DataFrame, slide: str = "5 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Rain over sliding one-hour windows of enqueue time, emitted when a window closes."""
    w = F.window("enqueued_at", "1 hour", slide)
    return (
        readings.where(F.col("rain_total").isNotNull())
        .withWatermark("enqueued_at", delay)
        .groupBy("device_id", w.alias("w"))
        .agg((F.max("rain_total") - F.min("rain_total")).alias("rain_mm"), F.count(F.lit(1)).alias("readings"))
        .select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "rain_mm", "readings")
    )


def hourly_stream(readings: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each device's hourly summary, emitted once after its UTC hour closes."""
    w = F.window("enqueued_at", "1 hour")
    return (
        readings.withWatermark("enqueued_at", delay)
        .groupBy(F.col("device_id").alias("deviceID"), w.alias("w"))
        .agg(hour_ending_local(F.max("rec_time")).alias("rec_datetime"), *summary_aggregates())
        .withColumn("enq_utctime", F.col("w.end"))
        .select(*HOURLY_COLUMNS)
    )


def start_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a stream's closed rows to a Parquet table (exactly-once file sink)."""
    writer = (stream.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# Scoring -------------------------------------------------------------------

def score_stream(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Score each streamed reading with the model version in force at its enqueue time."""
    return rain_probability(readings, models)


def start_scoring(readings: DataFrame, models: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Append every scored micro-batch to the rain-probability table, idempotently per batch."""
    writer = (score_stream(readings, models).writeStream.foreachBatch(_batch_folder_writer(table_path, checkpoint))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()
