"""The cold-path archive: line-delimited JSON records in hour folders.

The router files each message as one JSON line below
``YYYY/MM/DD/HH/`` (or ``year=/month=/day=/hour=``) folders named for the
UTC enqueue hour.  A record is a message body plus ``EventEnqueuedUtcTime``
and an ``IoTHub`` object with the message and device ids.

Reading is split in two steps: files become ``(path, line_no, line)`` rows,
and :func:`parse_records` turns lines into typed messages with a declared
schema, so no inference pass runs over the JSON.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from anemo.functions.columns import marker_seq, message_marker
from anemo.schemas import ARCHIVE_LINE, ARCHIVE_RECORD, MESSAGE_COLUMNS, MESSAGE_MEASURES
from anemo.session import stage
from anemo.sources.records import PARSED, is_reading, local_time, utc_time, with_parsed, with_problem

# Folder part of an archive path in either layout, e.g. 2026/03/31/23 or
# year=2026/month=03/day=31/hour=23, just before the file name.
_FOLDER_PATTERN = r"(?:year=)?(\d{4})/(?:month=)?(\d{2})/(?:day=)?(\d{2})/(?:hour=)?(\d{2})/[^/]*$"


def folder_of(path: Column | str) -> Column:
    """The ``YYYY/MM/DD/HH`` folder of an archive file path, in either layout."""
    p = F.col(path) if isinstance(path, str) else path
    parts = [F.regexp_extract(p, _FOLDER_PATTERN, i) for i in range(1, 5)]
    return F.when(p.rlike(_FOLDER_PATTERN), F.concat_ws("/", *parts))


def folder_hour(path: Column | str) -> Column:
    """The UTC hour (start) named by an archive file's folder."""
    return F.to_timestamp(folder_of(path), "yyyy/MM/dd/HH")


def _relative(file_path: Column, root: str) -> Column:
    # Path of a file relative to the root it was listed under.
    # Spark reports addresses, in which blanks and other characters are encoded; a plus sign stands for itself.
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    anchor = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    anchor = "/" + anchor.strip("/") + "/"
    pos = F.locate(anchor, file_path)
    return F.when(
        pos > 0, file_path.substr(pos + F.lit(len(anchor)), F.length(file_path))
    ).otherwise(file_path)


def read_lines(spark: SparkSession, path: str, root: str | None = None,
               line_numbers: bool = True, recursive: bool = False) -> DataFrame:
    """Archive files as ``(path, line_no, line)`` rows.

    ``path`` is a folder, file or glob; ``root`` is the folder paths are made
    relative to (default: ``path``).  Line numbers are 1-based per file.  The
    text reader stays splittable: each row keeps the start of its file block
    and a task-local ordinal, and a per-block row count (one small row per
    block) offsets the ordinals into file line numbers.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    text = reader.text(path)
    rel = _relative(F.col("_metadata.file_path"), root or path)
    if not line_numbers:
        return text.select(rel.alias("path"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    base = text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_ord"),
        F.col("value").alias("line"),
    )
    rel = _relative(F.col("_file"), root or path)
    blocks = base.groupBy("_file", "_block").agg(
        F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    wf = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that the planner sees how small it is and leaves the text where it lies.
    blocks = stage(blocks.withColumn("_before", F.coalesce(F.sum("_n").over(wf), F.lit(0))).drop("_n"))
    return base.join(blocks, ["_file", "_block"]).select(
        rel.alias("path"),
        (F.col("_before") + F.col("_ord") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def list_files(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """``path``, relative to ``root``, of every file below it, or below the folder or glob ``within``; none is opened."""
    folder = f"{root.rstrip('/')}/{within.strip('/')}".rstrip("/")
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "path string")
        raise
    return files.select(_relative(F.col("_metadata.file_path"), root).alias("path"))


def read_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """``(path, line)`` rows of the files at ``paths``, relative to ``root``."""
    escaped = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    text = spark.read.text([f"{root.rstrip('/')}/{path}" for path in escaped])
    return text.select(_relative(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("line"))


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed messages from archive lines; non-record lines yield nothing.

    Columns: ``source_file`` and ``line_no`` when the input has ``path`` and
    ``line_no``, then the message columns.  ``temperature_alert`` is null,
    since the archive does not keep the envelope properties.
    """
    text = F.col(line_col)
    rec = F.col(PARSED)
    hub = rec.getField("IoTHub")
    message_id = F.when(F.map_contains_key(hub, "MessageID"), hub.getItem("MessageID")).otherwise(
        hub.getItem("MessageId")
    )
    keep = [F.col("path").alias("source_file")] if "path" in lines.columns else []
    if "line_no" in lines.columns:
        keep.append(F.col("line_no"))
    parsed = with_parsed(lines.where(is_reading(text)), text, ARCHIVE_RECORD)
    typed = parsed.select(
        *keep,
        hub.getItem("ConnectionDeviceId").alias("device_id"),
        message_id.alias("message_id"),
        local_time(rec.getField("rec_time")).alias("rec_time"),
        utc_time(rec.getField("EventEnqueuedUtcTime")).alias("enqueued_at"),
        *[rec.getField(m).alias(m) for m in MESSAGE_MEASURES],
    )
    typed = typed.withColumn("seq", marker_seq(message_marker("message_id"))).withColumn(
        "temperature_alert", F.lit(None).cast("boolean")
    )
    lead = [c for c in ("source_file", "line_no") if c in typed.columns]
    return typed.select(*lead, *MESSAGE_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that are not records, with the reason."""
    found = with_problem(lines, F.col("line"), "blank").where(F.col("reason").isNotNull())
    return found.select("path", "line_no", "reason")


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ARCHIVE_LINE)


def hour_glob(root: str, hour: datetime) -> str:
    """Glob of the ``*.json`` files of one UTC hour folder, in either layout."""
    h = hour.astimezone(timezone.utc) if hour.tzinfo else hour
    y, m, d, hh = f"{h.year:04d}", f"{h.month:02d}", f"{h.day:02d}", f"{h.hour:02d}"
    return f"{root.rstrip('/')}/{{{y},year={y}}}/{{{m},month={m}}}/{{{d},day={d}}}/{{{hh},hour={hh}}}/*.json"


def read_hour_lines(spark: SparkSession, root: str, hour: datetime, line_numbers: bool = True) -> DataFrame:
    """Lines of the files in one hour folder; an absent folder gives no rows."""
    try:
        return read_lines(spark, hour_glob(root, hour), root=root, line_numbers=line_numbers)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty_lines(spark)
        raise


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Typed messages from line-delimited JSON archive files at ``path``."""
    return parse_records(read_lines(spark, path, line_numbers=False)).drop("source_file", "line_no")


def read_hour(spark: SparkSession, root: str, hour: datetime) -> DataFrame:
    """Typed messages of one UTC hour folder below ``root``.

    The folder is chosen by the hour in its name, so late records filed there
    are included and records of that hour filed elsewhere are not.
    """
    return parse_records(read_hour_lines(spark, root, hour, line_numbers=False)).drop("source_file", "line_no")


def previous_hour(now: datetime) -> datetime:
    """Start of the last completed UTC hour before ``now``.

    Year, month, day and hour all come from one instant, so midnight and
    month ends roll back together.
    """
    n = now.astimezone(timezone.utc) if now.tzinfo else now.replace(tzinfo=timezone.utc)
    return n.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)


def read_previous_hour(spark: SparkSession, root: str, now: datetime) -> DataFrame:
    """Typed messages of the archive folder of the last completed hour before ``now``."""
    return read_hour(spark, root, previous_hour(now))


def read_archive(spark: SparkSession, root: str, line_numbers: bool = True) -> DataFrame:
    """Every record below ``root``, tagged with its file (relative to root) and line.

    Line numbers cost a second pass over the files' block counts; jobs that
    only aggregate records pass ``line_numbers=False`` (``line_no`` is null).
    """
    return parse_records(read_lines(spark, root, root=root, recursive=True, line_numbers=line_numbers))


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` as ``(path, line_no, line)``."""
    return read_lines(spark, root, root=root, recursive=True)
