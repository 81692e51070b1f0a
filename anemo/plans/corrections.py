"""Hourly summaries that stay right as archive files arrive late.

A store folder holds two append-only tables, filed by run and hour:

* ``parts``: what each archive file adds to each device and hour.  It also
  tells which files were taken, since every file leaves a row.
* ``hours``: the summary rows of the hours that a run touched.  The rows of an
  hour's latest run are the valid ones.

So a late file costs reading that file and the parts of the hours it touches,
never the archive again.  A run counts only once its folder is complete.  What
a broken-off run left undone is done by the next one, and no file is counted
twice.  One run may write to a store at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators.summary import merge_hours, partial_hours
from anemo.schemas import HOURLY_COLUMNS
from anemo.session import configure
from anemo.sources.archive import folder_of, list_files, parse_records, read_files

_PART = """source_file string, device_id string, enq_utctime timestamp, rec_time timestamp_ntz, gust double, rain_low double, temp_low double,
    hum_low long, pres_low double, rain_high double, temp_high double, hum_high long, pres_high double, wind_tenths long, wind_readings long,
    held long, run long, hour string"""
_HOUR = """deviceID string, rec_datetime timestamp_ntz, enq_utctime timestamp, rainfall_hour decimal(10,1), temp_min double, temp_max double,
    wind_gust_max double, wind_avg decimal(10,1), humidity_min long, humidity_max long, air_pressure_min double, air_pressure_max double,
    revisions long, run long, hour string"""


def _runs(spark: SparkSession, table: str) -> tuple[list[int], int]:
    """The complete runs of a table, and the greatest number that any run took."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(path) if files.exists(path) else []
    runs = {int(f.getPath().getName().removeprefix("run=")): f.getPath() for f in found if f.getPath().getName().startswith("run=")}
    return sorted(n for n, p in runs.items() if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))), max(runs, default=0)


def _read(spark: SparkSession, table: str, schema: str, runs: list[int]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/run={n}" for n in runs])


def _write(rows: DataFrame, table: str, run: int) -> None:
    hour = F.date_format("enq_utctime", "yyyyMMddHH")
    rows.withColumn("hour", hour).repartition("hour").write.partitionBy("hour").parquet(f"{table}/run={run}")


def parts_of_hours(parts: DataFrame, hours: list[str | None]) -> DataFrame:
    """The parts filed under ``hours``; others are not read."""
    undated = F.col("hour").isNull() if None in hours else F.lit(False)
    return parts.where(F.col("hour").isin([h for h in hours if h]) | undated)


def correct_hours(spark: SparkSession, archive_root: str, store: str, within: str = "") -> int:
    """Take the archive files that are new since the last run, and correct the hours they touch.

    ``within`` limits the search for new files to a folder or glob below the
    root, such as the last days' folders.  Returns the number of files taken.
    """
    configure(spark)
    (taken, last_part), (written, last_hour) = _runs(spark, f"{store}/parts"), _runs(spark, f"{store}/hours")
    run = max(last_part, last_hour) + 1
    known = _read(spark, f"{store}/parts", _PART, taken).select(F.col("source_file").alias("path")).distinct()
    # The names of new files pass through the driver, as those of all files that Spark reads do.
    new = [r.path for r in list_files(spark, archive_root, within).join(known, "path", "left_anti").collect()]
    if new:
        records = parse_records(read_files(spark, archive_root, new))
        parts = partial_hours(records, ["source_file"]).withColumn("held", F.lit(1).cast("long"))
        files = spark.createDataFrame([(path,) for path in new], "source_file string")
        _write(files.join(parts, "source_file", "left"), f"{store}/parts", run)
        taken.append(run)

    open_runs = [n for n in taken if n > max(written, default=0)]
    if open_runs:
        touched = _read(spark, f"{store}/parts", _PART, open_runs).where("held > 0").select("hour").distinct()
        parts = parts_of_hours(_read(spark, f"{store}/parts", _PART, taken), [r.hour for r in touched.collect()]).where("held > 0")
        revisions = F.count_distinct(F.coalesce(folder_of("source_file"), "source_file")).alias("revisions")
        _write(merge_hours(parts, revisions), f"{store}/hours", run)
    return len(new)


def corrected_hours(spark: SparkSession, store: str) -> DataFrame:
    """The valid summary rows, with ``revisions``: how many archive folders hold records of the row."""
    rows = _read(spark, f"{store}/hours", _HOUR, _runs(spark, f"{store}/hours")[0])
    latest = rows.groupBy(F.col("hour").alias("_hour")).agg(F.max("run").alias("_run"))
    valid = F.col("hour").eqNullSafe(F.col("_hour")) & (F.col("run") == F.col("_run"))
    return rows.join(latest, valid).select(*HOURLY_COLUMNS, "revisions")
