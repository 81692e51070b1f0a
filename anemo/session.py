"""Session settings the library relies on."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC.

    Hour labels, folder names and UTC dates are computed on ``timestamp``
    columns, whose calendar fields depend on the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Most bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python workers in batches of at most 4 MB, however long their texts are.

    By default a batch holds ten thousand rows, which for whole documents is
    more than a worker beside a busy executor has room for.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A session on one machine without that setting gets a fresh temporary
    folder.  On a cluster executors could not see such a folder, so a missing
    setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="anemo-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate result so several branches read it once."""
    checkpoint_root(df.sparkSession)
    # Persisted while checkpointing, so the input is computed once rather
    # than once for the count and again for the write.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


#: Folders that ``stage`` made and that are still there, by name.
_STAGED: dict[str, str] = {}
#: Names of the tables staged since ``settled`` was entered, within the same thread.
_PASSES: ContextVar[list[str] | None] = ContextVar("passes", default=None)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    For inputs that several passes read (and that are costly to recompute,
    such as parsed JSON), the passes then scan narrow columnar files, and a
    lost executor costs one reread instead of the whole lineage.
    """
    spark = df.sparkSession
    name = f"anemo-stage-{uuid.uuid4().hex}"
    path = _STAGED[name] = f"{checkpoint_root(spark)}/{name}"
    if (passes := _PASSES.get()) is not None:
        passes.append(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, names: Iterable[str]) -> None:
    for name in names:
        if folder := _STAGED.pop(name, None):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def discard(df: DataFrame) -> None:
    """Remove the staged tables that ``df`` reads; nothing that builds on them can run afterwards."""
    _remove(df.sparkSession, {file.rsplit("/", 2)[-2] for file in df.inputFiles()})


def settled(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Stage what ``make()`` returns, then remove the tables that were staged on the way to it.

    So a job leaves one table in the shared folder, however many passes it took.
    """
    passes: list[str] = []
    outer = _PASSES.set(passes)
    try:
        try:
            rows = make()
        finally:
            _PASSES.reset(outer)
        return stage(rows)
    finally:
        _remove(spark, passes)
