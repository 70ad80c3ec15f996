"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A task writes at most a few election partitions, so concurrent writers avoid a sort by election.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Capturing the Python call site of every expression slows down building a load's many columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; master and sizing are left to ``spark-submit``."""
    all_settings = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=all_settings).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 32 * 2**20
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint only if it is within both the row and byte limits.

    The optimizer cannot predict the output size of an aggregate or a filter, and by the time AQE
    knows it, the other side has already been shuffled. Larger inputs use a shuffle join, where AQE
    splits skewed partitions; it cannot do so if one side is an unmaterialized aggregate.
    """
    checkpointed = checkpoint(df)
    if checkpointed.count() > max_rows:
        return checkpointed
    (size_bytes,) = checkpointed.selectExpr(
        "nvl(sum(octet_length(string(struct(*)))), 0)"
    ).first()
    return checkpointed.hint("broadcast") if size_bytes <= max_bytes else checkpointed


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Using Arrow gives the optimizer the exact size and avoids starting a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
