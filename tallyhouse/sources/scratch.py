"""Scratch storage for the intermediate tables of multi-step jobs."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_shared_folder
from tallyhouse.sources.files import StoragePath, escape_glob


class ScratchStorage:
    """Named temporary tables in the shared folder that survive executor loss and are deleted on exit.

    Unlike a checkpoint, a written table has accurate size statistics, so the optimizer's estimation
    errors do not compound across iterations. Use this as a context manager, and checkpoint the
    job's result before leaving the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._root = StoragePath(spark, get_shared_folder(spark))
        self._tables: dict[str, ExitStack] = {}

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *error: object) -> None:
        while self._tables:
            self._tables.popitem()[1].close()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, replacing any table stored under ``name``."""
        with ExitStack() as cleanup:
            path = (cleanup.enter_context(self._root.drafts()) / name).path
            df.write.parquet(path)
            if name in self._tables:
                self._tables[name].close()
            self._tables[name] = cleanup.pop_all()
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))
