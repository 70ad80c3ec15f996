"""Intermediate tables and temporary columns for multi-step corpus jobs."""

from pyspark.sql import DataFrame

from tallyhouse.sources.scratch import ScratchStorage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CorpusScratch(ScratchStorage):
    """Scratch storage that cleans up shuffle files after each table is written, so they do not accumulate on disk."""

    def store(self, name: str, df: DataFrame) -> DataFrame:
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().store(name, df)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{name}"
    return unique_column_name(df, name) if name in map(str.lower, df.columns) else name
