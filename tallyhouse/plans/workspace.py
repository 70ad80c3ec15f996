"""An isolated namespace and folder for running a job on a snapshot without affecting live tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import DISTRICTS, FACTS_SCHEMA, Dataset
from tallyhouse.session import get_shared_folder
from tallyhouse.sources import catalog, raw_zone, snapshot
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.published import Source, restore_sources
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.runner import StreamOptions, stream_records


class Workspace:
    """A new, empty namespace and folder on shared storage, with access to one snapshot."""

    def __init__(self, spark: SparkSession, snapshot_dir: str) -> None:
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self.namespace = f"workspace_{uuid.uuid4().hex}"
        self.folder = f"{get_shared_folder(spark).rstrip('/')}/{self.namespace}"
        self.raw_folder = f"{self.folder}/{raw_zone.ARCHIVE_ROOT}"
        self.results_folder = f"{self.folder}/results"
        self.stream = StreamOptions(checkpoint=f"{self.folder}/stream")
        catalog.create_namespace(spark, self.namespace, f"{self.folder}/tables")

    @property
    def lookups(self) -> Lookups:
        return snapshot.lookups(self.spark, self.snapshot_dir)

    def name(self, table_name: str) -> str:
        """Return the fully qualified name of a table in this workspace."""
        return catalog.qualify_name(self.namespace, table_name)

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return snapshot.table(self.spark, self.snapshot_dir, table_name)

    def attach_facts(self) -> None:
        """Register the snapshot's fact table as ``districts`` so views can read it without a copy."""
        path = snapshot.table_path(self.snapshot_dir, "districts")
        catalog.register_parquet(
            self.spark, self.name("districts"), path, FACTS_SCHEMA.toDDL()
        )

    def copy_facts(self) -> StoredTable:
        """Create a writable copy of the snapshot's fact table as ``districts``. The snapshot is never modified."""
        table = StoredTable(self.spark, self.name("districts"), FACTS_SCHEMA)
        table.adopt(snapshot.table_path(self.snapshot_dir, "districts"))
        return table

    def restore_sources(self) -> list[Source]:
        """Restore the snapshot's published source files and return their manifest."""
        return restore_sources(
            self.read("source_files"),
            self.read("source_lines"),
            f"{self.folder}/published",
        )

    def restore_raw_zone(
        self, dataset: Dataset = DISTRICTS, year: int | None = None
    ) -> str:
        """Restore a dataset's raw files from the snapshot and return their glob pattern."""
        raw_zone.restore_archive(self.read("raw_lines"), self.raw_folder, dataset, year)
        return raw_zone.file_pattern(self.raw_folder, dataset, year)

    def stream_records(self) -> DataFrame:
        """Read the snapshot's raw records as a streaming DataFrame."""
        # A streaming file source accepts a single file only if its path is a glob pattern.
        path = snapshot.table_path(escape_glob(self.snapshot_dir), "{raw_candidates}")
        return stream_records(self.spark, path, self.stream)
