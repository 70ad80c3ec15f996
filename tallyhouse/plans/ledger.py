"""Tracking of the landed files loaded into and retracted from a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import STRING, LONG, struct_of
from tallyhouse.sources.tables import StoredTable

_LEDGER_SCHEMA = struct_of(file_name=STRING, copies=LONG, table_load=LONG)


class FileLedger:
    """The ``<table>_files`` audit table, with one entry per file for each load and retraction.

    Entries are written ahead of the table change and take effect only once it is committed, so the
    ledger and the table stay consistent if a job fails at any point.
    """

    def __init__(self, table: StoredTable) -> None:
        self._table = table
        self._entries = StoredTable(table.spark, f"{table.name}_files", _LEDGER_SCHEMA)

    def loaded(self) -> DataFrame:
        """Return each ``file_name`` that added rows and has not been retracted, with its load count (``copies``)."""
        committed_entries = self._entries.read().filter(
            self._table.is_published(F.col("table_load"))
        )
        return (
            committed_entries.groupBy("file_name")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )

    def note_load(self, load_number: int) -> None:
        """Record a load's source files, using the file names stored with its rows."""
        files = self._table.read_hidden(
            load_number, struct_of(file_name=STRING)
        ).distinct()
        self._entries.append(
            files.withColumns({"copies": F.lit(1), "table_load": F.lit(load_number)})
        )

    def note_retraction(self, files: DataFrame, load_number: int) -> None:
        """Append reversing entries for ``files``, a subset of :meth:`loaded`."""
        self._entries.append(
            files.withColumns(
                {"copies": -F.col("copies"), "table_load": F.lit(load_number)}
            )
        )
