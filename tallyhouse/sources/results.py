"""File exports for human review: reports, quarantined lines and review samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import StoragePath, VersionedFolders, escape_glob

# Standard CSV. Spark's defaults would escape quotes with a backslash and trim the values.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A nullValue sentinel that never occurs in the data keeps quoted empty strings distinct from nulls.
_CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\0"}

FORMATS = ("csv", "json", "parquet")


class ResultFolder:
    """A folder of named results in which each committed run replaces their previous versions.

    A result is always published at ``<folder>/<name>/``, with part files in row order, so readers
    see only its latest version there. A run is staged under ``_runs`` and moved into place once
    all of its writes are complete. Replaced results are also retained under ``_runs``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = StoragePath(spark, path)
        self._runs = VersionedFolders(self._root / "_runs", "run")

    def save(self, results: Mapping[str, DataFrame], file_format: str = "csv") -> str:
        """Write the results sequentially, stopping at the first failure, and return the folder path."""
        if file_format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, got {file_format!r}"
            )
        metadata = self._settle()
        if conflicts := [
            name
            for name in results
            if name not in metadata and (self._root / name).exists()
        ]:
            raise FileExistsError(
                f"{(self._root / conflicts[0]).path} exists and is no saved result"
            )
        run_number = self._runs.next_number()
        options = CSV_WRITE_OPTIONS if file_format == "csv" else {}
        for name, df in results.items():
            df.write.save(
                (self._runs.folder(run_number) / "new" / name).path,
                file_format,
                **options,
            )
            metadata[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        self._runs.finish(run_number, {"run": run_number, "results": metadata})
        self._settle()
        return self._root.path

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named result."""
        metadata = self._settle().get(name)
        if metadata is None:
            raise FileNotFoundError(f"no result named {name!r} in {self._root.path}")
        return self._root.spark.read.load(
            escape_glob((self._root / name).path),
            metadata["format"],
            StructType.fromJson(metadata["schema"]),
            **(_CSV_READ_OPTIONS if metadata["format"] == "csv" else {}),
        )

    def _settle(self) -> dict[str, dict]:
        """Publish any results still staged by the latest committed run; return each result's format and schema."""
        commit_metadata = self._runs.latest_receipt()
        if commit_metadata is None:
            return {}
        run_folder = self._runs.folder(commit_metadata["run"])
        for name in (run_folder / "new").names():
            if (self._root / name).exists():
                (self._root / name).move_to(run_folder / "replaced" / name)
            (run_folder / "new" / name).move_to(self._root / name)
        return commit_metadata["results"]
