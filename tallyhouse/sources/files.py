"""File and folder operations on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob, matches any file or folder."""
        return bool(self._system.globStatus(self._path))

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    @contextmanager
    def drafts(self) -> Iterator[StoragePath]:
        """Yield a new hidden staging subfolder and delete it recursively on exit."""
        staging_folder = self / f"_drafts_{uuid.uuid4().hex}"
        staging_folder.create_folder()
        try:
            yield staging_folder
        finally:
            self._system.delete(staging_folder._path, True)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(self.spark, f"{self.path}.draft")
        temp_file.put_json(value)
        temp_file.move_to(self)

    def put_json(self, value: Any) -> None:
        """Write this JSON file in place; readers may see a partial write."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()


class VersionedFolders:
    """Versioned outputs in the folders ``<root>/<label>=1``, ``<root>/<label>=2`` and so on.

    A version is committed only once its commit marker, ``_receipt.json``, is written. An interrupted
    job therefore leaves the previous version current, and no version is ever overwritten or deleted.
    A pointer file tracks the latest version, so lookup cost does not grow with the number of versions.
    """

    _RECEIPT = "_receipt.json"
    _POINTER = "_newest.json"

    def __init__(self, root: StoragePath, label: str) -> None:
        self.root = root
        self._prefix = f"{label}="

    def folder(self, version: int) -> StoragePath:
        return self.root / f"{self._prefix}{version}"

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, in ascending order."""
        names = (name for name in self.root.names() if name.startswith(self._prefix))
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def next_number(self) -> int:
        return self._newest_number() + 1

    def finish(self, version: int, commit_metadata: dict[str, Any]) -> None:
        (self.root / self._POINTER).put_json(version)
        (self.folder(version) / self._RECEIPT).write_json(commit_metadata)

    def latest_receipt(self) -> dict[str, Any] | None:
        """Return the metadata of the latest committed version, or None if there is none."""
        for version in range(self._newest_number(), 0, -1):
            commit_marker = self.folder(version) / self._RECEIPT
            if commit_marker.exists():
                return commit_marker.read_json()
        return None

    def _newest_number(self) -> int:
        """Return the highest version, including uncommitted ones after the pointer.

        Falls back to listing all folders if the pointer is missing or unreadable.
        """
        pointer = self.root / self._POINTER
        version = None
        if pointer.exists():
            with suppress(ValueError, Py4JJavaError):
                version = pointer.read_json()
        version = version or max(self.numbers(), default=0)
        while self.folder(version + 1).exists():
            version += 1
        return version
