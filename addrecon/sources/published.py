"""Versioned Parquet outputs that are published atomically.

Every write goes to a new directory, ``<table>/<label column>=<label>/version=<n>``, and becomes
visible only once a marker file is created there. Partial writes are therefore never read, and files
that a reader may be using are never overwritten or deleted. Assumes one writer per label at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from addrecon.sources.filesystem import FileSystem

PUBLISHED_MARKER = "_PUBLISHED"

#: Version number suffix for a tombstone, which marks the label as no longer published.
WITHDRAWN_SUFFIX = ".withdrawn"


class PublishedTable:
    """A table with one current version for each label, such as a run ID or a batch number."""

    def __init__(
        self, spark: SparkSession, path: str, label_column: str = "run_id"
    ) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._label_column = label_column
        self._files = FileSystem(spark, path)
        self._schemas: dict[str, StructType] = {}

    def publish(self, df: DataFrame, label: str) -> DataFrame:
        """Publish ``df`` as the label's new current version and return it read back from storage."""
        with self.publishing(label) as folder:
            df.write.parquet(folder)
        self._schemas[label] = df.schema
        return self._spark.read.schema(df.schema).parquet(folder)

    @contextmanager
    def publishing(self, label: str) -> Iterator[str]:
        """Yield a new version directory for the label, and publish it if the block succeeds."""
        folder = self._next_folder(label)
        yield folder
        self._files.create(f"{folder}/{PUBLISHED_MARKER}")

    def withdraw(self, label: str) -> None:
        """Soft-delete a label until it is published again. Its data files are retained."""
        if label in self.labels():
            self._files.create(
                f"{self._next_folder(label)}{WITHDRAWN_SUFFIX}/{PUBLISHED_MARKER}"
            )
        self._schemas.pop(label, None)

    def folder(self, label: str | None = None) -> str:
        """Return a label's current directory. Defaults to the most recently published label."""
        return self._locate(label)[1]

    def publish_once(self, build: Callable[[], DataFrame], label: str) -> DataFrame:
        """Return the label's data, building and publishing it only if it is not yet published."""
        return (
            self.read(label) if label in self.labels() else self.publish(build(), label)
        )

    def labels(self) -> list[str]:
        """Return the currently published labels in publication order."""
        return list(self._current_folders())

    def read(self, label: str | None = None) -> DataFrame:
        """Read a label's current version. Defaults to the most recently published label."""
        label, folder = self._locate(label)
        return self._spark.read.schema(self._schema(label, folder)).parquet(folder)

    def read_all(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the given labels (all by default), with the label as the last column."""
        folders = self._readable_folders()
        if labels:
            folders = {label: folders[label] for label in labels}
        fields = self._schema(*next(reversed(folders.items()))).fields
        schema = StructType(list(fields)).add(self._label_column, StringType())
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders.values()).drop("version")

    def _folder(self, label: str, version: int | str) -> str:
        return f"{self.path}/{self._label_column}={label}/version={version}"

    def _next_folder(self, label: str) -> str:
        versions = [
            _parse_version(folder)
            for folder in self._files.glob(self._folder("*", "*"))
        ]
        return self._folder(label, max(versions, default=0) + 1)

    def _locate(self, label: str | None) -> tuple[str, str]:
        folders = self._readable_folders()
        label = label or next(reversed(folders))
        if label not in folders:
            raise FileNotFoundError(
                f"{self.path} has no published {self._label_column} {label}"
            )
        return label, folders[label]

    def _current_folders(self) -> dict[str, str]:
        markers = self._files.glob(f"{self._folder('*', '*')}/{PUBLISHED_MARKER}")
        folders = sorted(
            (marker.removesuffix(f"/{PUBLISHED_MARKER}") for marker in markers),
            key=_parse_version,
        )
        latest_by_label = {_parse_label(folder): folder for folder in folders}
        active_folders = (
            folder
            for folder in latest_by_label.values()
            if not folder.endswith(WITHDRAWN_SUFFIX)
        )
        return {
            _parse_label(folder): folder
            for folder in sorted(active_folders, key=_parse_version)
        }

    def _readable_folders(self) -> dict[str, str]:
        if folders := self._current_folders():
            return folders
        raise FileNotFoundError(f"nothing is published in {self.path}")

    def _schema(self, label: str, folder: str) -> StructType:
        if label not in self._schemas:
            self._schemas[label] = self._spark.read.parquet(folder).schema
        return self._schemas[label]


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("=")[2].removesuffix(WITHDRAWN_SUFFIX))


def _parse_label(folder: str) -> str:
    return folder.split("/")[-2].partition("=")[2]
