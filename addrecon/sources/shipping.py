"""Distribute this package to the executors for jobs that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from addrecon.sources.filesystem import FileSystem
from addrecon.sources.scratch import new_scratch_path

_ARCHIVE_NAME = "addrecon-sources.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the sources to shared storage and add them with ``addPyFile``, once per application."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("addrecon"), "addrecon"):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        FileSystem(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
