"""Directory utilities for any file system that Spark can write to.

Output is written to a staging directory and then renamed into place, so readers never see partial output.
This requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_REPORT_FILE = "_report.json"


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    modified_ms: int


class Location:
    """A Hadoop path wrapper with the file system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this path, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def entries(self) -> list[Entry]:
        """List this directory non-recursively. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            Entry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._path)
        ]

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def write_report(self, metrics: dict) -> None:
        """Write metrics for this directory's data to a JSON sidecar file that Spark's readers ignore."""
        (self / _REPORT_FILE).write_text(json.dumps(metrics))

    def read_report(self) -> dict:
        """Return the metrics stored in this directory, or an empty dict if there is no report."""
        report_file = self / _REPORT_FILE
        if not report_file.exists():
            return {}
        with closing(self._fs.open(report_file._path)) as stream:
            return json.loads(stream.readAllBytes())

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def scratch(self) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        scratch_dir = self / f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(scratch_dir._path)
        self._fs.deleteOnExit(scratch_dir._path)
        return scratch_dir

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique staging path in this directory that Spark's readers ignore, and delete it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._fs.delete(staging_dir._path, True)

    def publish(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Call `write_fn` on a staging directory, then rename it to `name`. Skip the write if `name` already exists."""
        target = self / name
        if not target.exists():
            with self.staging() as staging_dir:
                write_fn(staging_dir)
                staging_dir.move_to(target)
        return target
