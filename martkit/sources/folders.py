"""Helpers for folders and small marker files, built on Spark's Hadoop FileSystem API."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

METADATA_DIR = "_martkit"


class Location:
    """A path on HDFS, an object store or the local disk. ``location / name`` is a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._to_path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._to_path(child.path)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, for comparing locations."""
        return self._files.makeQualified(self._hadoop_path).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._hadoop_path)

    def count_entries(self) -> int:
        """Return the number of direct children, or 0 if the folder is missing."""
        return len(self._files.listStatus(self._hadoop_path)) if self.exists() else 0

    def children(self) -> list[Location]:
        """Return the direct children sorted by name, or an empty list if the folder is missing."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else ()
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def data(self, below_bytes: float = math.inf) -> list[Location]:
        """Return the children visible to Spark's readers that are smaller than ``below_bytes``."""
        statuses = self._files.listStatus(self._hadoop_path)
        names = (
            status.getPath().getName()
            for status in statuses
            if status.getLen() < below_bytes
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it is missing."""
        if not self.exists():
            return ""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
    return sc.getCheckpointDir()


def _create_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Location:
    folder = Location(
        spark,
        f"{inside or get_shared_folder(spark)}/martkit-{label}-{uuid.uuid4().hex}",
    )
    folder.make_folder()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = _create_folder(spark, label)
    folder._files.deleteOnExit(folder._hadoop_path)
    return folder.path


@contextmanager
def staging_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a temporary folder, under the shared folder by default, and delete it on exit."""
    folder = _create_folder(spark, "staging", inside)
    try:
        yield folder.path
    finally:
        folder._files.delete(folder._hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder for a trial run if it is ``None``."""
    return (
        create_scratch_folder(spark, "output")
        if output_dir is None
        else str(output_dir)
    )


def register_output(spark: SparkSession, path: str) -> str:
    """Mark a path as an output owned by this library, and return it.

    Loads overwrite their previous output. A non-empty path without an ownership marker is rejected,
    so that a mistyped output folder cannot cause data loss.
    """
    folder, _, name = path.rpartition("/")
    marker = Location(spark, f"{folder}/{METADATA_DIR}/{name}.made")
    if not marker.exists():
        if Location(spark, path).count_entries():
            raise ValueError(
                f"martkit did not write {path}; choose another output folder"
            )
        marker.write_text("")
    return path


def is_same_folder(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths resolve to the same folder."""
    return Location(spark, left_path).uri == Location(spark, right_path).uri
