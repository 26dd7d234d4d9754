"""Utilities for the shared file system that stores checkpoints, tables and intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from driftline.errors import SettingsError
from driftline.session import CACHE_SETTINGS, is_single_process, session_defaults

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any Hadoop-compatible file system (HDFS, object store, local)."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0] + "/")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if :attr:`uri` has none."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def folders(self, pattern: str = "*") -> list[SharedPath]:
        """List the subdirectories that match a glob pattern, sorted by name."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._file_system.listStatus(self._path, glob_filter)
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names]

    def names(self, pattern: str) -> list[str]:
        """List the names of the directory entries that match a glob pattern."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path, glob_filter)
        ]

    def move_to(self, target: SharedPath) -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def move_unless_gone(self, target: SharedPath) -> bool:
        """Move a file or directory. Return False if another writer has already moved it."""
        try:
            self.move_to(target)
        except (OSError, Py4JJavaError):
            if self.exists():
                raise
            return False
        return True

    def delete(self) -> None:
        """Delete a directory recursively. Use only on directories that the caller created."""
        self._file_system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{generate_unique_token()}")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_path.move_to(self)

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def generate_unique_token() -> str:
    """Return a short random string that is safe to use in file and table names."""
    return uuid.uuid4().hex[:12]


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only for single-process sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise SettingsError(
                "no_checkpoint_dir",
                f"Set {CHECKPOINT_DIR} to a folder that all executors share",
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="driftline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[SharedPath]:
    """Yield a temporary directory under the shared root and delete it recursively on exit."""
    scratch_dir = get_shared_root(spark) / f"scratch_{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    try:
        yield scratch_dir
    finally:
        scratch_dir.delete()


@contextmanager
def split_by(frame: DataFrame, column: str) -> Iterator[dict[int, DataFrame]]:
    """Partition by an integer column and yield a dict of DataFrames, sorted by key and without that column.

    Partitions are written to a :func:`scratch_folder`, so reading one does not scan the others.
    The DataFrames are valid only inside the ``with`` block.
    """
    with scratch_folder(frame.sparkSession) as scratch_dir:
        frame.hint("rebalance", column).write.partitionBy(column).parquet(
            (scratch_dir / "parts").uri
        )
        reader = frame.sparkSession.read.schema(frame.drop(column).schema)
        partition_dirs = {
            int(path.name.partition("=")[2]): path
            for path in (scratch_dir / "parts").folders("*=*")
        }
        yield {
            value: reader.parquet(partition_dirs[value].uri)
            for value in sorted(partition_dirs)
        }


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    with session_defaults(frame.sparkSession, CACHE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
