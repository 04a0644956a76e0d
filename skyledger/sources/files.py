"""File and directory operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its encoded URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that any process can resolve."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the sorted names of direct children matching a glob; empty if ``path`` is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    )
    return sorted(
        entry.getName()
        for entry in _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename files or directories in order, each atomically. Targets must not already exist.

    All paths must be on the same file system. Missing parent directories are created.
    """
    if not moves:
        return
    fs = _resolve_path(spark, moves[0][0])[0]
    path_class = _get_hadoop_class(spark, "fs.Path")
    for parent in {target.rpartition("/")[0] for _, target in moves}:
        fs.mkdirs(path_class(parent))
    for source, target in moves:
        if fs.exists(target_path := path_class(target)):
            raise FileExistsError(target)
        if not fs.rename(path_class(source), target_path):
            raise OSError(f"could not rename {source} to {target}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    rename_all(spark, [(source, target)])


def make_timestamped_name() -> str:
    """Generate a unique name that sorts by creation time, so directories can be expired by age."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class WorkFolder:
    """A uniquely named working directory. Each instance deletes only the directory it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def rename(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        rename(self._spark, self.path, target)
        self.path = target

    @contextmanager
    def discarded_on_error(self) -> Iterator[None]:
        """Delete the directory if the block raises, so no partial output remains."""
        try:
            yield
        except BaseException:
            self.discard()
            raise

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
