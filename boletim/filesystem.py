"""Hadoop FileSystem helpers that work on any storage Spark is configured to access."""

import hashlib
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class Usage(NamedTuple):
    n_bytes: int
    n_files: int


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same filesystem."""
    if not paths:
        return []
    fs = _open(spark, paths[0])[0]
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if fs.exists(to_hadoop_path(path))]


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def usage(spark: SparkSession, directory: str) -> Usage:
    """Return the total size and file count under a directory, or zeros if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    if not fs.exists(hadoop_path):
        return Usage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return Usage(summary.getLength(), summary.getFileCount())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. A missing file, or one left empty by an interrupted write, gives an empty string."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_notes(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted, non-empty notes written to a directory by :func:`add_note`."""
    return sorted(
        filter(
            None,
            (
                read_text(spark, f"{directory}/{name}")
                for name in children(spark, directory)
            ),
        )
    )


def add_note(spark: SparkSession, directory: str, text: str) -> None:
    """Idempotently write a note to a content-addressed file, so concurrent jobs do not lose each other's notes."""
    path = f"{directory}/{hashlib.sha256(text.encode()).hexdigest()}"
    if read_text(spark, path) != text:
        write_text(spark, path, text)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class OwnedDirectory:
    """A directory newly created by this process. A process may only delete directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._storage, self._location = _open(spark, path)
        if self._storage.exists(self._location):
            raise FileExistsError(path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        self._storage.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._storage.deleteOnExit(self._location)
