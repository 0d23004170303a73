"""File utilities for any Hadoop-compatible file system (HDFS, object storage, local disk)."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and no trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(
    spark: SparkSession, paths: Iterable[str]
) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of each file in ``paths`` that Spark would read."""

    def walk(fs, hadoop_path) -> Iterator[tuple[str, int, int]]:
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
            if not (child := status.getPath()).getName().startswith(("_", ".")):
                file_info = [
                    (child.toString(), status.getLen(), status.getModificationTime())
                ]
                yield from walk(fs, child) if status.isDirectory() else file_info

    return sorted(
        file for path in paths for file in walk(*_resolve_hadoop_path(spark, path))
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a digest that changes when a data file at or below ``paths`` is added, removed or rewritten."""
    return sha256(repr(list_data_files(spark, paths)).encode()).hexdigest()[:32]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> "Own":
    """Atomically create a small file, raising ``FileExistsError`` instead of overwriting an existing one."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
    return Own(spark, path)


class Own:
    """A file or directory that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class OwnedFolder(Own):
    """An owned directory with a unique, randomly generated name."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
