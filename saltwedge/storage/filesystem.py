"""Filesystem helpers that use Hadoop on the driver and Arrow inside tasks."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. Intended for small directories only."""
    filesystem, hadoop_path = _resolve(spark, path)
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
    filesystem, target_path = _resolve(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(path)


def task_filesystem(
    path: str, connections: dict | None = None
) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a path from ``qualify_path``, and the path within that filesystem.

    A task that opens many files should reuse the same ``connections`` cache. A path without a scheme raises
    ``ValueError``, since each worker would resolve it against its own local disk.
    """
    match = re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", path, re.DOTALL)
    if not match:
        raise ValueError(f"{path!r} has no scheme, such as hdfs: or file:")
    connections = {} if connections is None else connections
    if match[1] not in connections:
        connections[match[1]] = fs.FileSystem.from_uri(
            match[1].replace("s3a:", "s3:") + "/"
        )
    filesystem, base_path = connections[match[1]]
    return filesystem, base_path.rstrip("/") + match[2]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
