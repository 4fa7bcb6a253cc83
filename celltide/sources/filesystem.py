"""File and directory operations the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


class FileEntry(NamedTuple):
    """A file or directory. Use ``path`` with the Spark session and ``uri`` inside tasks."""

    path: str
    uri: str
    size: int
    is_file: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def to_arrow_uri(uri: str) -> str:
    """Convert a :func:`qualify_path` result to an Arrow URI. Plain local paths are unchanged."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return uri
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='%/:@')}"


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` result, without Spark."""
    return fs.FileSystem.from_uri(to_arrow_uri(uri))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing as one string, "{<path>,<path>}", to avoid Py4J calls for every entry.
    statuses = filesystem.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    prefix = filesystem.makeQualified(hadoop_path).toString().rstrip("/")
    return sorted(f",{listing[1:-1]}".split(f",{prefix}/")[1:])


def list_entries(
    spark: SparkSession, path: str, pattern: str | None = None
) -> list[FileEntry]:
    """List the entries at ``path``, or those under it that match the glob ``pattern``."""
    if pattern:
        escaped_path = re.sub(r"[][\\*?{}]", r"\\\g<0>", path)
        filesystem, hadoop_path = _resolve_hadoop_path(
            spark, f"{escaped_path}/{pattern}"
        )
        statuses = filesystem.globStatus(hadoop_path) or []
    else:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        statuses = (
            filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
        )
    entries = ((status, status.getPath()) for status in statuses)
    return [
        FileEntry(
            entry_path.toString(),
            entry_path.toUri().toString(),
            status.getLen(),
            status.isFile(),
        )
        for status, entry_path in entries
    ]


def move_file(
    spark: SparkSession, path: str, target: str, modified_millis: int
) -> None:
    """Rename a file and set its modification time. Object stores use the move time instead."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.setTimes(hadoop_path, modified_millis, -1)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")
