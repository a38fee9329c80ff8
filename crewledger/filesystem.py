"""Helpers for Spark's configured file system (HDFS, S3, local)."""

import urllib.parse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from crewledger.errors import OutputError

COMMIT_MARKER = "_SUCCESS"

# Marker for directories that are only valid once their contents have been read back and verified.
_VALIDATION_MARKER = "_CHECKED"

# Write options that force the commit marker even if the cluster configuration disables it.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Inputs with more files than this are treated as large without fetching each file's size.
_SMALL_INPUT_MAX_FILES = 32


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its qualified path. Raises ``OutputError`` if non-empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise OutputError(folder, "it is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def move_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory if it exists. Raises ``OutputError`` if the rename fails."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if fs.exists(source_path) and not fs.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OutputError(target, f"{source} could not be moved there")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the commit marker of a completed Spark write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{COMMIT_MARKER}")
    return fs.exists(marker_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, qualified paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_subfolders(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """Return the names of committed direct subdirectories that start with ``prefix``."""
    return [
        path.split("/")[-2]
        for path in glob_paths(spark, f"{folder}/{prefix}*/{COMMIT_MARKER}")
    ]


def mark_checked(spark: SparkSession, folder: str) -> None:
    """Atomically mark ``folder`` as validated."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{_VALIDATION_MARKER}")
    fs.create(marker_path, False).close()


def list_validated_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of direct subdirectories that are marked as validated."""
    return [
        path.split("/")[-2]
        for path in glob_paths(spark, f"{folder}/*/{_VALIDATION_MARKER}")
    ]


def is_input_smaller_than(rows: DataFrame, threshold_bytes: int) -> bool:
    """Return whether ``rows`` is backed by a few files totalling less than ``threshold_bytes``."""
    # Keep the file list in the JVM to avoid copying a huge list to Python just to count it.
    files = rows._jdf.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_MAX_FILES:
        return False
    resolved_paths = (
        resolve_hadoop_path(rows.sparkSession, urllib.parse.unquote(file))
        for file in files
    )
    return (
        sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
        < threshold_bytes
    )
