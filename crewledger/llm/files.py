"""Streaming file I/O from within tasks, for formats that Spark has no writer for.

A task writes to a hidden temporary file and renames it on completion. File names and content depend
only on the task's partition, so retried or speculative tasks are idempotent and never publish a
partial file.
"""

import contextlib
import posixpath
import re
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

# Hadoop's URI schemes for S3.
_HADOOP_S3_SCHEME_PATTERN = re.compile("^s3[an]:")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        urllib.parse.quote(_HADOOP_S3_SCHEME_PATTERN.sub("s3:", path), safe="/:@")
    )


@contextlib.contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is committed to the fully qualified ``path`` on success."""
    file_system, target_path = _resolve_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".draft-{uuid.uuid4().hex}"
    )
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        with contextlib.suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, target_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open the file at the fully qualified ``path`` for random-access reads."""
    file_system, source_path = _resolve_path(path)
    return file_system.open_input_file(source_path)


def repartition_by_file(listing: DataFrame) -> DataFrame:
    """Repartition a listing with one row per ``path`` so that each file is read by its own task."""
    return listing.repartitionByRange(max(1, listing.count()), "path")
