"""Materialization of intermediate results in shared storage that survives executor loss.

All data is written under the folder set by ``spark.checkpoint.dir``. Each step releases its
intermediate results once they are superseded. Returned DataFrames read their final tables lazily,
so those are left to the folder's retention policy.
"""

import contextlib
import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from crewledger import settings
from crewledger.errors import ConfigurationError
from crewledger.filesystem import create_folder, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a result is materialized, its shuffle files are never read again. Without this setting, they
# stay on the executors' disks until a later garbage collection.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Folders created by this process. Nothing else is ever deleted.
_owned_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_own_table_folders: set[str] = set()


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="crewledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] in ("local", "local-cluster"):
        return f"file://{_local_temp_folder().name}"
    raise ConfigurationError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in the shared folder and delete it on exit."""
    path = create_folder(spark, scratch_folder(spark, purpose))
    try:
        yield path
    finally:
        _delete_folder(spark, path)


def create_owned_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a unique folder under ``parent`` that ``delete_owned_folder`` may delete."""
    path = create_folder(spark, f"{parent}/{name}-{uuid.uuid4().hex}")
    _own_table_folders.add(path)
    return path


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process made with ``create_owned_folder``, or a direct subfolder of one.

    Any other path is ignored.
    """
    if path in _own_table_folders or path.rpartition("/")[0] in _own_table_folders:
        _delete_folder(spark, path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to the shared folder.

    Parquet is preferred to ``checkpoint()`` because later steps get column pruning and accurate
    size statistics, whereas a checkpoint inherits a size estimate that compounds in loops.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    with settings.defaults(spark, _DROP_SHUFFLE_FILES):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _owned_folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. Any other DataFrame is ignored."""
    for df in dfs:
        if path := _owned_folders.pop(df, None):
            _delete_folder(df.sparkSession, path)


def materialize_and_measure(
    rows: DataFrame, purpose: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and, in the same pass, compute the named ``aggregates`` over them."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialize(rows.observe(observation, *metric_exprs), purpose),
        observation.get,
    )


def materialize_and_count(
    rows: DataFrame, purpose: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize all ``rows`` and, in the same pass, count those that match ``where``."""
    count_expr = count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_and_measure(rows, purpose, count=count_expr)
    return materialized_df, metrics["count"]
