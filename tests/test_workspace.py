"""Tests for the shared directory of intermediate results and for size limit validation."""

import pathlib
import types

import pytest
from pyspark.sql.functions import col

from crewledger import settings
from crewledger.errors import ConfigurationError
from crewledger.workspace import (
    materialize,
    materialize_and_count,
    release,
    shared_folder,
)
from tests.support import configured


def make_session_without_shared_dir(master: str):
    spark_context = types.SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return types.SimpleNamespace(sparkContext=spark_context, conf={})


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, match_count = materialize_and_count(
        spark.range(10), "test", col("id") < 3
    )
    assert (materialized_df.count(), match_count) == (10, 3)
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_data_materialized_by_current_run(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3), "test")
    materialized_dir = pathlib.Path(
        materialized_df.inputFiles()[0].removeprefix("file://")
    ).parent
    release(external_df, materialized_df.select("id"))
    assert materialized_dir.exists()
    release(materialized_df)
    assert not materialized_dir.exists() and external_df.count() == 3


def test_shared_dir_is_required_except_in_local_mode():
    assert shared_folder(make_session_without_shared_dir("local[4]")).startswith(
        "file://"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_shared_dir("yarn"))


@pytest.mark.parametrize("value", ["0", "-1", "many"])
def test_invalid_limit_error_includes_config_key(spark, value):
    limit = settings.HOT_KEY_ROWS
    with configured(spark, {limit.key: value}), pytest.raises(
        ConfigurationError, match=limit.key
    ):
        limit.value(spark)
