"""Tests that results are unchanged when tasks fail after processing their input and are retried."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from crewledger.llm.jaccard_join import similar_document_groups
from crewledger.llm.token_files import token_file_checksums
from crewledger.llm.web_archives import archived_pages
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query", [token_file_checksums, archived_pages, similar_document_groups]
)
def test_task_retries_are_idempotent(spark, small_tables, monkeypatch, tmp_path, query):
    expected = collect_rows(query(spark, small_tables))
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / uuid.uuid4().hex).touch()
                raise OSError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(query(spark, small_tables), expected)
    assert any(tmp_path.iterdir())
