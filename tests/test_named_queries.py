"""Run every named query on three datasets, comparing with DuckDB where equivalent SQL exists.

The edge-case ("odd") dataset is read with a time zone far from UTC, ANSI mode disabled, and
thresholds low enough to trigger every large-input code path. Query planning dominates the runtime
on such small inputs, so queries run concurrently, each in its own Spark session.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger import crosscheck
from crewledger.catalog import get_named_queries
from crewledger.errors import LoadError
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    TINY_LIMITS,
    assert_matches_sql,
    configured,
    get_physical_plan,
    collect_rows,
    write_tables,
)

QUERIES = get_named_queries()
STATEMENTS = crosscheck.load_sql_statements()

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

SESSION_CONFIGS = {
    "sample": {},
    "odd": TINY_LIMITS
    | {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": False,
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def checks(request, spark, small_tables, tmp_path_factory):
    """Run the selected checks in a thread pool and yield futures keyed by (query, dataset)."""
    data_dirs = {
        "sample": small_tables,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, tables: str) -> None:
        session = spark.newSession()
        with configured(
            session, SESSION_CONFIGS[tables] | {"spark.sql.shuffle.partitions": 3}
        ):
            result_df = QUERIES[name](session, data_dirs[tables])
            assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
            if name in STATEMENTS:
                assert_matches_sql(result_df, STATEMENTS[name], data_dirs[tables])
            else:
                assert collect_rows(result_df) or tables == "empty"

    test_items = request.session.items
    cases = [
        item.callspec.params for item in test_items if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SESSION_CONFIGS)
def test_query(checks, name, tables):
    if tables == "empty" and name.startswith("full_job"):
        with pytest.raises(LoadError, match="projects"):
            checks[name, tables].result()
    else:
        checks[name, tables].result()


def test_every_sql_statement_has_named_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
