"""Spark configuration for tests on small datasets."""

from collections.abc import Iterator

import pytest

from tests.support import configured


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> Iterator[None]:
    if "spark" not in request.fixturenames:
        yield
        return
    with configured(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 3}
    ):
        yield
