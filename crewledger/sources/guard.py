"""Translate failures to open an input into a single exception type."""

import contextlib
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from crewledger.errors import LoadError


@contextlib.contextmanager
def loading(path: str) -> Iterator[None]:
    """Re-raise Spark exceptions from the block as a ``LoadError`` for ``path``."""
    try:
        yield
    except PySparkException as error:
        raise LoadError(path, str(error).strip().partition("\n")[0]) from error
    except Py4JJavaError as error:
        raise LoadError(
            path, error.java_exception.toString().partition("\n")[0]
        ) from error
