"""Named query discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewledger import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public report and job functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def get_query_description(query: Callable) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
