"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import cards, history, learning, monitoring, pricing, reports

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in the plan modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in (cards, reports, history, pricing, monitoring, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
