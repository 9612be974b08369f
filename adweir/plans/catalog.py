"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adweir.plans import (
    audits,
    cleaning,
    estimates,
    insights,
    raw,
    reports,
    serving,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            raw,
            cleaning,
            reports,
            audits,
            streams,
            serving,
            insights,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
