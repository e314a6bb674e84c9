"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfgauge.queries import (
    comparison,
    feeds,
    index,
    loads,
    marts,
    operations,
    prices,
    quality,
    streams,
)

_QUERY_MODULES = (
    prices,
    index,
    comparison,
    quality,
    operations,
    feeds,
    marts,
    loads,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name. Each takes a SparkSession and a path."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
