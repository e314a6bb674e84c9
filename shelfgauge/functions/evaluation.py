"""Helpers to avoid re-evaluating expensive expressions, such as parsing an entire page."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reuses it."""
    return get(transform(array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator for use in ``withColumn``.

    Catalyst inlines a projected expression into every pushed-down filter. A generator acts as an
    optimization barrier that prevents this.
    """
    return explode(array(value))
