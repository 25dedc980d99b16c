"""Helpers that prevent Spark from re-evaluating an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns for use in a ``select`` so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference, so an
    expensive parse could run many times per row. Spark never inlines expressions from a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced. Can be nested in expressions."""
    return F.transform(F.array(value), func)[0]
