"""Prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def select_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated once per row. For use in `select`.

    The optimizer inlines projections into filters, but does not inline generators.
    """
    return explode(array(expr))


def apply_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if `func` references it repeatedly."""
    return get(transform(array(expr), func), 0)
