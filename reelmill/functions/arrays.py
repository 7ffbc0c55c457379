"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, reverse, size, transform


def last_index_of(array: Column, value: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of ``value``, or the array size if not found."""
    return size(array) - array_position(reverse(array), value).cast("int")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(F.array(value), func)[0]
