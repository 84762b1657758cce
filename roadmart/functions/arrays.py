"""Helpers for computing over short arrays inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles in element order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays."""
    return F.sqrt(array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))
