"""Add expensive columns without repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `value` only once even if downstream filters reference it.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would parse a
    field once for every rule that references it. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
