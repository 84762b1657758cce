"""Building blocks for validating a batch of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.times import timestamp_ntz_lit

REASON_COLUMN = "rejection_reason"


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise `ValueError` listing any `columns` missing from `df`. The check is case-sensitive."""
    if missing := sorted(name for name in columns if name not in df.columns):
        raise ValueError(f"The source lacks required columns: {', '.join(missing)}")
    return df


def in_time_window(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is within optional, inclusive bounds. Setting either bound excludes nulls."""
    condition = F.lit(True)
    if start is not None:
        condition &= timestamp >= timestamp_ntz_lit(start)
    if end is not None:
        condition &= timestamp <= timestamp_ntz_lit(end)
    return condition


def invalid_time(column: str) -> Column:
    """Check whether a parsed timestamp is null."""
    return F.col(column).isNull()


def missing_text(*columns: str) -> Column:
    """Check whether any of the string columns is null or empty."""
    return reduce(or_, [F.coalesce(column, F.lit("")) == "" for column in columns])


def out_of_range(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Check whether any of the measures is null or outside its inclusive range."""
    return reduce(
        or_,
        [
            ~F.col(name).between(*bounds).eqNullSafe(True)
            for name, bounds in ranges.items()
        ],
    )


def rejection_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that a row violates, or null for a valid row."""
    return F.coalesce(
        *[F.when(is_violated, reason) for reason, is_violated in rules.items()]
    )


def split_accepted_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into accepted and rejected rows based on its rejection reason column."""
    reason = F.col(REASON_COLUMN)
    return validated_df.filter(reason.isNull()).drop(
        REASON_COLUMN
    ), validated_df.filter(reason.isNotNull())


def truncate_to_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate measures to integers. Call this after validation, or 100.5 would pass as 100."""
    return df.withColumns({name: F.col(name).try_cast("int") for name in columns})


def with_batch_metadata(
    df: DataFrame, batch_id: Column | str, ingested_at: datetime
) -> DataFrame:
    """Add the batch id and an ingestion timestamp shared by all rows."""
    return df.withColumns(
        {"batch_id": F.lit(batch_id), "ingested_at": F.lit(ingested_at)}
    )
