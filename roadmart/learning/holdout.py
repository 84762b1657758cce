"""Holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)


def is_held_out() -> Column:
    """Flag readings in the holdout set. Whole days are held out to prevent leakage from adjacent hours."""
    return F.dayofmonth("observed_at").isin(*HELD_OUT_DAYS)
