"""Column helpers for the shared document schema: `doc_id` and `text`, either of which may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = ["id_hash", "text_hash"]


def text_or_empty() -> Column:
    """Return `text`, treating null as an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, used to join results back to their rows even if ids are null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")
