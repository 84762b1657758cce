"""Quarantine storage for rejected rows: CSV files with headers, in one folder per batch."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from roadmart.sources.filesystem import Folder

# Escape quotes by doubling and preserve whitespace, so users and other tools see the values as delivered.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Quarantine:
    """Store for rejected rows with the given schema, in per-batch folders under `path`."""

    spark: SparkSession
    path: str
    schema: str

    def folder(self, batch_id: str) -> str:
        """Return a batch's folder path. The id is URL-encoded to prevent path traversal."""
        return f"{self.path}/batch_id={quote(batch_id, safe='')}"

    def write(self, rejected_df: DataFrame, batch_id: str) -> None:
        """Overwrite a batch's rejected rows. An empty DataFrame writes only the header."""
        rebalanced_df = rejected_df.hint("rebalance")
        rebalanced_df.write.options(**CSV_DIALECT).mode("overwrite").csv(
            self.folder(batch_id)
        )

    def read(self, batch_id: str) -> DataFrame | None:
        """Return a batch's rejected rows, or None if its quarantine was never written."""
        if not Folder(self.spark, self.folder(batch_id)).names():
            return None
        return self.spark.read.options(**CSV_DIALECT).csv(
            self.folder(batch_id), self.schema, multiLine=True
        )
