"""Helpers that deliver test data in batches so a stream can be stopped and resumed between them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.streaming.landing import LandingZone

NUM_ARRIVAL_BATCHES = 3


class Backlog:
    """Rows staged in `folder`, hash-partitioned into arrival batches by `hash_columns`."""

    def __init__(self, rows: DataFrame, folder: Path, *hash_columns: str):
        self._folder = folder
        rows.withColumn(
            "wave", F.pmod(F.hash(*hash_columns), F.lit(NUM_ARRIVAL_BATCHES))
        ).write.partitionBy("wave").parquet(str(folder))
        (folder / "landed").mkdir()
        self.landing = LandingZone(
            rows.sparkSession, str(folder / "landed"), rows.schema.toDDL()
        )

    def land(self, batch_index: int) -> None:
        """Atomically move one batch's files into the landing zone."""
        (self._folder / f"wave={batch_index}").rename(
            self._folder / "landed" / str(batch_index)
        )
