"""Streaming file sources for landing directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadmart.sources.csv_folder import file_listing

BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _build_stream_reader(
    spark: SparkSession, schema: str, max_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


@dataclass(frozen=True)
class LandingZone:
    """Parquet files arriving under `path`. `max_bytes` is a soft micro-batch size limit and does not affect results."""

    spark: SparkSession
    path: str
    schema: str
    max_bytes: int | None = None

    def stream(self) -> DataFrame:
        """Read the landing zone as a stream."""
        return _build_stream_reader(self.spark, self.schema, self.max_bytes).parquet(
            self.path, recursiveFileLookup=True
        )

    def landed(self) -> DataFrame:
        """Batch-read all rows currently in the landing zone, whether or not the stream has processed them."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


def read_csv_landing(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the names and sizes of files arriving in `folder`, for `CsvFiles` to read."""
    return file_listing(
        _build_stream_reader(spark, BINARY_FILES_SCHEMA, max_bytes)
        .format("binaryFile")
        .load(folder)
    )
