"""Helpers for delivered files on shared storage, named `<station_id>_<file_id>.<extension>`.

Both ids are in the file name, so a folder scan can identify each row's source without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadmart.sources.file_io import TaskFolder
from roadmart.sources.filesystem import Folder

DELIVERY_NAME_PATTERN = r"^(-?[0-9]+)_(-?[0-9]+)\."
UNKNOWN_STATION = 0
RECORDS_PER_BATCH = 64
BYTES_PER_TASK = 64 << 20


def delivery_file_name(extension: str) -> Column:
    """Build the file name from a row's `station_id` and `file_id`."""
    return F.format_string(f"%s_%s.{extension}", "station_id", "file_id")


def with_delivery_ids(files_df: DataFrame) -> DataFrame:
    """Add the ids parsed from `file_name`, falling back to station 0 and a hash of the name as the file id."""
    station_id, file_id = (
        F.regexp_extract("file_name", DELIVERY_NAME_PATTERN, i).try_cast("long")
        for i in (1, 2)
    )
    return files_df.withColumns(
        {
            "file_id": F.coalesce(file_id, F.xxhash64("file_name")),
            "station_id": F.coalesce(station_id, F.lit(UNKNOWN_STATION)),
        }
    )


def estimate_task_count(spark: SparkSession, path: str) -> int:
    """Estimate the task count for a folder: at least one per core, and more if needed to keep tasks short."""
    folder = Folder(spark, path)
    return max(
        spark.sparkContext.defaultParallelism,
        folder.size() // BYTES_PER_TASK if folder.exists() else 0,
    )


def repartition_files(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition a file listing explicitly, since Spark would size partitions by the listing, not the files."""
    return files_df.repartition(num_partitions, "file_name")


def map_files(
    files_df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, mapping one record per file to records with the given schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    batch_size = RECORDS_PER_BATCH

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for record in func(record for batch in batches for record in batch.to_pylist()):
            buffer.append(record)
            if len(buffer) == batch_size:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.mapInArrow(process_partition, spark_schema)


def export_files(df: DataFrame, folder: str, extension: str) -> None:
    """Write each row's `content` (bytes or UTF-8 text) to a delivery file in `folder`."""
    target = Folder(df.sparkSession, folder)
    target.create()
    uri = target.uri()

    def write_files(files: Iterator[dict]) -> Iterator[dict]:
        destination = TaskFolder(uri)
        for file in files:
            size, _ = destination.write(file["file_name"], [file["content"]])
            yield {"bytes": size}

    files_df = df.select(
        delivery_file_name(extension).alias("file_name"),
        F.col("content").cast("binary"),
    )
    map_files(files_df, write_files, "bytes bigint").write.format("noop").mode(
        "append"
    ).save()
