"""Compute checksums of extracted files and verify them against the manifest."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.joins import join_lookup
from roadmart.runtime import written
from roadmart.sources.deliveries import (
    delivery_file_name,
    map_files,
    repartition_files,
    estimate_task_count,
)
from roadmart.sources.file_io import TaskFolder
from roadmart.sources.filesystem import Folder


def compute_content_checksums(files_df: DataFrame) -> DataFrame:
    """Replace the `content` column with its size (`bytes`) and checksum (`sha256`)."""
    checksum_columns = {
        "bytes": F.octet_length("content").cast("long"),
        "sha256": F.sha2("content", 256),
    }
    return files_df.withColumns(checksum_columns).drop("content")


def compute_folder_checksums(deliveries_df: DataFrame, csv_folder: str) -> DataFrame:
    """Compute the current `bytes` and `sha256` of each delivery's CSV file; both are null if it is missing."""
    uri = Folder(deliveries_df.sparkSession, csv_folder).uri()

    def compute_checksums(files: Iterator[dict]) -> Iterator[dict]:
        folder = TaskFolder(uri)
        for file in files:
            file["bytes"], file["sha256"] = folder.checksum(file["file_name"])
            yield file

    files_df = deliveries_df.select(
        "file_id", delivery_file_name("csv").alias("file_name")
    )
    repartitioned_df = repartition_files(
        files_df, estimate_task_count(deliveries_df.sparkSession, csv_folder)
    )
    return map_files(
        repartitioned_df,
        compute_checksums,
        "file_id bigint, bytes bigint, sha256 string",
    )


def get_intact_records(checksums_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the manifest records whose file still matches the recorded checksum."""
    current_df = checksums_df.select("file_id", F.col("sha256").alias("output_sha256"))
    return manifest_df.join(current_df, ["file_id", "output_sha256"], "left_semi")


def audit_files(checksums_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Classify each file as `intact`, `changed`, `lost` or `unlisted`, and link duplicates to their first copy."""
    files_df = written(checksums_df.select("file_id", "bytes", "sha256"))
    copies_df = files_df.groupBy("sha256").agg(
        F.min("file_id").alias("first_copy"), F.count("*").alias("copies")
    )
    status = (
        F.when(F.col("sha256").isNull(), "lost")
        .when(F.col("listed").isNull(), "unlisted")
        .when(F.col("sha256") == F.col("output_sha256"), "intact")
        .otherwise("changed")
    )
    return (
        join_lookup(
            files_df, written(copies_df.filter("copies > 1")), ["sha256"], "left"
        )
        .join(manifest_df.withColumn("listed", F.lit(True)), "file_id", "full")
        .select(
            "file_id",
            status.alias("status"),
            (F.col("bytes") - F.col("output_bytes")).alias("size_change"),
            F.nullif(F.col("first_copy"), F.col("file_id")).alias("duplicate_of"),
        )
    )
