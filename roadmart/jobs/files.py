"""Jobs that process source archives, CSV files and the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.jobs.workspace import (
    write_files_to_folder,
    create_empty_warehouse,
    stored,
)
from roadmart.operators.merge import anti_join
from roadmart.plans.acquire import acquire
from roadmart.runtime import run_concurrently
from roadmart.sources.archives import ArchiveFolder
from roadmart.sources.csv_folder import (
    CsvFiles,
    split_header_and_lines,
    header_validation_columns,
)
from roadmart.sources.datasets import read_dataset
from roadmart.sources.deliveries import export_files
from roadmart.sources.manifest import (
    audit_files,
    compute_content_checksums,
    get_intact_records,
)


def acquire_archives(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Extract landed archives, overwriting existing CSV files unless they match the manifest."""
    warehouse = create_empty_warehouse(spark)
    warehouse.manifest.overwrite(read_dataset(spark, data_dir, "file_manifests"))
    archives_df = read_dataset(spark, data_dir, "source_archives")
    # Name each CSV file after its source archive, matched on file ID.
    archive_stations_df = archives_df.select(
        "file_id", F.col("station_id").alias("sender")
    )
    existing_csv_df = read_dataset(spark, data_dir, "csv_files").join(
        archive_stations_df, "file_id", "left"
    )
    existing_csv_df = existing_csv_df.withColumn(
        "station_id", F.coalesce("sender", "station_id")
    )
    landing_dir, _ = run_concurrently(
        spark,
        lambda: write_files_to_folder(archives_df, "zip"),
        lambda: export_files(existing_csv_df, warehouse.unpacked_folder, "csv"),
    )
    return acquire(warehouse, landing_dir, archives_df.drop("content"), force).drop(
        "output_path"
    )


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read data rows from all archives without extracting to disk, and record unusable archives."""
    archives_df = read_dataset(spark, data_dir, "source_archives")
    source = ArchiveFolder(spark, write_files_to_folder(archives_df, "zip"))
    stored(source.unusable(archives_df), "unusable_archives")
    return source.rows()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered data rows from all CSV files, and record files with missing columns."""
    files_df = read_dataset(spark, data_dir, "csv_files")
    source = CsvFiles.at(spark, write_files_to_folder(files_df, "csv"))
    stored(source.unusable(files_df), "unusable_files")
    return source.rows()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's missing columns, extra columns and data line count before loading."""
    files_df = split_header_and_lines(
        read_dataset(spark, data_dir, "csv_files"), "content"
    )
    return files_df.select(
        "file_id",
        *header_validation_columns(),
        F.size("lines").cast("long").alias("data_lines"),
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance, size and SHA-256 checksum of each landed archive."""
    return compute_content_checksums(read_dataset(spark, data_dir, "source_archives"))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archives that the next acquisition would extract because they have no CSV file matching the manifest."""
    checksums_df = compute_content_checksums(read_dataset(spark, data_dir, "csv_files"))
    intact_df = get_intact_records(
        checksums_df, read_dataset(spark, data_dir, "file_manifests")
    )
    return anti_join(
        read_dataset(spark, data_dir, "source_archives").drop("content"),
        intact_df,
        ["file_id"],
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV files against the manifest, identifying intact, changed, missing, unlisted and duplicate files."""
    checksums_df = compute_content_checksums(read_dataset(spark, data_dir, "csv_files"))
    return audit_files(checksums_df, read_dataset(spark, data_dir, "file_manifests"))
