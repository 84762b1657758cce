"""Parquet input datasets for the built-in jobs, each stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.sources import schemas

DATASETS = {
    "feed_rows": schemas.FEED_ROWS_SCHEMA,
    "raw_observations": schemas.OBSERVATIONS_SCHEMA,
    "staged_observations": schemas.OBSERVATIONS_SCHEMA,
    "load_marks": schemas.WATERMARKS_SCHEMA,
    "run_records": schemas.RUNS_SCHEMA,
    "check_records": schemas.CHECK_RECORDS_SCHEMA,
    "source_archives": schemas.ARCHIVES_SCHEMA,
    "csv_files": schemas.CSV_FILES_SCHEMA,
    "file_manifests": schemas.MANIFEST_SCHEMA,
    "test_reports": schemas.TEST_REPORTS_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered rows from the `feed_rows` dataset."""
    return read_dataset(spark, data_dir, "feed_rows")
