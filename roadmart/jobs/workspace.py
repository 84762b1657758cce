"""Warehouse setup and I/O helpers shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import run_concurrently, get_shared_folder, new_work_folder
from roadmart.sources.datasets import read_dataset
from roadmart.sources.deliveries import export_files
from roadmart.sources.table import materialize

OUTPUT_SETTING = "spark.roadmart.output"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations."""
    return read_dataset(spark, data_dir, "raw_observations")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated batches that are staged for merging."""
    return read_dataset(spark, data_dir, "staged_observations")


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with no tables."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and seed its raw and watermark tables from the input datasets without a shuffle."""
    warehouse = create_empty_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.raw.overwrite(read_raw(spark, data_dir), gather=False),
        lambda: warehouse.marks.overwrite(read_dataset(spark, data_dir, "load_marks")),
    )
    return warehouse


def write_files_to_folder(files_df: DataFrame, extension: str) -> str:
    """Export a DataFrame of file contents as files in a new folder and return the folder's path."""
    folder = new_work_folder(files_df.sparkSession, f"{extension}-files")
    export_files(files_df, folder, extension)
    return folder


def get_output_folder(spark: SparkSession, name: str) -> str:
    """Return the output path for a table or model, under `spark.roadmart.output` or a per-application default."""
    default_root = (
        f"{get_shared_folder(spark)}/roadmart/output-{spark.sparkContext.applicationId}"
    )
    return f"{spark.conf.get(OUTPUT_SETTING, default_root)}/{name}"


def stored(df: DataFrame, table_name: str) -> DataFrame:
    """Overwrite the named output table with `df` and read it back."""
    return materialize(df, get_output_folder(df.sparkSession, table_name))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Control tables store exact decimals, but jobs always return doubles."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if "decimal" in dtype
        }
    )
