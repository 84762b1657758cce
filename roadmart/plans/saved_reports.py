"""Saved SQL reports over the published tables, written with their sort order preserved."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.operators.sequences import preceding_rows_frame
from roadmart.runtime import run_concurrently

# The standard reports. Each ORDER BY defines a total order, so the output is deterministic.
SAVED_REPORTS = {
    "latest_runs": "SELECT * FROM pipeline_runs ORDER BY finished_at DESC, batch_id LIMIT 5",
    "quality_history": "SELECT * FROM data_quality_results ORDER BY batch_id, check_name",
    "hourly": "SELECT * FROM mart_hourly_patterns ORDER BY hour_of_day, is_weekend",
    "weather": "SELECT * FROM mart_weather_impact ORDER BY observation_count DESC, weather_main, weather_description",
    "congestion": "SELECT * FROM mart_congestion_profile ORDER BY iso_day_of_week, hour_of_day",
}

# Spark's part file names contain the task id, the write job id and a per-task file counter.
PART_FILE_PATTERN = r"^part-([0-9]+)-(.+)[-.]c([0-9]+)\."


def with_positions(report: DataFrame) -> DataFrame:
    """Add a 1-based row number, `position`, to a report read from sorted Parquet files.

    The position is the row's index within its file, offset by the row counts of the preceding files.
    Only these per-file counts are shuffled to a single task.
    """
    indexed_df = report.select("*", "_metadata.file_name", "_metadata.row_index")
    task_id, job_id, file_index = (
        F.regexp_extract("file_name", PART_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    preceding_files = preceding_rows_frame(
        Window.partitionBy(job_id).orderBy(task_id.cast("int"), file_index.cast("int"))
    )
    offset = F.coalesce(F.sum(F.count("*")).over(preceding_files), F.lit(0))
    offsets = indexed_df.groupBy("file_name").agg(offset.alias("file_offset"))
    position = F.col("file_offset") + F.col("row_index") + 1
    return indexed_df.join(offsets, "file_name").select(
        position.alias("position"), *report.columns
    )


def write_reports(
    spark: SparkSession, folder: str, statements: Mapping[str, str] = SAVED_REPORTS
) -> dict[str, DataFrame]:
    """Run SQL statements against the registered views and write each result to a new subfolder.

    Returns the written reports by name, each with a `position` column.
    """

    def write_report(name: str) -> DataFrame:
        report = spark.sql(statements[name])
        report.write.parquet(f"{folder}/{name}")
        return with_positions(
            spark.read.schema(report.schema).parquet(f"{folder}/{name}")
        )

    return dict(
        zip(
            statements,
            run_concurrently(
                spark, *[partial(write_report, name) for name in statements]
            ),
        )
    )
