"""Jobs that refresh a warehouse end to end, from ingestion to reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.jobs.loads import BACKFILL
from roadmart.jobs.workspace import (
    write_files_to_folder,
    create_empty_warehouse,
    read_staged,
    create_seeded_warehouse,
)
from roadmart.plans.build import build_models
from roadmart.plans.load import LoadOptions
from roadmart.plans.refresh import refresh, refresh_from_archives, refresh_models
from roadmart.plans.store import merge_staged
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import create_small_dataframe
from roadmart.sources.datasets import read_dataset, read_feed
from roadmart.sources.table import Table

FULL_REFRESH_OUTCOME_SCHEMA = """
    status string, accepted_rows bigint, rejected_rows bigint, date_rows bigint, weather_rows bigint,
    tests_passed int, observations bigint, min_date date, max_date date,
    avg_traffic_volume double, heavy_traffic_rate double
"""
GATED_REFRESH_OUTCOME_SCHEMA = """
    run_name string, status string, fact_rows bigint, tests_failed int,
    reported_observations bigint, reported_max_date date
"""


def _count_rows(table: Table) -> int | None:
    return table.read().count() if table.exists() else None


def _read_published_summary(warehouse: Warehouse) -> dict:
    return (
        warehouse.run_summary.read().first().asDict()
        if warehouse.run_summary.exists()
        else {}
    )


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, data_dir)
    build_models(warehouse)
    refresh(warehouse, read_feed(spark, data_dir), options)
    return warehouse


def refresh_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh an empty warehouse from the archives and return metrics for each step that ran."""
    warehouse = create_empty_warehouse(spark)
    archives_df = read_dataset(spark, data_dir, "source_archives")
    options = LoadOptions(full_refresh=True)
    report = refresh_from_archives(
        warehouse,
        write_files_to_folder(archives_df, "zip"),
        options,
        archives_df.drop("content"),
    )
    outcome = {
        "status": report.status,
        "accepted_rows": report.load.accepted_rows,
        "rejected_rows": report.load.rejected_rows,
        "date_rows": _count_rows(warehouse.dim_date),
        "weather_rows": _count_rows(warehouse.dim_weather),
        "tests_passed": report.tests_passed,
        **_read_published_summary(warehouse),
    }
    return create_small_dataframe(spark, FULL_REFRESH_OUTCOME_SCHEMA, [outcome])


def refresh_warehouse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on a populated warehouse and return the updated hourly mart."""
    return _build_refreshed_warehouse(spark, data_dir, LoadOptions()).hourly_mart.read()


def refresh_warehouse_backfill(
    spark: SparkSession, data_dir: str, period: LoadOptions = BACKFILL
) -> DataFrame:
    """Run a backfill on a populated warehouse and return the updated congestion mart."""
    return _build_refreshed_warehouse(spark, data_dir, period).congestion_mart.read()


def refresh_gated_by_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before and after merging the staged batches, and return the published metrics after each run."""
    warehouse = create_seeded_warehouse(spark, data_dir)

    def run_refresh(run_name: str) -> dict:
        report = refresh_models(warehouse, full=True)
        published_summary = _read_published_summary(warehouse)
        return {
            "run_name": run_name,
            "status": report.status,
            "fact_rows": _count_rows(warehouse.fact),
            "tests_failed": report.tests_failed,
            "reported_observations": published_summary.get("observations"),
            "reported_max_date": published_summary.get("max_date"),
        }

    pre_merge_outcome = run_refresh("before_merge")
    merge_staged(warehouse, read_staged(spark, data_dir))
    return create_small_dataframe(
        spark,
        GATED_REFRESH_OUTCOME_SCHEMA,
        [pre_merge_outcome, run_refresh("after_merge")],
    )
