"""End-to-end refresh: load, build models, run tests and publish reports. A failure skips the downstream steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models.reports import (
    build_dashboard_panels,
    headline_kpis_from_hourly_totals,
    hourly_totals_from_mart_totals,
    build_ingestion_gauges,
)
from roadmart.operators.gate import SUCCESS
from roadmart.plans.acquire import acquire
from roadmart.plans.build import built_models, run_model_tests
from roadmart.plans.load import LoadOptions, load
from roadmart.plans.load_report import LoadRejectedError, LoadReport
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import run_concurrently
from roadmart.sources.csv_folder import CsvFiles

TESTS_FAILED = "tests_failed"


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of a refresh. `status` is `empty` or `gate_failed` (from the load), `tests_failed` or `success`."""

    status: str
    load: LoadReport | None = None
    tests_passed: int | None = None
    tests_failed: int | None = None


def publish_dashboard(
    warehouse: Warehouse, totals: DataFrame, weather_mart: DataFrame
) -> None:
    """Overwrite the dashboard panels and run summary from the materialized output of `compute_all_mart_totals`."""
    hourly_totals = hourly_totals_from_mart_totals(totals)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dashboard.overwrite(
            build_dashboard_panels(hourly_totals, weather_mart)
        ),
        lambda: warehouse.run_summary.overwrite(
            headline_kpis_from_hourly_totals(hourly_totals)
        ),
    )


def refresh_models(
    warehouse: Warehouse, full: bool = False, load_report: LoadReport | None = None
) -> RefreshReport:
    """Build and test the models, and publish the reports only if every test passes."""
    with built_models(warehouse, full) as totals:
        statuses = [result["status"] for result in run_model_tests(warehouse)]
        passed = statuses.count("pass")
        failed = statuses.count("fail")
        if failed:
            return RefreshReport(TESTS_FAILED, load_report, passed, failed)

        publish_actions = [
            lambda: publish_dashboard(warehouse, totals, warehouse.weather_mart.read())
        ]
        if load_report is not None:
            run_df = load_report.to_frame(warehouse.spark)
            publish_actions.append(
                lambda: warehouse.gauges.overwrite(
                    build_ingestion_gauges(run_df, "feed_name")
                )
            )
        run_concurrently(warehouse.spark, *publish_actions)
    return RefreshReport(SUCCESS, load_report, passed, failed)


def refresh(
    warehouse: Warehouse, feed: DataFrame, options: LoadOptions = LoadOptions()
) -> RefreshReport:
    """Load a feed, then refresh the models and reports. Safe to rerun after any failure.

    A full refresh of the raw table also rebuilds the fact table, so that it retains no stale rows.
    """
    try:
        load_report = load(warehouse, feed, options)
    except LoadRejectedError as error:
        return RefreshReport(error.report.status, error.report)
    return refresh_models(warehouse, options.full_refresh, load_report)


def read_usable_feed(
    warehouse: Warehouse, csv_path: str, expected: DataFrame | None = None
) -> DataFrame:
    """Read the feed from a folder of CSV files, recording files with missing columns as unusable."""
    files = CsvFiles.at(warehouse.spark, csv_path)
    warehouse.unusable_files.overwrite(files.unusable(expected))
    return files.rows()


def read_archived_feed(
    warehouse: Warehouse,
    landing_folder: str,
    deliveries: DataFrame | None = None,
    force_unpack: bool = False,
) -> DataFrame:
    """Acquire the archives in the landing folder, then read the feed from all unpacked files."""
    unpacked = acquire(warehouse, landing_folder, deliveries, force_unpack).filter(
        F.col("output_sha256").isNotNull()
    )
    return read_usable_feed(warehouse, warehouse.unpacked_folder, unpacked)


def refresh_from_archives(
    warehouse: Warehouse,
    landing_folder: str,
    options: LoadOptions = LoadOptions(),
    deliveries: DataFrame | None = None,
    force_unpack: bool = False,
) -> RefreshReport:
    """Unpack the archives in the landing folder and refresh from all unpacked files, skipping unusable ones."""
    return refresh(
        warehouse,
        read_archived_feed(warehouse, landing_folder, deliveries, force_unpack),
        options,
    )
