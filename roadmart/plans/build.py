"""Build and test the stored models."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models import marts, star
from roadmart.operators.declared_tests import run_checks
from roadmart.operators.joins import estimate_fits_broadcast
from roadmart.operators.merge import rows_newer_than
from roadmart.operators.table_merge import delete_insert_into
from roadmart.plans.store import OBSERVATION_KEY, ids_determine_partitions
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import run_concurrently, create_small_dataframe, written_for_now
from roadmart.sources.table import Table

STAR_MODELS = (star.STAGING, star.FACT, star.DIM_DATE, star.DIM_WEATHER)
MARTS = (marts.HOURLY_MART, marts.WEATHER_MART, marts.CONGESTION_MART)

# Default ingestion watermark, used when the fact table is empty.
MIN_LOAD_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)


def get_fact_delta(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return fact rows for the raw rows ingested after the fact table's latest `ingested_at`.

    Filtering on ingestion time rather than event time ensures that backfilled readings are picked up.
    """
    return star.fact_observations(
        rows_newer_than(raw_df, fact_df, "ingested_at", F.lit(MIN_LOAD_TIMESTAMP))
    )


def _merge_delta(fact_table: Table, delta_df: DataFrame, same_period: bool) -> None:
    """Materialize the delta and merge it. A potentially large delta is staged in a draft to avoid writing it twice."""
    if estimate_fits_broadcast(delta_df):
        with written_for_now(delta_df) as materialized_df:
            if not materialized_df.isEmpty():
                delete_insert_into(
                    fact_table,
                    materialized_df,
                    OBSERVATION_KEY,
                    same_period,
                    gather=False,
                )
        return
    with fact_table.draft() as draft:
        draft.overwrite(delta_df, gather=False)
        if draft.parts():
            delete_insert_into(
                fact_table, draft, OBSERVATION_KEY, same_period, gather=False
            )


def build_fact(warehouse: Warehouse, full: bool = False) -> None:
    """Build the fact table incrementally with delete+insert, or fully refresh it on the first or a `full` build.

    A full refresh also runs if the raw table was replaced since the last build.
    """
    raw_df = warehouse.raw.read()
    raw_generation = warehouse.raw.stored_notes().get("filling")
    built_from = warehouse.fact.stored_notes().get("built_from")
    fact_table = warehouse.fact.with_notes(built_from=raw_generation)
    if full or not fact_table.exists() or built_from not in (None, raw_generation):
        fact_table.overwrite(star.fact_observations(raw_df), gather=False)
        return
    _merge_delta(
        fact_table,
        get_fact_delta(raw_df, fact_table.read()),
        same_period=built_from == raw_generation
        and ids_determine_partitions(warehouse),
    )


def build_dimensions(warehouse: Warehouse) -> None:
    """Rebuild both dimensions from one scan of the raw table."""
    staging_df = warehouse.read(star.STAGING)
    with written_for_now(
        staging_df.select("observation_date", *star.WEATHER_LABELS).distinct()
    ) as distinct_df:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dim_date.overwrite(star.dim_date(distinct_df)),
            lambda: warehouse.dim_weather.overwrite(star.dim_weather(distinct_df)),
        )


def build_marts(
    warehouse: Warehouse, totals_df: DataFrame, weather_mart_df: DataFrame
) -> None:
    """Write the weather mart, and build the other two marts from materialized `compute_all_mart_totals` output."""
    hourly_df = marts.compute_hourly_metrics(
        marts.select_mart_totals(marts.HOURLY_MART, totals_df)
    )
    congestion_df = marts.compute_congestion_metrics(
        marts.select_mart_totals(marts.CONGESTION_MART, totals_df)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.hourly_mart.overwrite(hourly_df.coalesce(1)),
        lambda: warehouse.weather_mart.overwrite(weather_mart_df),
        lambda: warehouse.congestion_mart.overwrite(congestion_df.coalesce(1)),
    )


@contextmanager
def built_models(warehouse: Warehouse, full: bool = False) -> Iterator[DataFrame]:
    """Like `build_models`, but yield the `compute_all_mart_totals` output so reports need not rescan the fact table."""
    run_concurrently(
        warehouse.spark,
        lambda: build_fact(warehouse, full),
        lambda: build_dimensions(warehouse),
    )
    with written_for_now(
        marts.compute_all_mart_totals(warehouse.fact.read())
    ) as totals_df:
        weather_totals_df = marts.select_mart_totals(marts.WEATHER_MART, totals_df)
        build_marts(
            warehouse,
            totals_df,
            marts.mart_weather_impact(weather_totals_df, warehouse.dim_weather.read()),
        )
        warehouse.register_views(*STAR_MODELS, *MARTS)
        yield totals_df


def build_models(warehouse: Warehouse, full: bool = False) -> None:
    """Build the star schema and the marts, and register each model as a SQL view."""
    with built_models(warehouse, full):
        pass


def run_model_tests(warehouse: Warehouse) -> list[dict]:
    """Run the declared tests on the stored models, write the results and a summary, and return the results."""
    spark = warehouse.spark
    results_df = run_checks(
        {name: warehouse.read(name) for name in STAR_MODELS},
        star.MODEL_TESTS,
        stored=True,
    )
    results = [row.asDict() for row in results_df.collect()]
    passed_count = sum(result["status"] == "pass" for result in results)
    summary = {
        "executed": len(results),
        "passed": passed_count,
        "failed": len(results) - passed_count,
    }
    run_concurrently(
        spark,
        lambda: warehouse.test_results.overwrite(
            create_small_dataframe(spark, results_df.schema, results).coalesce(1)
        ),
        lambda: warehouse.test_summary.overwrite(
            create_small_dataframe(
                spark, "executed int, passed int, failed int", [summary]
            )
        ),
    )
    return results
