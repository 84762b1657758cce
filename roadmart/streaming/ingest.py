"""Streaming ingestion: quality-gated deliveries, fact upserts and deduplicated readings."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models.control import NETWORK_FEED
from roadmart.models.feed import get_valid_readings
from roadmart.models.star import fact_observations, lowercase_weather_labels
from roadmart.operators.joins import fits_broadcast, exclude_keys
from roadmart.operators.merge import latest_per_key, anti_join
from roadmart.operators.table_merge import (
    delete_insert_into,
    insert_missing_into,
    upsert_newer_into,
)
from roadmart.plans.group_load import load_deliveries
from roadmart.plans.store import OBSERVATION_KEY
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import written_for_now
from roadmart.sources.csv_folder import CsvFiles
from roadmart.sources.table import Table
from roadmart.streaming.job import StreamJob, build_foreach_batch_writer
from roadmart.streaming.landing import LandingZone

DISTINCT_READING_SCHEMA = """
    station_id bigint, observed_at timestamp_ntz, weather_main string, weather_description string, traffic_volume int
"""


@contextmanager
def _read_complete_deliveries(
    landing: LandingZone, news: DataFrame
) -> Iterator[DataFrame]:
    """Yield all landed rows for the materialized file IDs in `news`.

    If there are too many IDs to broadcast, exclude the other IDs in their range instead to avoid shuffling the rows.
    """
    min_id, max_id = news.agg(F.min("file_id"), F.max("file_id")).first()
    in_range_df = landing.landed().filter(F.col("file_id").between(min_id, max_id))
    if fits_broadcast(news):
        yield in_range_df.join(F.broadcast(news), "file_id")
        return
    with written_for_now(
        anti_join(
            in_range_df.select("file_id").distinct(), news.hint("merge"), ["file_id"]
        )
    ) as excluded_ids:
        yield exclude_keys(in_range_df, excluded_ids, ["file_id"])


def ingest_deliveries(
    landing: LandingZone, warehouse: Warehouse, feed_name: str = NETWORK_FEED
) -> StreamJob:
    """Validate each delivery as it lands, apply the quality gate and load it.

    A delivery can span several files, which may arrive in different micro-batches. The stream therefore only
    identifies deliveries with new data, and each one is read from the landing zone and checked in full. File
    statistics limit that read to their ID range. IDs and load batch IDs are derived from the data, so reloading a
    delivery, on replay or for another of its files, replaces its rows and adds nothing to the ledger.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with written_for_now(
            batch_df.distinct()
        ) as changed_ids, _read_complete_deliveries(landing, changed_ids) as deliveries:
            load_deliveries(
                warehouse, deliveries, f"{feed_name}-stream-{micro_batch_id}", feed_name
            )

    file_ids = landing.stream().select("file_id")
    folder = f"{warehouse.root}/streams/ingest-{feed_name}"
    return StreamJob(
        build_foreach_batch_writer(
            file_ids, folder, process_batch, warehouse.load_tables()
        ),
        warehouse.raw.read,
    )


def ingest_csv_files(
    files: DataFrame, warehouse: Warehouse, feed_name: str = NETWORK_FEED
) -> StreamJob:
    """Ingest a `read_csv_landing` stream like `ingest_deliveries`. Record files with missing columns as unusable."""

    def process_batch(listing: DataFrame, micro_batch_id: int) -> None:
        csv_files = CsvFiles(listing)
        delete_insert_into(warehouse.unusable_files, csv_files.unusable(), ["file_id"])
        load_deliveries(
            warehouse,
            csv_files.rows(),
            f"{feed_name}-files-{micro_batch_id}",
            feed_name,
        )

    folder = f"{warehouse.root}/streams/files-{feed_name}"
    return StreamJob(
        build_foreach_batch_writer(
            files, folder, process_batch, warehouse.load_tables()
        ),
        warehouse.raw.read,
    )


def merge_fact_versions(observations: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert observations into the fact table, keeping the latest by `ingested_at` regardless of arrival order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_for_now(
            fact_observations(
                latest_per_key(batch_df, OBSERVATION_KEY, ["ingested_at"])
            )
        ) as latest_df:
            upsert_newer_into(warehouse.fact, latest_df, OBSERVATION_KEY, "ingested_at")

    folder = f"{warehouse.root}/streams/fact"
    return StreamJob(
        build_foreach_batch_writer(
            observations, folder, process_batch, [warehouse.fact]
        ),
        warehouse.fact.read,
    )


def distinct_readings(feed: DataFrame, folder: str) -> StreamJob:
    """Deduplicate and append valid readings, no matter how late a duplicate arrives.

    The output table serves as the state: each micro-batch is compared with the readings in the same partitions.
    `dropDuplicates` would keep every reading in the state store indefinitely.
    """
    table = Table(
        feed.sparkSession, f"{folder}/readings", DISTINCT_READING_SCHEMA, "observed_at"
    )
    readings = lowercase_weather_labels(get_valid_readings(feed)).select(
        table.read().columns
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_for_now(batch_df.distinct()) as deduplicated_df:
            insert_missing_into(
                table, deduplicated_df, batch_df.columns, same_period=True
            )

    return StreamJob(
        build_foreach_batch_writer(readings, folder, process_batch, [table]), table.read
    )
