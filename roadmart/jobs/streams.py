"""Jobs that read a dataset as a streaming landing zone and process all available data.

`spark.roadmart.stream.maxBytes` limits the micro-batch size. It does not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.jobs.workspace import create_empty_warehouse, read_raw
from roadmart.models.star import fact_observations
from roadmart.plans.group_load import file_id_from_batch_id
from roadmart.runtime import new_work_folder
from roadmart.sources.datasets import DATASETS
from roadmart.streaming import alerts, ingest, sessions, summaries
from roadmart.streaming.job import StreamJob
from roadmart.streaming.landing import LandingZone
from roadmart.streaming.run_checks import match_runs_and_checks

MAX_BYTES_SETTING = "spark.roadmart.stream.maxBytes"
DEFAULT_MAX_BYTES = 1 << 40


def _create_landing(spark: SparkSession, data_dir: str, dataset: str) -> LandingZone:
    # A streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{data_dir}/{{{dataset}.parquet}}"
    return LandingZone(
        spark,
        pattern,
        DATASETS[dataset],
        int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))),
    )


def _read_stream(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return _create_landing(spark, data_dir, dataset).stream()


def _run_to_completion(job: StreamJob) -> DataFrame:
    job.catch_up()
    return job.result()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming file through the quality gate and return the raw table with source file IDs."""
    raw_df = _run_to_completion(
        ingest.ingest_deliveries(
            _create_landing(spark, data_dir, "feed_rows"), create_empty_warehouse(spark)
        )
    )
    lineage_columns = file_id_from_batch_id(), "source_row_number"
    return raw_df.select(
        "observation_id",
        *lineage_columns,
        "station_id",
        "observed_at",
        "weather_main",
        "traffic_volume",
    )


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows into the fact table, keeping the latest version of each ID."""
    warehouse = create_empty_warehouse(spark)
    warehouse.fact.overwrite(fact_observations(read_raw(spark, data_dir)), gather=False)
    fact_df = _run_to_completion(
        ingest.merge_fact_versions(
            _read_stream(spark, data_dir, "staged_observations"), warehouse
        )
    )
    return fact_df.select(
        "observation_id",
        "station_id",
        "observed_at",
        "weather_key",
        "traffic_volume",
        "traffic_state",
        "batch_id",
    )


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings across redelivered files and rows."""
    feed_df = _read_stream(spark, data_dir, "feed_rows")
    return _run_to_completion(
        ingest.distinct_readings(feed_df, new_work_folder(spark, "distinct_readings"))
    )


def stream_weather_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weather mart directly from the feed."""
    return _run_to_completion(
        summaries.weather_mart(
            _read_stream(spark, data_dir, "feed_rows"),
            new_work_folder(spark, "weather_mart"),
        )
    )


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's daily traffic metrics as observations arrive."""
    observations_df = _read_stream(spark, data_dir, "raw_observations")
    daily_df = _run_to_completion(
        summaries.daily_volume(observations_df, new_work_folder(spark, "daily_volume"))
    )
    metric_columns = (
        "observation_count",
        "avg_traffic_volume",
        "peak_traffic_volume",
        "heavy_rows",
    )
    return daily_df.select("station_id", "observation_date", *metric_columns)


def stream_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's heavy-traffic observations as they arrive."""
    observations_df = _read_stream(spark, data_dir, "raw_observations")
    return _run_to_completion(
        sessions.heavy_sessions(
            observations_df, new_work_folder(spark, "heavy_sessions")
        )
    )


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day sliding windows in which a station's rejection rate is at least 1%."""
    feed_df = _read_stream(spark, data_dir, "feed_rows")
    return _run_to_completion(
        alerts.rejection_alerts(feed_df, new_work_folder(spark, "rejection_alerts"))
    )


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming readings whose volume is below half of their station's baseline."""
    feed_df = _read_stream(spark, data_dir, "feed_rows")
    return _run_to_completion(
        alerts.build_baseline_alerts_job(
            feed_df,
            read_raw(spark, data_dir),
            new_work_folder(spark, "baseline_alerts"),
        )
    )


def stream_run_check_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each load attempt to the check results recorded within the following two minutes."""
    log_streams = _read_stream(spark, data_dir, "run_records"), _read_stream(
        spark, data_dir, "check_records"
    )
    return _run_to_completion(
        match_runs_and_checks(*log_streams, new_work_folder(spark, "run_checks"))
    )
