"""Integration tests for loads and refreshes against an on-disk warehouse."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadmart.models import marts, star
from roadmart.models.feed import FeedDialect, get_valid_readings
from roadmart.operators import gate
from roadmart.operators.table_merge import MatchedRows
from roadmart.plans import build, congestion_upkeep, refresh, store
from roadmart.plans.group_load import load_stations
from roadmart.plans.load import STEPS, LoadOptions, load, read_watermark
from roadmart.plans.load_report import LoadRejectedError
from roadmart.plans.saved_reports import write_reports
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import get_shared_folder, create_small_dataframe
from roadmart.sources.schemas import (
    FEED_ROWS_SCHEMA,
    WATERMARKS_SCHEMA,
    OBSERVATIONS_SCHEMA,
)
from tests.compare import assert_rows, list_data_files, collect_records
from tests.made_up import (
    MONDAY,
    DEFAULT_TIMESTAMP,
    make_csv_text,
    make_feed_row,
    hours,
    observation,
)
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings


def make_hourly_rows(count: int, **overrides) -> list[dict]:
    return [
        make_feed_row(hour, MONDAY + hours(hour), **overrides) for hour in range(count)
    ]


def list_warehouse_files(warehouse: Warehouse) -> dict[str, set[str]]:
    return {name: list_data_files(table) for name, table in warehouse.tables.items()}


def assert_fact_is_current(warehouse: Warehouse) -> None:
    assert_rows(
        warehouse.fact.read(),
        [
            row.values()
            for row in collect_records(star.fact_observations(warehouse.raw.read()))
        ],
    )


def test_feed_load_lifecycle(spark, warehouse):
    rows = make_hourly_rows(72)

    def run_load(**options) -> tuple[int, int, int]:
        report = load(
            warehouse,
            create_small_dataframe(spark, FEED_ROWS_SCHEMA, rows),
            LoadOptions(**options),
        )
        return report.window_rows, report.updated_rows, report.warehouse_raw_rows

    assert run_load() == (72, 0, 72)
    assert run_load(batch_id="again") == (25, 25, 72)
    assert warehouse.raw.read().filter("batch_id = 'again'").count() == 25

    rows = make_hourly_rows(96)
    assert run_load() == (49, 25, 96)
    build.build_fact(warehouse)

    rows.append(make_feed_row(96, MONDAY + hours(5)))
    assert run_load() == (25, 25, 96)
    assert run_load(start_at=MONDAY, end_at=MONDAY + hours(23)) == (25, 24, 97)

    rows[95]["traffic_volume"] = "17"
    assert run_load() == (25, 24, 98)
    build.build_fact(warehouse)
    assert_fact_is_current(warehouse)

    files_before = list_warehouse_files(warehouse)
    rows.append(make_feed_row(97, MONDAY + hours(96), rain_1h="-1"))
    with pytest.raises(LoadRejectedError, match=gate.RATE_CHECK) as exc_info:
        run_load(batch_id="faulty")
    assert exc_info.value.report.rejection_rate == 0.038462
    assert warehouse.quarantine.read("faulty").count() == 1
    with pytest.raises(LoadRejectedError, match="empty"):
        run_load(start_at=datetime(2025, 1, 1), batch_id="vacant")
    assert warehouse.quarantine.read("vacant") is None
    assert list_warehouse_files(warehouse) == files_before

    assert run_load(full_refresh=True, end_at=MONDAY + hours(23)) == (25, 0, 25)
    assert read_watermark(warehouse) == MONDAY + hours(95)
    run_modes_df = warehouse.sql(
        "SELECT run_mode, count(*) FROM raw.pipeline_runs JOIN data_quality_results USING (batch_id) GROUP BY 1"
    )
    assert_rows(run_modes_df, [("incremental", 18), ("full_refresh", 3)])


@pytest.mark.parametrize("last_step", STEPS)
def test_retry_of_interrupted_load_is_idempotent(spark, warehouse, last_step):
    def interrupt(step: str) -> None:
        if step == last_step:
            raise InterruptedError

    warehouse.raw.overwrite(
        create_small_dataframe(spark, OBSERVATIONS_SCHEMA, [observation("old")])
    )
    feed = create_small_dataframe(
        spark,
        FEED_ROWS_SCHEMA,
        [*make_hourly_rows(200), make_feed_row(200, temp="mild")],
    )
    with pytest.raises(InterruptedError):
        load(warehouse, feed, LoadOptions(batch_id="daily"), interrupt)
    assert warehouse.raw.read().filter("observation_id = 'old'").count() == 1
    assert (read_watermark(warehouse) is not None) == (last_step == "mark")

    load(Warehouse(spark, warehouse.root), feed, LoadOptions(batch_id="daily"))
    assert_rows(
        warehouse.raw.read().groupBy("batch_id").count(),
        [("earlier", 1), ("daily", 200)],
    )
    assert_rows(
        warehouse.runs.read().select("batch_id", "accepted_rows", "rejected_rows"),
        [("daily", 200, 1)],
    )
    assert_rows(
        warehouse.checks.read().select(F.col("check_value").cast("double")),
        [(0.004975,), (200.0,), (200.0,)],
    )
    assert (
        warehouse.quarantine.read("daily").count()
        == warehouse.load_summaries.read().count()
        == 1
    )
    assert read_watermark(warehouse) == MONDAY + hours(199)


def test_ingestion_timestamps_increase_despite_clock_skew(spark, warehouse):
    future_row = observation("old", ingested_at=datetime(2200, 1, 1, tzinfo=UTC))
    warehouse.raw.overwrite(
        create_small_dataframe(spark, OBSERVATIONS_SCHEMA, [future_row])
    )
    for count in (2, 3):
        build.build_fact(warehouse)
        load(
            warehouse,
            create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(count)),
        )
    build.build_fact(warehouse)
    assert_fact_is_current(warehouse)


def test_quarantine_preserves_raw_text_and_isolates_batches(spark, warehouse):
    text = ' a "quoted", back\\slashed\nlabel\t'
    feed = create_small_dataframe(
        spark,
        FEED_ROWS_SCHEMA,
        [
            *make_hourly_rows(3),
            make_feed_row(3, temp=" mild", weather_description=text),
        ],
    )
    for batch_id in ("../one", "two"):
        with suppress(LoadRejectedError):
            load(
                warehouse,
                feed.withColumn("logger.note", F.lit("low battery")),
                LoadOptions(batch_id=batch_id),
            )
    load(warehouse, feed.filter("source_row_number < 3"), LoadOptions(batch_id="two"))

    assert warehouse.quarantine.read("two").count() == 0
    quarantined_df = warehouse.quarantine.read("../one").select(
        "temp", "parsed_temp_kelvin", "weather_description"
    )
    assert_rows(quarantined_df, [(" mild", None, text)])
    folder = Path(warehouse.quarantine.folder("../one"))
    assert folder.parent == Path(warehouse.quarantine.path)
    assert "low battery" in next(folder.glob("*.csv")).read_text()


def test_failed_station_does_not_block_other_stations(spark, warehouse):
    future_watermark = {
        "feed_name": "far",
        "station_id": 3,
        "last_event_at": datetime(2030, 1, 1),
        "updated_at": DEFAULT_TIMESTAMP,
    }
    warehouse.marks.overwrite(
        create_small_dataframe(
            spark,
            WATERMARKS_SCHEMA,
            [
                future_watermark,
                {"feed_name": "network", "updated_at": DEFAULT_TIMESTAMP},
            ],
        )
    )
    rows = [
        row
        for station in (1, 2, 3)
        for row in make_hourly_rows(5, station_id=station, file_id=station)
    ]
    feed = create_small_dataframe(
        spark,
        FEED_ROWS_SCHEMA,
        [*rows, make_feed_row(5, station_id=2, file_id=2, date_time="soon")],
    )
    for _ in range(2):
        results = load_stations(warehouse, feed, "night")
        assert_rows(
            results.select("station_id", "status"),
            [(1, "success"), (2, "gate_failed"), (3, "empty")],
        )
    assert_rows(warehouse.raw.read().groupBy("batch_id").count(), [("night-1", 5)])
    assert (warehouse.runs.read().count(), warehouse.checks.read().count()) == (1, 3)
    assert_rows(warehouse.quarantine.read("night").select("station_id"), [(2,)])
    assert_rows(
        warehouse.marks.read().select(
            "feed_name", "last_event_at", F.col("updated_at") > DEFAULT_TIMESTAMP
        ),
        [
            ("network", None, False),
            ("far", datetime(2030, 1, 1), False),
            ("station-1", MONDAY + hours(4), True),
        ],
    )


def test_refresh_stops_on_failed_step_and_can_be_retried(spark, warehouse, monkeypatch):
    def fail(*_):
        raise InterruptedError

    def get_reported_count() -> int:
        return warehouse.run_summary.read().first()["observations"]

    assert (
        refresh.refresh(
            warehouse,
            create_small_dataframe(
                spark, FEED_ROWS_SCHEMA, [make_feed_row(temp="mild")]
            ),
        ).status
        == "empty"
    )
    assert not Path(warehouse.root).exists()

    feed = create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(48))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "build_marts", fail)
        refresh.refresh(warehouse, feed)
    assert not warehouse.test_results.exists() and not warehouse.dashboard.exists()
    assert refresh.refresh(warehouse, feed).tests_passed == 15
    assert get_reported_count() == 48 and warehouse.gauges.read().count() == 5
    assert_fact_is_current(warehouse)

    colliding_rows = [
        observation(1, weather_main="a|b", weather_description="c"),
        observation(2, weather_main="a", weather_description="b|c"),
    ]
    store.merge_staged(
        warehouse, create_small_dataframe(spark, OBSERVATIONS_SCHEMA, colliding_rows)
    )
    assert refresh.refresh_models(warehouse, full=True).status == refresh.TESTS_FAILED
    assert_rows(warehouse.test_summary.read(), [(15, 14, 1)])
    assert get_reported_count() == 48

    refresh.refresh(
        warehouse, feed, LoadOptions(full_refresh=True, end_at=MONDAY + hours(9))
    )
    assert get_reported_count() == 10
    for name, table in warehouse.tables.items():
        if table.exists():
            assert Counter(
                map(str, spark.read.parquet(table.path).collect())
            ) == Counter(map(str, warehouse.read(name).collect()))


def test_incremental_mart_matches_rebuild_after_updates_and_failures(
    spark, warehouse, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    def merge_and_verify(*rows: dict) -> None:
        congestion_upkeep.merge_and_update_mart(
            warehouse, create_small_dataframe(spark, OBSERVATIONS_SCHEMA, rows)
        )
        rebuilt_df = marts.mart_congestion_profile(
            star.fact_observations(warehouse.raw.read())
        )
        assert_rows(warehouse.congestion_mart.read(), rebuilt_df.collect())

    merge_and_verify(
        observation("peak", volume=9000),
        observation("usual"),
        observation("alone", MONDAY),
    )
    for _ in range(2):
        merge_and_verify(
            observation("peak", volume=10), observation("alone", datetime(2023, 6, 3))
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MatchedRows, "replace_with", fail)
        merge_and_verify(observation("never stored"))
    load(
        warehouse, create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(3))
    )
    merge_and_verify(observation("usual", volume=1))


def test_report_row_numbers_are_consecutive_across_partitions_and_files(
    spark, tmp_path
):
    statements = {
        "descending": "SELECT id FROM range(0, 900, 1, 4) ORDER BY id % 7, id DESC"
    }
    with settings(spark, MANY_PARTITIONS | {"spark.sql.files.maxRecordsPerFile": "15"}):
        report = write_reports(spark, str(tmp_path), statements)["descending"]
        assert len(report.inputFiles()) > 23
        assert_rows(
            report,
            enumerate(
                sorted(range(900), key=lambda number: (number % 7, -number)), start=1
            ),
        )


def test_rejected_or_interrupted_load_leaves_raw_layer_unchanged(spark, warehouse):
    def interrupt(_: str) -> None:
        raise InterruptedError

    def list_paths() -> set[Path]:
        return {
            *Path(warehouse.root, "raw").rglob("*"),
            *Path(get_shared_folder(spark)).glob("roadmart/*"),
        }

    load(
        warehouse,
        create_small_dataframe(
            spark,
            FEED_ROWS_SCHEMA,
            [*make_hourly_rows(200), make_feed_row(200, temp="mild")],
        ),
    )
    paths_before = list_paths()
    mixed_rows = [make_feed_row(0), make_feed_row(1, temp="mild")]
    for rows, on_step in (
        ([], interrupt),
        (mixed_rows[1:], interrupt),
        (mixed_rows, print),
        (mixed_rows, interrupt),
        (mixed_rows[:1], interrupt),
    ):
        with pytest.raises((LoadRejectedError, InterruptedError)):
            load(
                warehouse,
                create_small_dataframe(spark, FEED_ROWS_SCHEMA, rows),
                LoadOptions(start_at=MONDAY),
                on_step,
            )
        assert list_paths() == paths_before


def test_business_key_deduplicates_reading_and_correction_in_same_folder(
    spark, warehouse, tmp_path
):
    def write_and_load(filename: str, rows: list[dict]) -> int:
        (tmp_path / "csv").mkdir(exist_ok=True)
        (tmp_path / "csv" / filename).write_text(make_csv_text(rows))
        options = LoadOptions(dialect=FeedDialect(("station_id", "observed_at")))
        return load(
            warehouse,
            refresh.read_usable_feed(warehouse, str(tmp_path / "csv")),
            options,
        ).source_rows

    assert write_and_load("7_1.csv", make_hourly_rows(3)) == 3
    assert (
        write_and_load(
            "7_2.csv", [make_feed_row(at=MONDAY + hours(2), traffic_volume="17")]
        )
        == 4
    )
    assert_rows(
        warehouse.raw.read().select("source_row_number", "traffic_volume"),
        [(0, 4200), (1, 4200), (2, 17)],
    )


def test_correction_is_upserted_by_business_key(spark, warehouse):
    options = LoadOptions(
        dialect=FeedDialect(("station_id", "observed_at"), time_format="dd.MM.yyyy HH")
    )
    for file_id, volume in enumerate(["4200", "17"]):
        row = make_feed_row(
            3 + 6 * file_id,
            file_id=file_id,
            date_time="01.01.2024 08",
            traffic_volume=volume,
        )
        load(warehouse, create_small_dataframe(spark, FEED_ROWS_SCHEMA, [row]), options)
    stored_df = warehouse.raw.read().select(
        "observed_at", "traffic_volume", "source_row_number"
    )
    assert_rows(stored_df, [(MONDAY + hours(8), 17, 3)])
    with pytest.raises(ValueError, match="observed_at"):
        FeedDialect(("station_id",))


def test_fact_table_has_no_stale_rows_after_full_refresh(spark, warehouse):
    for count, options in ((5, LoadOptions()), (2, LoadOptions(full_refresh=True))):
        load(
            warehouse,
            create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(count)),
            options,
        )
        build.build_fact(warehouse)
        assert warehouse.fact.read().count() == count


def test_sql_resolves_qualified_and_unqualified_table_names(spark, warehouse):
    warehouse.raw.overwrite(
        create_small_dataframe(spark, OBSERVATIONS_SCHEMA, [observation("a")])
    )
    statement = """
        -- There's no dashboard yet.
        SELECT raw.traffic_volume, traffic_state AS dashboard, 'it\\'s raw.pipeline_runs, not analytics.dim_date'
        FROM RAW.traffic_observations raw JOIN staging.stg_traffic_observations USING (observation_id)
    """
    assert_rows(
        warehouse.sql(statement),
        [(4200, "heavy", "it's raw.pipeline_runs, not analytics.dim_date")],
    )


def test_new_station_does_not_overwrite_watermark_of_feed_with_same_name(
    spark, warehouse
):
    existing_watermark = {
        "feed_name": "station-7",
        "last_event_at": datetime(2030, 1, 1),
        "updated_at": DEFAULT_TIMESTAMP,
    }
    warehouse.marks.overwrite(
        create_small_dataframe(spark, WATERMARKS_SCHEMA, [existing_watermark])
    )
    load_stations(
        warehouse, create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(1))
    )
    watermarks_df = warehouse.marks.read().select("station_id", "last_event_at")
    assert_rows(watermarks_df, [(None, datetime(2030, 1, 1)), (7, MONDAY)])


def test_load_matches_externally_written_ids_regardless_of_event_time(spark, warehouse):
    feed = create_small_dataframe(spark, FEED_ROWS_SCHEMA, make_hourly_rows(3))
    ids = [
        row["observation_id"]
        for row in get_valid_readings(feed).orderBy("source_row_number").collect()
    ]
    event_times = [datetime(2022, 3, 1), datetime(2022, 9, 1), MONDAY]
    warehouse.raw.overwrite(
        create_small_dataframe(
            spark,
            OBSERVATIONS_SCHEMA,
            [observation("other"), *map(observation, ids, event_times)],
        )
    )
    for row_number in range(3):
        build.build_fact(warehouse)
        report = load(warehouse, feed.filter(F.col("source_row_number") == row_number))
        assert (report.updated_rows, report.warehouse_raw_rows) == (1, 4)
    assert report.warehouse_min_at == MONDAY
    build.build_fact(warehouse)
    assert_fact_is_current(warehouse)


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_load_upserts_with_or_without_broadcast_and_advances_only_own_watermark(
    spark, warehouse, session
):
    initial_watermarks = [
        (name, 7, MONDAY, "earlier", DEFAULT_TIMESTAMP)
        for name in ("own", "other", None)
    ]
    warehouse.marks.overwrite(
        spark.createDataFrame(initial_watermarks, WATERMARKS_SCHEMA)
    )
    with settings(spark, session):
        for batch_id, count in (("first", 30), ("second", 40)):
            feed = create_small_dataframe(
                spark, FEED_ROWS_SCHEMA, make_hourly_rows(count)
            )
            report = load(
                warehouse, feed, LoadOptions(batch_id=batch_id, feed_name="own")
            )
    assert (report.inserted_rows, report.updated_rows) == (10, 25)
    assert_rows(
        warehouse.raw.read().groupBy("batch_id").count(), [("first", 5), ("second", 35)]
    )
    watermarks_df = warehouse.marks.read().drop("updated_at")
    assert_rows(
        watermarks_df,
        [
            ("own", 7, MONDAY + hours(39), "second"),
            *[watermark[:-1] for watermark in initial_watermarks[1:]],
        ],
    )
