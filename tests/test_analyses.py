"""Boundary tests for the analyses, using small synthetic inputs and hand-calculated expected rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from roadmart.analysis import feed_health, hourly, impact, lateness, outliers
from roadmart.models import marts, star
from roadmart.runtime import create_small_dataframe
from roadmart.sources.schemas import (
    FEED_ROWS_SCHEMA,
    WATERMARKS_SCHEMA,
    OBSERVATIONS_SCHEMA,
)
from tests.compare import assert_rows
from tests.made_up import MONDAY, DEFAULT_TIMESTAMP, make_feed_row, hours, observation

SECOND = timedelta(seconds=1)


def at(hour: float) -> datetime:
    return MONDAY + hours(hour)


def make_reading(hour: float, volume: int, **changes) -> dict:
    return observation(f"{hour}-{volume}", at(hour), volume, **changes)


@pytest.fixture
def raw(spark):
    return lambda *rows: create_small_dataframe(spark, OBSERVATIONS_SCHEMA, rows)


@pytest.fixture
def feed(spark):
    return lambda *rows: create_small_dataframe(spark, FEED_ROWS_SCHEMA, rows)


def test_current_reading_is_latest_by_ingestion_time_then_row_number(raw):
    raw_df = raw(
        make_reading(
            0, 10, source_row_number=9, ingested_at=DEFAULT_TIMESTAMP - SECOND
        ),
        make_reading(0.5, 20, source_row_number=2, weather_main="FOG"),
        make_reading(0.99, 30, source_row_number=1),
        make_reading(1, 40),
        make_reading(1.5, 40),
    )
    expected = [
        (7, at(0), "0.5-20", 20, 3, True, "cloudy,fog"),
        (7, at(1), "1.5-40", 40, 2, False, "cloudy"),
    ]
    assert_rows(hourly.current_readings(raw_df), expected)


def test_coverage_counts_missing_hours_between_readings(raw):
    raw_df = raw(
        *[make_reading(hour, 1) for hour in (0, 0.5, 1, 3, 9)],
        make_reading(4, 1, station_id=8),
    )
    assert_rows(
        hourly.compute_station_coverage(raw_df),
        [(7, 5, at(0), at(9), 4, 6, 2, 5), (8, 1, at(4), at(4), 1, 0, 0, 0)],
    )


def test_interpolates_only_gaps_up_to_six_hours(raw):
    filled_rows = [(7, at(hour), 100.0 + 10 * hour, 0 < hour < 7) for hour in range(8)]
    result_df = hourly.hourly_gap_fill(
        raw(make_reading(0, 100), make_reading(7, 170), make_reading(15, 5))
    )
    assert_rows(result_df, [*filled_rows, (7, at(15), 5.0, False)])


def test_congestion_episode_ends_on_low_volume_or_gap_but_spans_midnight(raw):
    raw_df = raw(
        make_reading(23, 4000),
        make_reading(24, 5000),
        make_reading(25, 3999),
        make_reading(26, 4001),
        make_reading(28, 4002),
    )
    assert_rows(
        hourly.congestion_episodes(raw_df),
        [
            (7, at(23), at(24), 2, 9000, 5000),
            (7, at(26), at(26), 1, 4001, 4001),
            (7, at(28), at(28), 1, 4002, 4002),
        ],
    )


def test_rolling_means_exclude_readings_exactly_one_day_or_week_earlier(raw):
    raw_df = raw(
        make_reading(0, 10),
        make_reading(23, 20),
        make_reading(24, 60),
        make_reading(167, 30),
        make_reading(168, 50),
    )
    assert_rows(
        hourly.rolling_volume(raw_df).drop("station_id", "traffic_volume"),
        [
            (at(0), 10.0, 10.0, 1, None),
            (at(23), 15.0, 15.0, 2, None),
            (at(24), 40.0, 30.0, 3, None),
            (at(167), 30.0, 30.0, 4, None),
            (at(168), 40.0, 40.0, 4, 10),
        ],
    )


def test_peak_hours_are_ranked_per_year_with_ties_broken_by_earliest_hour(raw):
    raw_df = raw(
        make_reading(-1, 0),
        make_reading(0, 20),
        make_reading(1, 60),
        make_reading(2, 20),
    )
    assert_rows(
        hourly.station_peak_hours(raw_df, hours=2),
        [
            (7, 2023, 1, at(-1), 0, None),
            (7, 2024, 1, at(1), 60, 0.6),
            (7, 2024, 2, at(0), 20, 0.2),
        ],
    )


def test_sensor_faults_are_detected_only_beyond_thresholds(raw):
    stuck_rows = [make_reading(hour, 5) for hour in (0, 1, 2, 3, 5, 6, 7)]
    low_temp_rows = [
        make_reading(10, 1, temp_kelvin=200.0),
        make_reading(11, 2, temp_kelvin=199.9),
        make_reading(12, 3, temp_kelvin=0.0),
    ]
    high_rain_rows = [
        make_reading(20, 1, rain_1h=300.0),
        make_reading(21, 2, rain_1h=300.1),
    ]
    assert_rows(
        hourly.sensor_faults(raw(*stuck_rows, *low_temp_rows, *high_rain_rows)).drop(
            "station_id"
        ),
        [
            ("stuck_counter", at(0), at(3), 4),
            ("dead_thermometer", at(11), at(12), 2),
            ("absurd_rain", at(21), at(21), 1),
        ],
    )


def test_single_holiday_label_applies_to_all_stations_and_hours_of_date(raw):
    raw_df = raw(
        make_reading(0, 999, holiday="Kite Day", station_id=8),
        make_reading(8, 100),
        make_reading(8 + 168, 300),
        make_reading(8 + 336, 500),
        make_reading(8 + 24, 7000),
        make_reading(50, 1, holiday="Lone Day"),
    )
    assert_rows(
        impact.compute_holiday_impact(raw_df),
        [("Kite Day", 1, 1, 100.0, 400.0), ("Lone Day", 1, 0, None, None)],
    )


def test_weather_impact_uses_baseline_from_matching_time_slots(raw):
    night_rows = make_reading(2, 50, weather_main="Fog"), make_reading(26, 150)
    raw_df = raw(
        *night_rows,
        make_reading(8, 5000),
        make_reading(2 + 120, 10, weather_main="FOG"),
    )
    assert_rows(
        impact.compute_adjusted_weather_impact(raw_df),
        [
            ("fog", 2, 1, 30.0, 55.0, 30 / 55),
            ("cloudy", 2, 1, 2575.0, 2550.0, 2575 / 2550),
        ],
    )


def test_anomaly_requires_over_five_deviations_and_eight_readings_per_slot(raw):
    volumes = [74, 95, 96, 100, 100, 104, 105, 125, 126]
    large_slot_rows = [
        make_reading(168 * week, volume) for week, volume in enumerate(volumes)
    ]
    small_slot_rows = [
        make_reading(168 * week + 1, volume)
        for week, volume in enumerate([99, 100, 100, 101, 102, 103, 9000])
    ]
    anomalies_df = outliers.volume_anomalies(
        raw(*large_slot_rows, *small_slot_rows)
    ).drop("observation_id", "station_id", "observed_at")
    assert_rows(anomalies_df, [(74, 100.0, 5.0, "low"), (126, 100.0, 5.0, "high")])


def test_level_shift_requires_fourteen_days_and_five_on_each_side(raw):
    def make_weekly_readings(station_id: int, volumes: list[int]) -> list[dict]:
        return [
            make_reading(168 * week, volume, station_id=station_id)
            for week, volume in enumerate(volumes)
        ]

    raw_df = raw(
        *make_weekly_readings(1, [300] * 7 + [100] * 7),
        *make_weekly_readings(2, [1400] + [0] * 13),
        *make_weekly_readings(3, [300] * 7 + [100] * 6),
    )
    expected = [
        (1, 14, date(2024, 2, 19), 1.5, 0.5),
        (2, 14, date(2024, 2, 5), 2.8, 0.0),
    ]
    assert_rows(outliers.detect_level_shifts(raw_df), expected)


def test_calendar_rollup_counts_distinct_days_and_stations_at_every_grain(raw):
    raw_df = raw(
        observation(1, datetime(2024, 3, 31, 23), 4000),
        observation(2, datetime(2024, 3, 31), 1, station_id=8),
        observation(3, datetime(2024, 1, 31), 0),
        observation(4, datetime(2024, 4, 1), 3998),
    )
    april_metrics = (1, 1, 1, 3998.0, 0.0)
    year_metrics = (4, 3, 2, 1999.8, 25.0)
    assert_rows(
        marts.calendar_rollup(star.fact_observations(raw_df)),
        [
            ("2024-01", "month", 1, 1, 1, 0.0, 0.0),
            ("2024-03", "month", 2, 1, 2, 2000.5, 50.0),
            ("2024-04", "month", *april_metrics),
            ("2024-Q1", "quarter", 3, 2, 2, 1333.7, 33.3),
            ("2024-Q2", "quarter", *april_metrics),
            ("2024", "year", *year_metrics),
            ("all", "all", *year_metrics),
        ],
    )


def test_watermark_is_flagged_ahead_only_beyond_lookback(spark, raw):
    watermarks = {1: at(24), 2: at(24) + SECOND, 3: at(0) - SECOND, 4: None, 6: at(0)}
    watermark_rows = [
        {
            "feed_name": str(station_id),
            "station_id": station_id,
            "last_event_at": watermarks[station_id],
        }
        for station_id in watermarks
    ]
    raw_df = raw(
        *[make_reading(0, 1, station_id=station_id) for station_id in range(1, 6)]
    )
    findings_df = feed_health.audit_watermarks(
        create_small_dataframe(spark, WATERMARKS_SCHEMA, watermark_rows), raw_df
    ).select("station_id", "finding")
    assert_rows(
        findings_df,
        enumerate(["ok", "ahead", "behind", "unset", "unset", "no_rows"], start=1),
    )


def test_duplicate_delivery_requires_same_rows_order_and_station(feed):
    def make_delivery(file_id: int, hour_offsets: list[int], **changes) -> list[dict]:
        return [
            make_feed_row(index, at(hour), file_id=file_id, **changes)
            for index, hour in enumerate(hour_offsets)
        ]

    duplicate_rows = *make_delivery(
        9, [0, 1], landed_at=DEFAULT_TIMESTAMP - SECOND
    ), *make_delivery(2, [0, 1])
    other_rows = (
        *make_delivery(3, [1, 0]),
        *make_delivery(4, [0, 1], station_id=8),
        *make_delivery(5, [0]),
    )
    assert_rows(
        feed_health.resent_deliveries(feed(*duplicate_rows, *other_rows)),
        [(7, 2, 9, 2)],
    )


def test_rejection_is_resolved_only_by_valid_row_from_same_station(feed):
    later = DEFAULT_TIMESTAMP + SECOND
    rejected_rows = (
        make_feed_row(at=at(0), temp="x"),
        make_feed_row(at=at(1), temp="x"),
        make_feed_row(at=at(1), temp="", landed_at=later),
    )
    feed_df = feed(
        *rejected_rows,
        make_feed_row(at=at(0)),
        make_feed_row(at=at(1), station_id=8),
        make_feed_row(date_time="soon"),
    )
    assert_rows(feed_health.find_unresolved_rejections(feed_df), [(7, at(1), 2, later)])


@pytest.fixture
def late_feed(feed):
    """Build a feed whose first file sets the watermark to hour 200, followed by files with older event times."""
    late_events = {
        2: [at(200), at(176), at(176) - SECOND, at(150)],
        3: [at(149), at(100)],
    }
    return feed(
        make_feed_row(0, at(200)),
        make_feed_row(1, at(0)),
        make_feed_row(2, at(999), temp="x"),
        make_feed_row(
            0, at(0), station_id=8, file_id=4, landed_at=DEFAULT_TIMESTAMP + hours(9)
        ),
        *[
            make_feed_row(
                0,
                event_time,
                file_id=file_id,
                landed_at=DEFAULT_TIMESTAMP + hours(file_id),
            )
            for file_id in late_events
            for event_time in late_events[file_id]
        ],
    )


def test_lookback_boundary_is_inclusive(late_feed):
    result_df = lateness.evaluate_lookbacks(late_feed, [0, 24, 99, 100])
    assert_rows(result_df, [(0, 9, 5, 1), (24, 9, 4, 1), (99, 9, 1, 1), (100, 9, 0, 0)])


def test_missed_rows_on_consecutive_dates_share_a_backfill(late_feed):
    assert_rows(
        lateness.backfill_plan(late_feed),
        [(7, at(100), at(100), 1, 1), (7, at(149), at(176) - SECOND, 3, 2)],
    )
