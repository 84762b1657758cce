"""Tests for feed validation rules, the quality gate, declarative data tests and mart calculations."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roadmart.models import feed, marts, reports, star
from roadmart.operators import declared_tests, gate
from roadmart.runtime import create_small_dataframe
from roadmart.sources.schemas import FEED_ROWS_SCHEMA, OBSERVATIONS_SCHEMA
from tests.compare import assert_rows
from tests.made_up import MONDAY, NO_BREAK_SPACE, make_feed_row, hours, observation

BOUNDARY_CASES = [
    *[
        ({field: value}, None)
        for field, values in {
            "temp": ("0", "330"),
            "clouds_all": ("0", "100"),
            "traffic_volume": ("0", "10000"),
            "rain_1h": ("9999", "inf"),
        }.items()
        for value in values
    ],
    *[
        ({field: value}, feed.INVALID_MEASUREMENT)
        for field, values in {
            "temp": ("-0.01", "330.01", "warm", None),
            "snow_1h": ("-0.1", "NaN", "1d", None),
            "clouds_all": ("-1", "100.5"),
            "traffic_volume": ("-0.5", "10001", "1e300"),
        }.items()
        for value in values
    ],
    ({"weather_main": " \t"}, feed.MISSING_WEATHER),
    ({"weather_description": None}, feed.MISSING_WEATHER),
    ({"date_time": "2018-02-30 00:00:00", "rain_1h": "-1"}, feed.INVALID_TIME),
    ({"date_time": "not-a-date", "weather_main": ""}, feed.MISSING_WEATHER),
]


def test_each_row_gets_first_matching_rejection_reason(spark):
    feed_df = create_small_dataframe(
        spark,
        FEED_ROWS_SCHEMA,
        [
            make_feed_row(number, **case)
            for number, (case, _) in enumerate(BOUNDARY_CASES)
        ],
    )
    validated_df = feed.validate_feed(feed_df).select(
        "source_row_number", "rejection_reason", F.isnull("observation_id")
    )
    assert_rows(
        validated_df,
        [
            (number, reason, reason is not None)
            for number, (_, reason) in enumerate(BOUNDARY_CASES)
        ],
    )


def test_observation_id_hashes_normalized_values(spark):
    row = make_feed_row(
        3, temp=" 2.8e2", rain_1h=".25", clouds_all="40.7", traffic_volume="3999.9"
    )
    hash_input = b"2024-01-01 08:00:00||280.0|0.25|0.0|40|Cloudy|patchy cover|3999|3|1"
    readings_df = feed.get_valid_readings(
        create_small_dataframe(spark, FEED_ROWS_SCHEMA, [row])
    ).select("observation_id", "traffic_volume")
    assert_rows(readings_df, [(hashlib.sha256(hash_input).hexdigest()[:32], 3999)])


def test_typed_and_string_columns_produce_same_readings(spark):
    string_df = create_small_dataframe(
        spark, FEED_ROWS_SCHEMA, [make_feed_row(0), make_feed_row(1, rain_1h="-1.0")]
    )
    column_types = {
        "temp": "double",
        "rain_1h": "double",
        "clouds_all": "int",
        "date_time": "timestamp_ntz",
    }
    typed_df = string_df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )
    assert (
        feed.get_valid_readings(typed_df).collect()
        == feed.get_valid_readings(string_df).collect()
    )
    summary_df = gate.apply_quality_gate(
        gate.summarize_batch(feed.validate_feed(typed_df))
    )
    metrics_df = summary_df.select(
        "accepted_rows",
        "rejected_rows",
        "distinct_observations",
        "rejection_rate",
        "status",
    )
    assert_rows(metrics_df, [(1, 1, 1, 0.5, gate.GATE_FAILED)])


def test_time_window_bounds_are_inclusive_for_every_timestamp_format(spark):
    start, end = MONDAY + hours(8), MONDAY + hours(47)
    formatters = [
        str,
        datetime.isoformat,
        " {} ".format,
        "\t{}".format,
        f"{NO_BREAK_SPACE}{{}}".format,
    ]
    times = [
        start - hours(24),
        start - hours(1),
        start,
        end,
        end + hours(0.5),
        end + hours(1),
    ]
    time_strings = [formatter(time) for time in times for formatter in formatters] + [
        None,
        "soon",
    ]
    feed_df = create_small_dataframe(
        spark,
        FEED_ROWS_SCHEMA,
        [make_feed_row(date_time=text) for text in time_strings],
    )
    for bounds, expected_times in {
        (start, end): times[2:4],
        (start, None): times[2:],
        (None, end): times[:4],
    }.items():
        assert_rows(
            feed.validate_window(feed_df, *bounds).select("observed_at"),
            zip(expected_times * len(formatters)),
        )
    assert feed.validate_window(feed_df, None, None).count() == len(time_strings)


def test_error_lists_missing_columns_in_order(spark):
    incomplete_df = (
        create_small_dataframe(spark, FEED_ROWS_SCHEMA, [])
        .withColumnRenamed("temp", "Temp")
        .drop("holiday")
    )
    with pytest.raises(ValueError, match="holiday, temp$"):
        feed.validate_feed(incomplete_df)


def test_each_batch_check_can_fail_quality_gate(spark):
    def make_batch(file_id: int, size: int) -> list[dict]:
        return [
            make_feed_row(number, file_id=file_id, temp="280" if number else "mild")
            for number in range(size)
        ]

    rows = (
        make_batch(1, 100)
        + make_batch(2, 101)
        + make_batch(3, 1)
        + [make_feed_row(file_id=4)] * 2
    )
    gate_results_df = gate.apply_quality_gate(
        gate.summarize_batch(
            feed.validate_feed(create_small_dataframe(spark, FEED_ROWS_SCHEMA, rows)),
            "file_id",
        )
    )
    assert dict(gate_results_df.select("file_id", "status").collect()) == {
        1: gate.GATE_FAILED,
        2: gate.SUCCESS,
        3: gate.EMPTY,
        4: gate.GATE_FAILED,
    }
    failed_checks_df = (
        gate.explode_batch_checks(gate_results_df, "file_id")
        .filter("NOT passed")
        .select("file_id", "check_name")
    )
    assert_rows(
        failed_checks_df,
        [
            (1, gate.RATE_CHECK),
            (3, gate.RATE_CHECK),
            (3, gate.ROWS_CHECK),
            (4, gate.IDS_CHECK),
        ],
    )


def test_each_data_test_type_counts_its_failures(spark):
    rows = [
        ("a", "light", "a"),
        ("a", "jam", "x"),
        ("a", "jam", "x"),
        ("aj", "am", None),
        *[(None, None, "a")] * 2,
    ]
    tables = {
        "child": spark.createDataFrame(rows, "key string, state string, link string"),
        "parent": spark.createDataFrame(
            [("a",), ("a",), ("unused",), (None,)], "key string"
        ),
    }
    tests = [
        declared_tests.not_null("child", "key"),
        declared_tests.unique("child", "key"),
        declared_tests.unique("child", "key", "state"),
        declared_tests.accepted_values("child", "state", ["light", "am"]),
        declared_tests.accepted_values("child", "link", ["a", "x"]),
        declared_tests.relationships("child", "link", "parent", "key"),
    ]
    assert_rows(
        declared_tests.run_checks(tables, tests).drop("model"),
        [
            ("key", "not_null", 2, 2, "fail"),
            ("key", "unique", 1, 3, "fail"),
            ("key,state", "unique", 1, 2, "fail"),
            ("state", "accepted_values", 1, 2, "fail"),
            ("link", "accepted_values", 0, 0, "pass"),
            ("link", "relationships", 2, 2, "fail"),
        ],
    )


def test_marts_match_hand_calculated_values(spark):
    clear_weather = {"weather_main": "Clear", "weather_description": "Sky is Clear"}
    rows = [
        observation(1, volume=1000, temp_kelvin=273.05, **clear_weather),
        observation(
            2,
            volume=2000,
            temp_kelvin=272.75,
            **{name: label.lower() for name, label in clear_weather.items()},
        ),
        observation(3, volume=4000),
        observation(4, volume=4001),
        observation(5, datetime(2024, 1, 7, 8), 3999),
    ]
    raw_df = create_small_dataframe(spark, OBSERVATIONS_SCHEMA, rows)
    fact_df = star.fact_observations(raw_df)
    totals_df = marts.select_mart_totals(
        marts.WEATHER_MART, marts.compute_all_mart_totals(fact_df)
    )
    weather_df = marts.mart_weather_impact(
        totals_df, star.dim_weather(star.stg_observations(raw_df))
    )
    expected_hourly = [
        (8, False, 4, 2750.3, 3000.0, 50.0),
        (8, True, 1, 3999.0, 3999.0, 0.0),
    ]
    expected_congestion = [
        (1, 8, False, 4, 2750.3, 50.0, 4001),
        (7, 8, True, 1, 3999.0, 0.0, 3999),
    ]
    expected_weather = [
        ("clear", "sky is clear", 2, 1500.0, -0.3, 0.0),
        ("cloudy", "patchy cover", 3, 4000.0, 6.9, 66.7),
    ]
    assert_rows(marts.mart_hourly_patterns(fact_df), expected_hourly)
    assert_rows(marts.mart_congestion_profile(fact_df), expected_congestion)
    assert_rows(weather_df, expected_weather)
    assert_rows(
        reports.headline_kpis(fact_df),
        [(5, date(2024, 1, 1), date(2024, 1, 7), 3000.0, 40.0)],
    )
    assert_rows(reports.get_top_weather_conditions(weather_df), [])


def test_zero_volume_maps_to_minimum_of_each_dashboard_scale(spark):
    raw_df = create_small_dataframe(
        spark,
        OBSERVATIONS_SCHEMA,
        [observation(number, MONDAY + hours(3), 0) for number in range(100)],
    )
    fact_df = star.fact_observations(raw_df)
    totals_df = marts.select_mart_totals(
        marts.WEATHER_MART, marts.compute_all_mart_totals(fact_df)
    )
    weather_df = marts.mart_weather_impact(
        totals_df, star.dim_weather(star.stg_observations(raw_df))
    )
    panels_df = reports.build_dashboard_panels(
        reports.compute_hourly_totals(fact_df), weather_df
    )
    assert_rows(
        panels_df.select("panel", "position", "label", "scaled"),
        [
            ("headline", 1, None, None),
            ("weather", 1, "Patchy Cover", 3.0),
            ("hour", 3, None, 0.0),
        ],
    )
