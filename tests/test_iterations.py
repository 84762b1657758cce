"""Test iterative jobs against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC
from fractions import Fraction
from itertools import groupby, pairwise
from math import prod

import numpy as np
import pytest

from roadmart.analysis.outliers import clipped_baselines
from roadmart.jobs import audits, learning, traffic
from roadmart.operators.sequences import summarize_streaks
from roadmart.runtime import create_small_dataframe
from roadmart.sources.schemas import OBSERVATIONS_SCHEMA
from tests.compare import (
    assert_rows,
    read_dataset_rows,
    group_rows,
    get_cross_check_records,
)
from tests.made_up import hours, observation
from tests.settings import MANY_PARTITIONS, settings


def sigma_clip(volumes: list[int]) -> tuple:
    retained, passes = volumes, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((volume - mean) ** 2 for volume in retained) / len(retained)
        inliers = [
            volume for volume in retained if (volume - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            return (
                passes,
                len(retained),
                len(volumes) - len(retained),
                float(mean),
                min(retained),
                max(retained),
            )
        retained, passes = inliers, passes + 1


def test_clipped_baselines(spark, data_dir):
    slots = group_rows(
        get_cross_check_records(data_dir, "slot_rows"),
        "station_id",
        "hour_of_day",
        "is_weekend",
    )
    expected = [
        (*slot, *sigma_clip([row["traffic_volume"] for row in rows]))
        for slot, rows in slots.items()
    ]
    assert_rows(traffic.clipped_baselines(spark, data_dir), expected)


@pytest.mark.parametrize(
    "volumes, passes",
    [
        ([7] * 9 + [4000], 0),
        ([7] * 10 + [4000], 1),
        ([0] * 12 + [3**power for power in range(9)], 9),
    ],
    ids=["exactly three deviations", "just beyond", "one per pass"],
)
def test_sigma_clipping_is_exact_and_runs_to_convergence(spark, volumes, passes):
    raw_df = create_small_dataframe(
        spark,
        OBSERVATIONS_SCHEMA,
        [observation(index, volume=volume) for index, volume in enumerate(volumes)],
    )
    assert sigma_clip(volumes)[0] == passes
    assert_rows(clipped_baselines(raw_df), [(7, 8, False, *sigma_clip(volumes))])


def test_replay_daily_loads(spark, data_dir):
    expected = []
    for station, rows in group_rows(
        get_cross_check_records(data_dir, "judged_feed"), "station_id"
    ).items():
        watermark, landed = None, [
            (row["landed_at"].astimezone(UTC).date(), row) for row in rows
        ]
        for run_date in sorted({day for day, _ in landed}):
            window_start, window_rows = watermark and watermark - hours(24), [
                row for day, row in landed if day <= run_date
            ]
            if window_start:
                window_rows = [
                    row
                    for row in window_rows
                    if row["observed_at"] and row["observed_at"] >= window_start
                ]
            accepted_times = [
                row["observed_at"]
                for row in window_rows
                if row["rejection_reason"] is None
            ]
            rejected_count = len(window_rows) - len(accepted_times)
            if not accepted_times:
                status = "empty"
            elif round(Fraction(rejected_count, len(window_rows)), 6) >= Fraction(
                1, 100
            ):
                status = "gate_failed"
            else:
                status = "success"
                watermark = max(filter(None, [watermark, *accepted_times]))
            expected.append(
                (
                    station,
                    run_date,
                    window_start,
                    len(window_rows),
                    rejected_count,
                    status,
                    watermark,
                )
            )
    assert_rows(audits.replay_daily_loads(spark, data_dir), expected)


def test_traffic_factors(spark, data_dir):
    rows = []
    for row in read_dataset_rows(data_dir, "raw_observations"):
        observed_at = row["observed_at"]
        rows.append(
            (
                row["traffic_volume"],
                (
                    row["station_id"],
                    observed_at.hour,
                    observed_at.isoweekday(),
                    row["weather_main"].lower(),
                ),
            )
        )
    factors = [defaultdict(lambda: 1.0) for _ in range(4)]
    for dim in list(range(4)) * 10:
        observed, modelled = Counter(), Counter()
        for volume, levels in rows:
            observed[levels[dim]] += volume
            modelled[levels[dim]] += prod(
                factors[other_dim][levels[other_dim]]
                for other_dim in range(4)
                if other_dim != dim
            )
        factors[dim] = {
            level: observed[level] / total if total else 0.0
            for level, total in modelled.items()
        }
    expected = [
        (name, str(level), count, factors[dim][level])
        for dim, name in enumerate(["station", "hour", "weekday", "weather"])
        for level, count in Counter(levels[dim] for _, levels in rows).items()
    ]
    assert_rows(learning.traffic_factors(spark, data_dir), expected)


def test_traffic_state_outlook(spark, data_dir):
    expected = []
    for station, rows in group_rows(
        get_cross_check_records(data_dir, "hourly_readings"), "station_id"
    ).items():
        states = {
            row["hour_start"]: min(row["traffic_volume"] // 2000, 2) for row in rows
        }
        transitions = np.zeros((24, 3, 3))
        for hour_start, state in states.items():
            if hour_start + hours(1) in states:
                transitions[hour_start.hour, state, states[hour_start + hours(1)]] += 1
        transitions += np.eye(3) * (transitions.sum(axis=2, keepdims=True) == 0)
        hour_start = max(states)
        probs = np.eye(3)[states[hour_start]]
        for horizon in range(1, 25):
            probs = probs @ (
                transitions[hour_start.hour]
                / transitions[hour_start.hour].sum(axis=1, keepdims=True)
            )
            hour_start = hour_start + hours(1)
            expected.append((station, horizon, hour_start, *probs.tolist()))
    assert_rows(learning.traffic_state_outlook(spark, data_dir), expected)


def test_station_weather_sensitivity(spark, data_dir):
    usable_rows = [
        row
        for row in get_cross_check_records(data_dir, "slot_rows")
        if row["slot_mean"] > 0
    ]
    expected = []
    for station, rows in group_rows(usable_rows, "station_id").items():
        if len(rows) >= 100:
            x = np.array(
                [
                    [1, row["rain_1h"] > 0, row["snow_1h"] > 0, row["clouds_all"] / 100]
                    for row in rows
                ]
            )
            y = np.array([row["traffic_volume"] / row["slot_mean"] for row in rows])
            coefficients = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ y)
            expected.append((station, len(rows), *coefficients.tolist()))
    assert_rows(learning.station_weather_sensitivity(spark, data_dir), expected)


def test_constant_feature_has_exactly_zero_coefficient(spark, odd_dir):
    fits = {
        row["station_id"]: row
        for row in learning.station_weather_sensitivity(spark, odd_dir).collect()
    }
    assert str(fits[2]["snow_effect"]) == str(fits[4]["cloud_effect"]) == "0.0"


def test_streaks_are_merged_across_partitions(spark):
    rng = random.Random(3)
    sequences = {
        str(probability): [rng.random() < probability for _ in range(size)]
        for probability, size in ((0, 90), (0.5, 400), (0.99, 900), (1, 300), (0.7, 1))
    }
    rows = [
        {"key": key, "at": index, "up": flag}
        for key, flags in sequences.items()
        for index, flag in enumerate(flags)
    ]
    expected = []
    for key, flags in sequences.items():
        longest_streak = max(sum(run) for _, run in groupby(flags))
        expected.append(
            (
                key,
                len(flags),
                sum(flags),
                sum(a != b for a, b in pairwise(flags)),
                longest_streak,
                flags[-1],
            )
        )
    shuffled_df = create_small_dataframe(
        spark, "key string, at int, up boolean", rng.sample(rows, len(rows))
    )
    with settings(spark, MANY_PARTITIONS):
        assert_rows(summarize_streaks(shuffled_df, "key", ["at"], "up"), expected)
