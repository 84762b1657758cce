"""Check that estimates stay within their error bounds and that models beat their baselines on held-out rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadmart.analysis import estimates
from roadmart.jobs import learning, traffic
from roadmart.jobs.workspace import read_raw
from roadmart.learning import clusters
from roadmart.learning.heavy_classifier import compute_roc_auc
from roadmart.runtime import create_small_dataframe
from roadmart.sources.schemas import OBSERVATIONS_SCHEMA
from tests.compare import (
    assert_rows,
    read_dataset_rows,
    group_rows,
    collect_records,
    get_cross_check_records,
)
from tests.made_up import MONDAY, make_feed_row, hours, observation, write_datasets


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    volumes = defaultdict(list)
    for row in read_dataset_rows(data_dir, "raw_observations"):
        volumes[
            row["observed_at"].date().replace(day=1), row["weather_main"].lower()
        ].append(row["traffic_volume"])
    result = traffic.approx_volume_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*group, len(values)) for group, values in volumes.items()
    )
    for month, weather, count, *quantiles in result:
        sorted_volumes = sorted(volumes[month, weather])
        assert quantiles == sorted(quantiles)
        for percentile, volume in zip((50, 85, 95), quantiles):
            min_rank = (percentile - 1) * count // 100
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert volume in sorted_volumes[max(min_rank - 1, 0) : max_rank]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in read_dataset_rows(data_dir, "raw_observations") + read_dataset_rows(
        data_dir, "staged_observations"
    ):
        at = row["observed_at"]
        station_id = row["station_id"]
        for period in (f"{at:%Y-%m}", f"{at:%Y}", "all"):
            keys_by_period[period].append(
                (row["observation_id"], station_id, (station_id, at.date(), at.hour))
            )
    result = traffic.approx_distinct_coverage(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(keys)) for period, keys in keys_by_period.items()
    )
    for period, _, *approx_counts in result:
        assert approx_counts == pytest.approx(
            [len(set(values)) for values in zip(*keys_by_period[period])],
            rel=0.05,
            abs=2,
        )


def assert_frequent_items(result: list, counts: Counter) -> None:
    total = counts.total()
    assert {label for label, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in result
    }
    for label, estimate, reported_total in result:
        assert reported_total == total and counts[label] >= 0.008 * total
        assert abs(estimate - counts[label]) <= 0.002 * total


def test_frequent_weather(spark, data_dir):
    labels = [
        row["weather_description"]
        for row in get_cross_check_records(data_dir, "parse_feed")
    ]
    counts = Counter(label.lower() for label in labels if label)
    assert_frequent_items(
        traffic.approx_frequent_weather(spark, data_dir).collect(), counts
    )


def test_frequent_weather_when_cardinality_far_exceeds_counter_capacity(spark):
    label_sql = "CASE WHEN id % 100 = 0 THEN 'on the line' WHEN id % 125 = 1 AND id > 1 THEN 'below' ELSE string(id) END"
    feed_df = spark.range(0, 400_000, 1, 70).selectExpr(
        f"{label_sql} AS weather_description"
    )
    result = estimates.find_frequent_weather(feed_df).collect()
    assert_frequent_items(result, Counter(feed_df.toArrow().column(0).to_pylist()))
    assert [row[0] for row in result] == ["on the line"]


def test_sample_sizes_are_exact_and_means_are_within_tolerance(spark, data_dir):
    strata = group_rows(
        get_cross_check_records(data_dir, "slot_rows"), "hour_of_day", "is_weekend"
    )
    result = traffic.sampled_hourly_estimates(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*stratum, len(rows)) for stratum, rows in strata.items()
    )
    for hour, is_weekend, count, sample_size, estimate in result:
        volumes = [row["traffic_volume"] for row in strata[hour, is_weekend]]
        assert sample_size == min(count, max(30, math.ceil(count / 100)))
        assert abs(estimate - fmean(volumes)) <= (
            5 * pstdev(volumes) / math.sqrt(sample_size)
            if sample_size < count
            else 1e-9
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed: int) -> list:
        return sorted(
            estimates.sample_by_hour(df, seed=seed)
            .select("observation_id", "weight")
            .collect()
        )

    raw_df = spark.range(50_001).selectExpr(
        "string(id) AS observation_id", "TIMESTAMP_NTZ '2024-01-01' AS observed_at"
    )
    sample = collect_sample(raw_df, 5)
    assert len(set(sample)) == 501 and sum(
        weight for _, weight in sample
    ) == pytest.approx(50_001)
    assert (
        collect_sample(raw_df.repartition(13), 5) == sample != collect_sample(raw_df, 6)
    )


def get_held_out_readings(data_dir: str) -> dict[tuple, tuple[int, list[int]]]:
    """Map each held-out (station, hour) to its actual volume and the station's training volumes."""
    held_out = {}
    for station_id, rows in group_rows(
        get_cross_check_records(data_dir, "hourly_readings"), "station_id"
    ).items():
        cutoff = max(row["hour_start"] for row in rows) - hours(72)
        training_volumes = [
            row["traffic_volume"] for row in rows if row["hour_start"] <= cutoff
        ]
        test_rows = [row for row in rows if row["hour_start"] > cutoff]
        held_out |= {
            (station_id, row["hour_start"]): (row["traffic_volume"], training_volumes)
            for row in test_rows
        }
    return held_out


def test_forecast_beats_station_mean_baseline(spark, data_dir):
    actuals = {
        key: value
        for key, value in get_held_out_readings(data_dir).items()
        if len(value[1]) >= 168
    }
    result = learning.volume_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*key, volume) for key, (volume, _) in actuals.items()
    )
    assert all(0 <= row["predicted_volume"] <= 10_000 for row in result)
    total_abs_error = sum(
        abs(row["predicted_volume"] - row["traffic_volume"]) for row in result
    )
    assert total_abs_error <= 0.7 * sum(
        abs(volume - fmean(training)) for volume, training in actuals.values()
    )


def test_classifier_meets_roc_auc_threshold(spark, data_dir):
    held_out = [
        row
        for row in read_dataset_rows(data_dir, "raw_observations")
        if row["observed_at"].day % 5 == 0
    ]
    result_df = learning.heavy_traffic_classifier(spark, data_dir)
    expected_labels = [
        (row["observation_id"], row["traffic_volume"] >= 4000) for row in held_out
    ]
    assert_rows(result_df.drop("heavy_probability"), expected_labels)
    if held_out:
        scores = pd.DataFrame(collect_records(result_df))
        assert scores.heavy_probability.between(0, 1).all()
        mean_rank = scores.heavy_probability.rank()[scores.is_heavy].mean()
        auc = (mean_rank - (scores.is_heavy.sum() + 1) / 2) / (~scores.is_heavy).sum()
        assert auc >= 0.9
        assert compute_roc_auc(result_df).first()["area_under_roc"] == pytest.approx(
            auc, abs=0.005
        )


def test_held_out_volumes_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    def write_perturbed_datasets(name: str, is_held_out) -> str:
        rows = read_dataset_rows(odd_dir, "raw_observations")
        perturbed_rows = [
            row | {"traffic_volume": 9999} if is_held_out(row) else row for row in rows
        ]
        return write_datasets(tmp_path / name, raw_observations=perturbed_rows)

    def collect_predictions(job, data_dir: str) -> list:
        return sorted(job(spark, data_dir).drop("traffic_volume", "is_heavy").collect())

    held_out = get_held_out_readings(odd_dir)
    forecast_dir = write_perturbed_datasets(
        "late",
        lambda row: (row["station_id"], row["observed_at"].replace(minute=0))
        in held_out,
    )
    classifier_dir = write_perturbed_datasets(
        "fifths", lambda row: row["observed_at"].day % 5 == 0
    )
    for job, perturbed_dir in (
        (learning.volume_forecast, forecast_dir),
        (learning.heavy_traffic_classifier, classifier_dir),
    ):
        assert collect_predictions(job, perturbed_dir) == collect_predictions(
            job, odd_dir
        )


def test_classifier_scores_unseen_station_and_weather_label(spark, tmp_path):
    training_rows = [observation(hour, MONDAY + hours(hour), 10) for hour in range(5)]
    unseen_row = observation(
        "new",
        MONDAY + hours(4 * 24 + 20),
        station_id=99,
        weather_main="Haar",
        rain_1h=math.inf,
    )
    data_dir = write_datasets(tmp_path, raw_observations=[*training_rows, unseen_row])
    ((_, _, probability),) = learning.heavy_traffic_classifier(
        spark, data_dir
    ).collect()
    assert 0 <= probability <= 1


def test_clusters_have_low_variance_and_are_numbered_by_lowest_station_id(
    spark, data_dir
):
    weekday_rows = [
        row
        for row in get_cross_check_records(data_dir, "slot_rows")
        if not row["is_weekend"]
    ]
    profiles = {}
    for station_id, rows in group_rows(weekday_rows, "station_id").items():
        means = dict(sorted((row["hour_of_day"], row["slot_mean"]) for row in rows))
        if len(means) == 24 and sum(means.values()) > 0:
            profiles[station_id] = np.array(list(means.values())) / sum(means.values())

    result_df = learning.station_profile_clusters(spark, data_dir).orderBy("station_id")
    rows_by_cluster = group_rows(collect_records(result_df), "cluster_number")
    assert list(rows_by_cluster) == list(range(min(4, len(profiles))))
    expected = []
    for cluster_number, rows in rows_by_cluster.items():
        cluster_profiles = {
            row["station_id"]: profiles[row["station_id"]] for row in rows
        }
        centroid = np.mean(list(cluster_profiles.values()), axis=0)
        for station_id, profile in cluster_profiles.items():
            expected.append(
                (
                    station_id,
                    int(profile.argmax()),
                    profile.max(),
                    cluster_number,
                    math.dist(profile, centroid),
                )
            )
    assert len(expected) == len(profiles)
    assert_rows(result_df, expected)
    if profiles:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(
            profiles
        )
        assert sum(row[-1] ** 2 for row in expected) <= 0.4 * total_sum_of_squares


@pytest.mark.parametrize("shapes", [1, 3])
def test_equal_profiles_share_a_cluster(spark, shapes):
    rows = [
        observation(
            (station_id, hour),
            MONDAY + hours(hour),
            900 if hour == station_id % shapes else 100,
            station_id=station_id,
        )
        for station_id in range(9)
        for hour in range(24)
    ]
    assignments_df, centroids_df = clusters.cluster_stations(
        create_small_dataframe(spark, OBSERVATIONS_SCHEMA, rows)
    )
    assert_rows(
        assignments_df.select("station_id", "cluster_number"),
        [(station_id, station_id % shapes) for station_id in range(9)],
    )
    assert centroids_df.count() == shapes


def test_empty_k_means_clusters_are_filled(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        clusters,
        "_labelled_by_k_means",
        lambda profiles, *_: profiles.withColumn("label", F.lit(0)),
    )
    assignments_df, _ = clusters.cluster_stations(read_raw(spark, sample_dir))
    assert_rows(
        assignments_df.select("cluster_number").distinct(), [(0,), (1,), (2,), (3,)]
    )


def test_weather_label_repair_beats_majority_class_baseline(spark, sample_dir):
    max_values = {
        "temp_kelvin": 330,
        "rain_1h": math.inf,
        "snow_1h": math.inf,
        "clouds_all": 100,
        "traffic_volume": 1e4,
    }

    def has_valid_features(row: dict) -> bool:
        in_range = (
            row[name] is not None and 0 <= row[name] <= max_value
            for name, max_value in max_values.items()
        )
        return row["observed_at"] and all(in_range)

    training_counts, expected_rows = Counter(), []
    for row in filter(
        has_valid_features, get_cross_check_records(sample_dir, "parse_feed")
    ):
        known_class = (row["weather_main"] or "").lower() or None
        if known_class and row["observed_at"].day % 5:
            training_counts[known_class] += 1
        else:
            expected_rows.append(
                (row["file_id"], row["source_row_number"], known_class)
            )
    result_df = learning.weather_label_repair(spark, sample_dir)
    assert_rows(result_df.drop("predicted_class"), expected_rows)
    predictions = result_df.select("known_class", "predicted_class").collect()
    assert {predicted for _, predicted in predictions} <= set(training_counts)
    ((majority_class, _),) = training_counts.most_common(1)
    assert (
        fmean(
            (label == predicted) - (label == majority_class)
            for label, predicted in predictions
            if label
        )
        >= 0.2
    )


@pytest.mark.parametrize(
    "training, answer",
    [([], None), ([make_feed_row(1, weather_main="SLUSH")], "slush")],
)
def test_predicted_class_is_null_only_without_training_rows(
    spark, tmp_path, training, answer
):
    data_dir = write_datasets(
        tmp_path,
        feed_rows=[make_feed_row(0, weather_main=" ", snow_1h="inf"), *training],
    )
    assert_rows(learning.weather_label_repair(spark, data_dir), [(1, 0, None, answer)])
