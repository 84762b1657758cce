"""Model training jobs. Prediction jobs also save the model and report its holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from roadmart.analysis.slots import get_holiday_dates
from roadmart.jobs.workspace import get_output_folder, read_raw, stored
from roadmart.learning import (
    clusters,
    factors,
    forecast,
    label_repair,
    outlook,
    sensitivity,
)
from roadmart.learning.heavy_classifier import HeavyClassifier, compute_roc_auc
from roadmart.learning.holdout import is_held_out
from roadmart.learning.volume_model import with_features
from roadmart.models.star import is_heavy
from roadmart.runtime import written
from roadmart.sources.datasets import read_feed
from roadmart.sources.table import materialize

log = logging.getLogger(__name__)


def _log_model_metrics(quality: DataFrame, output_dir: str) -> None:
    metrics = materialize(quality, f"{output_dir}/quality").first().asDict()
    log.info("Held-out quality of the model in %s: %s", output_dir, metrics)


def traffic_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit station, hour, weekday and weather adjustment factors for comparing short-duration traffic counts."""
    return factors.traffic_factors(read_raw(spark, data_dir))


def traffic_state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's probabilities of light, moderate and heavy traffic over the next 24 hours."""
    return outlook.traffic_state_outlook(read_raw(spark, data_dir))


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain, snow and cloud cover on each station's traffic."""
    return sensitivity.fit_weather_sensitivity(read_raw(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by weekday profile, and save the centroids."""
    assignments_df, centroids_df = clusters.cluster_stations(read_raw(spark, data_dir))
    stored(centroids_df, "cluster_profiles")
    return assignments_df


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's last 72 hours of traffic volume from its earlier observations."""
    output_dir = get_output_folder(spark, "volume_forecast")
    forecasts_df = forecast.forecast_held_out(read_raw(spark, data_dir), output_dir)
    _log_model_metrics(forecast.compute_forecast_mae(forecasts_df), output_dir)
    return forecasts_df.drop("baseline_volume")


def heavy_traffic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a heavy-traffic classifier and predict probabilities for the holdout days."""
    raw_df = read_raw(spark, data_dir)
    output_dir = get_output_folder(spark, "heavy_classifier")
    features_df = with_features(
        raw_df, written(get_holiday_dates(raw_df)), "observed_at"
    )
    classifier = HeavyClassifier(spark, f"{output_dir}/model").fit(
        features_df.filter(~is_held_out())
    )
    predictions_df = classifier.score(features_df.filter(is_held_out())).withColumn(
        "is_heavy", is_heavy()
    )
    scores_df = materialize(
        predictions_df.select("observation_id", "is_heavy", "heavy_probability"),
        f"{output_dir}/scores",
    )
    _log_model_metrics(compute_roc_auc(scores_df), output_dir)
    return scores_df


def weather_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a weather class for unlabeled rows. Suggestions are never written to the raw table."""
    output_dir = get_output_folder(spark, "label_repair")
    suggestions_df = label_repair.suggest_classes(
        read_feed(spark, data_dir), output_dir
    )
    _log_model_metrics(
        label_repair.compute_held_out_accuracy(suggestions_df), output_dir
    )
    return suggestions_df
