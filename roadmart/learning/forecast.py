"""Backtest the volume model by forecasting each station's last three days from its earlier history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.analysis.hourly import HOURS_PER_WEEK, hourly_readings
from roadmart.analysis.slots import get_holiday_dates
from roadmart.functions.times import hour_start
from roadmart.learning.volume_model import (
    VolumeModel,
    aggregate_training_data,
    with_features,
)
from roadmart.runtime import written_for_now
from roadmart.sources.table import materialize


def forecast_held_out(
    raw_df: DataFrame,
    folder: str,
    horizon_hours: int = 72,
    min_history_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Hold out each station's last `horizon_hours`, fit the volume model on the rest and predict the holdout.

    Returns the held-out readings of stations with enough history, with `predicted_volume` and
    `baseline_volume` (the station's training mean). The forecasts and the model are saved in `folder`.
    """
    station_window = Window.partitionBy("station_id")
    is_held_out = F.col("held_out")
    training_volume = F.when(~is_held_out, F.col("traffic_volume"))
    split_df = (
        hourly_readings(raw_df, "weather_main")
        .withColumn("hour_start", hour_start("hour"))
        .withColumn(
            "held_out",
            F.col("hour") > F.max("hour").over(station_window) - horizon_hours,
        )
        .withColumns(
            {
                "history": F.count(training_volume).over(station_window),
                "baseline_volume": F.avg(training_volume).over(station_window),
            }
        )
    )
    output_columns = (
        "station_id",
        "hour_start",
        "traffic_volume",
        "predicted_volume",
        "baseline_volume",
    )
    with written_for_now(
        with_features(split_df, get_holiday_dates(raw_df), "hour_start")
    ) as features_df:
        model = VolumeModel(raw_df.sparkSession, f"{folder}/model").fit(
            aggregate_training_data(features_df.filter(~is_held_out))
        )
        forecasts_df = model.predict(
            features_df.filter(is_held_out & (F.col("history") >= min_history_hours))
        )
        return materialize(forecasts_df.select(*output_columns), f"{folder}/forecasts")


def compute_forecast_mae(forecasts_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the baseline."""
    mae_columns = [
        F.avg(F.abs(F.col(column) - F.col("traffic_volume"))).alias(name)
        for name, column in (
            ("model_error", "predicted_volume"),
            ("baseline_error", "baseline_volume"),
        )
    ]
    return forecasts_df.agg(F.count("*").alias("held_out_rows"), *mae_columns)
