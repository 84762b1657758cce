"""Predict traffic volume from station, calendar and weather features.

A prediction is the station's hourly profile multiplied by a factor for the weather class and holidays.
Profiles with few readings are shrunk towards the network profile, scaled to the station's level.
Unseen stations fall back to the network profile. Fitting takes one pass over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.analysis import slots
from roadmart.models.feed import VALID_RANGES
from roadmart.models.star import is_heavy
from roadmart.operators.joins import join_lookup
from roadmart.runtime import run_concurrently, written
from roadmart.sources.table import Table

# Prior weights, in pseudo-observations, for a station's hourly profile and for a condition factor.
PROFILE_PRIOR_WEIGHT = 0.5
CONDITION_PRIOR_WEIGHT = 20

# Round coefficients so that floating-point summation order across tasks does not affect predictions.
COEFFICIENT_DECIMALS = 4

DAY_SLOT_KEYS = ["hour_of_day", "is_weekend"]
CONDITION_KEYS = ["weather_main", "is_holiday"]


def with_features(
    readings_df: DataFrame, holidays_df: DataFrame, time_col: str
) -> DataFrame:
    """Add the model's feature columns, none of which depend on traffic volume."""
    calendar_df = slots.with_holiday_date(
        slots.with_slot(readings_df, time_col), holidays_df, time_col
    )
    return calendar_df.withColumns(
        {
            "weather_main": slots.weather_class(),
            "is_holiday": F.col("holiday_date").isNotNull(),
        }
    )


def aggregate_training_data(readings_df: DataFrame) -> DataFrame:
    """Aggregate `rows`, total `volume` and `heavy_rows` per feature combination, as the input to all fitting."""
    aggregates_df = readings_df.groupBy(*slots.SLOT_KEYS, *CONDITION_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum("traffic_volume").alias("volume"),
        F.count_if(is_heavy()).alias("heavy_rows"),
    )
    return written(aggregates_df)


def _shrink_to_prior(
    total: Column, weight: Column, prior_mean: Column | float, prior_weight: float
) -> Column:
    return F.round(
        (total + prior_weight * prior_mean) / (weight + prior_weight),
        COEFFICIENT_DECIMALS,
    )


@dataclass(frozen=True)
class VolumeModel:
    """Traffic volume model, stored as coefficient tables in `folder`."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _network(self) -> DataFrame:
        """Read the network profile with a broadcast hint, as it has at most 48 rows."""
        return F.broadcast(self._table("network").read())

    def fit(self, aggregates_df: DataFrame) -> VolumeModel:
        """Fit the model on the output of `aggregate_training_data` and save the coefficients."""
        row_count = F.sum("rows")
        total_volume = F.sum("volume")
        ratio = F.coalesce(F.try_divide(total_volume, F.sum("expected")), F.lit(1.0))
        factor = _shrink_to_prior(
            ratio * row_count, row_count, 1.0, CONDITION_PRIOR_WEIGHT
        ).alias("factor")
        conditions_df = (
            slots.with_expected_volume(aggregates_df)
            .groupBy(CONDITION_KEYS)
            .agg(factor)
        )
        network_df = aggregates_df.groupBy(DAY_SLOT_KEYS).agg(
            (total_volume / row_count).alias("network_volume")
        )
        run_concurrently(
            self.spark,
            lambda: self._table("conditions").overwrite(conditions_df),
            lambda: self._table("network").overwrite(network_df),
        )
        self._table("stations").overwrite(self._station_profiles(aggregates_df))
        return self

    def _station_profiles(self, aggregates_df: DataFrame) -> DataFrame:
        station_window = Window.partitionBy("station_id")
        exposure = F.col("exposure")
        network_volume = F.col("network_volume")
        level = F.try_divide(
            F.sum("volume").over(station_window),
            F.sum(exposure * network_volume).over(station_window),
        )
        station_volume = _shrink_to_prior(
            F.col("volume"),
            exposure,
            F.col("level") * network_volume,
            PROFILE_PRIOR_WEIGHT,
        )
        return (
            join_lookup(aggregates_df, self._table("conditions").read(), CONDITION_KEYS)
            .groupBy(slots.SLOT_KEYS)
            .agg(
                F.sum("volume").alias("volume"),
                F.sum(F.col("rows") * F.col("factor")).alias("exposure"),
            )
            .join(self._network(), DAY_SLOT_KEYS)
            .withColumn(
                "level", F.round(F.coalesce(level, F.lit(1.0)), COEFFICIENT_DECIMALS)
            )
            .groupBy("station_id", "level")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct(F.struct(*DAY_SLOT_KEYS), station_volume))
                ).alias("profile")
            )
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a non-null `predicted_volume` to readings that already have the feature columns."""
        station_volume = F.try_element_at("profile", F.struct(*DAY_SLOT_KEYS))
        baseline = F.coalesce(
            station_volume,
            F.coalesce("level", F.lit(1.0)) * F.col("network_volume"),
            F.lit(0.0),
        )
        max_volume = float(VALID_RANGES["traffic_volume"][1])
        predicted = F.least(
            baseline * F.coalesce("factor", F.lit(1.0)), F.lit(max_volume)
        )
        joined_df = join_lookup(
            features_df, self._table("stations").read(), ["station_id"], "left"
        )
        joined_df = join_lookup(
            joined_df, self._table("conditions").read(), CONDITION_KEYS, "left"
        )
        joined_df = joined_df.join(self._network(), DAY_SLOT_KEYS, "left")
        return joined_df.select(
            *features_df.columns, predicted.alias("predicted_volume")
        )
