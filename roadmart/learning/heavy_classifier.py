"""Predict the probability of heavy traffic for a reading.

The margin is the log ratio of the volume model's prediction to the heavy-traffic threshold.
A logistic regression calibrates that margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.learning.volume_model import VolumeModel, aggregate_training_data
from roadmart.models.star import HEAVY_MIN_VOLUME
from roadmart.runtime import create_small_dataframe, written
from roadmart.sources.table import Table

# One pseudo-observation on each side of the threshold keeps the coefficients finite under perfect separation.
PRIOR_PSEUDO_COUNTS = [
    {"margin": margin, "label": label, "count": 0.9 if (margin > 0) == label else 0.1}
    for margin in (-1.0, 1.0)
    for label in (0.0, 1.0)
]
SCORE_BINS = 10_000


def _margin() -> Column:
    return F.log((F.col("predicted_volume") + 1) / HEAVY_MIN_VOLUME)


@dataclass(frozen=True)
class HeavyClassifier:
    """Heavy-traffic classifier persisted in `folder`."""

    spark: SparkSession
    folder: str

    def _calibration(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/calibration", "intercept double, slope double"
        )

    def fit(self, training_df: DataFrame) -> HeavyClassifier:
        """Fit the classifier on readings with feature columns and save it.

        The regression trains on counts in margin bins of width 0.01, fewer than 2,000 rows in total.
        """
        aggregated_df = aggregate_training_data(training_df)
        heavy_count = F.sum("heavy_rows")
        predictions_df = (
            VolumeModel(self.spark, self.folder)
            .fit(aggregated_df)
            .predict(aggregated_df)
        )
        counts_df = (
            predictions_df.groupBy(F.round(_margin(), 2).alias("margin"))
            .agg(F.array(F.sum("rows") - heavy_count, heavy_count).alias("by_label"))
            .select("margin", F.posexplode("by_label").alias("label", "count"))
            .filter("count > 0")
        )
        prior_df = create_small_dataframe(
            self.spark, "margin double, label double, count double", PRIOR_PSEUDO_COUNTS
        )
        examples_df = written(counts_df.unionByName(prior_df).hint("rebalance"))
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", tol=1e-3
        )
        model = regression.fit(
            examples_df.withColumn("features", array_to_vector(F.array("margin")))
        )
        coefficients = {
            "intercept": round(model.intercept, 4),
            "slope": round(float(model.coefficients[0]), 4),
        }
        self._calibration().overwrite(
            create_small_dataframe(
                self.spark, self._calibration().schema, [coefficients]
            )
        )
        return self

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a non-null `heavy_probability` to readings with feature columns."""
        intercept, slope = self._calibration().read().first()
        predictions_df = VolumeModel(self.spark, self.folder).predict(features_df)
        return predictions_df.withColumn(
            "heavy_probability", 1 / (1 + F.exp(-(intercept + slope * _margin())))
        )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, with scores truncated to four decimal places."""
    is_heavy = F.col("is_heavy")
    bins_df = scored_df.groupBy(
        F.floor(F.col("heavy_probability") * SCORE_BINS).alias("step")
    ).agg(F.count_if(is_heavy).alias("heavy"), F.count_if(~is_heavy).alias("other"))

    def make_state(negatives_below: Column, concordant_pairs: Column) -> Column:
        return F.struct(negatives_below.alias("below"), concordant_pairs.alias("wins"))

    def accumulate_bin(acc: Column, score_bin: Column) -> Column:
        concordant_pairs = score_bin["heavy"] * (acc["below"] + score_bin["other"] / 2)
        return make_state(
            acc["below"] + score_bin["other"], acc["wins"] + concordant_pairs
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("step", "heavy", "other")))
    concordant_pairs = F.aggregate(
        sorted_bins, make_state(F.lit(0.0), F.lit(0.0)), accumulate_bin
    )["wins"]
    return bins_df.agg(
        F.sum("heavy").alias("heavy_rows"),
        F.sum("other").alias("other_rows"),
        F.try_divide(
            concordant_pairs, F.sum("heavy").cast("double") * F.sum("other")
        ).alias("area_under_roc"),
    )
