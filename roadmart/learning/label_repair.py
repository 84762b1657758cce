"""Predict a weather class from the measurements of rows that were quarantined for a missing class.

Each measure is binned, and a row is assigned the most frequent class in its cell (its combination of
bins). Cells with too few training rows fall back to a coarser cell. Training is a single count
aggregation and supports any number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.learning.holdout import is_held_out
from roadmart.models.feed import (
    INVALID_MEASUREMENT,
    INVALID_TIME,
    broken_rules,
    parse_feed,
)
from roadmart.operators.columns import with_column_once
from roadmart.runtime import written_for_now
from roadmart.sources.table import materialize

# Upper bin edges for each measure, with the most predictive measure first.
BIN_EDGES = {
    "snow_1h": (0, 1),
    "rain_1h": (0, 0.25, 0.5, 1, 2, 4, 8),
    "clouds_all": (10, 20, 30, 50, 70, 80, 90, 99),
    "temp_kelvin": (268, 273, 278, 283, 288, 293),
}
MIN_CELL_ROWS = 5


def _bin_index(measure: str, edges: Sequence[float]) -> Column:
    return sum((F.col(measure) > edge).cast("int") for edge in edges).cast("string")


def _cell_prefixes() -> Column:
    """Explode `cell` into its prefixes. It has one digit per measure, so shorter prefixes are coarser cells."""
    return F.explode(
        F.array(
            *[F.substring("cell", 1, length) for length in range(len(BIN_EDGES) + 1)]
        )
    )


def fit_classes(training_df: DataFrame) -> DataFrame:
    """Find the most frequent `known_class` for every `cell` prefix with enough training rows."""
    class_counts_df = (
        training_df.groupBy("cell", "known_class")
        .count()
        .withColumn("cell", _cell_prefixes())
        .groupBy("cell", "known_class")
        .agg(F.sum("count").alias("votes"))
    )
    top_class = F.min(F.struct(-F.col("votes"), "known_class"))["known_class"]
    cells_df = class_counts_df.groupBy("cell").agg(
        top_class.alias("predicted_class"), F.sum("votes").alias("rows")
    )
    return cells_df.filter((F.col("rows") >= MIN_CELL_ROWS) | (F.col("cell") == ""))


def predict_classes(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add `predicted_class` using the longest matching cell prefix in the model."""
    lookup_df = (
        df.select("cell")
        .distinct()
        .withColumn("known_cell", _cell_prefixes())
        .join(model_df.withColumnRenamed("cell", "known_cell"), "known_cell")
        .groupBy("cell")
        .agg(
            F.max_by("predicted_class", F.length("known_cell")).alias("predicted_class")
        )
    )
    # The bins produce at most 1,512 cells, so the lookup table is safe to broadcast.
    return df.join(F.broadcast(lookup_df), "cell", "left")


def suggest_classes(feed_df: DataFrame, folder: str) -> DataFrame:
    """Predict a weather class for unlabelled but otherwise valid rows, and for the held-out rows.

    The model and the suggestions are saved in `folder`.
    """
    violations = broken_rules()
    binned_df = (
        with_column_once(
            parse_feed(feed_df),
            "usable",
            ~violations[INVALID_TIME] & ~violations[INVALID_MEASUREMENT],
        )
        .filter("usable")
        .select(
            "file_id",
            "source_row_number",
            F.lower(F.nullif(F.col("weather_main"), F.lit(""))).alias("known_class"),
            is_held_out().alias("held_out"),
            F.concat(
                *[_bin_index(measure, edges) for measure, edges in BIN_EDGES.items()]
            ).alias("cell"),
        )
    )
    is_training_row = F.col("known_class").isNotNull() & ~F.col("held_out")
    with written_for_now(binned_df) as features_df:
        model_df = materialize(
            fit_classes(features_df.filter(is_training_row)), f"{folder}/model"
        )
        predictions_df = predict_classes(features_df.filter(~is_training_row), model_df)
        suggestions_df = predictions_df.select(
            "file_id", "source_row_number", "known_class", "predicted_class"
        )
        return materialize(suggestions_df, f"{folder}/suggestions")


def compute_held_out_accuracy(suggestions_df: DataFrame) -> DataFrame:
    """Compute prediction accuracy on the rows with a known class."""
    correct_count = F.count_if(F.col("known_class") == F.col("predicted_class"))
    labelled_count = F.count("known_class")
    return suggestions_df.agg(
        labelled_count.alias("held_out_rows"),
        F.try_divide(correct_count, labelled_count).alias("accuracy"),
    )
