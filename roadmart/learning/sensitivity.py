"""Per-station ridge regression of relative volume on rain, snow and cloud cover.

Only sums are shuffled. The mean is constant within a slot, so the slot's sums can be normalized after
aggregation. Each station's three normal equations are then solved in closed form.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.analysis.slots import SLOT_KEYS, with_slot
from roadmart.functions.exact import WIDE_INTEGER

# Features are summed as integers and divided by these scales afterwards.
FEATURE_SCALES = {"rain": 1, "snow": 1, "cloud": 100}
FEATURE_PAIRS = list(combinations_with_replacement(FEATURE_SCALES, 2))


def _compute_station_sums(raw_df: DataFrame) -> DataFrame:
    features = {
        "rain": F.col("rain_1h") > 0,
        "snow": F.col("snow_1h") > 0,
        "cloud": F.col("clouds_all"),
    }
    x = {name: value.cast("long") for name, value in features.items()}
    volume = F.col("traffic_volume")
    design_terms = {
        "observation_count": F.lit(1),
        **x,
        **{f"{a}_{b}": x[a] * x[b] for a, b in FEATURE_PAIRS},
    }
    response_terms = {"y": volume, **{f"{name}_y": x[name] * volume for name in x}}
    slot_mean = F.col("y") / F.col("observation_count")
    return (
        with_slot(raw_df)
        .groupBy(SLOT_KEYS)
        .agg(
            *[
                F.sum(term).alias(name)
                for name, term in (design_terms | response_terms).items()
            ]
        )
        .filter(F.col("y") > 0)
        .groupBy("station_id")
        .agg(
            *[F.sum(name).alias(name) for name in design_terms],
            *[F.sum(F.col(name) / slot_mean).alias(name) for name in response_terms],
        )
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_weather_sensitivity(
    raw_df: DataFrame, min_rows: int = 100, penalty: float = 1.0
) -> DataFrame:
    """Fit each station's intercept and coefficients for rain, snow and full cloud cover.

    Variances are computed exactly, so a feature that is constant at a station has a coefficient of exactly 0.
    """
    count = F.col("observation_count")
    centred_sums = {}
    for a, b in FEATURE_PAIRS:
        numerator = F.col(f"{a}_{b}").cast(WIDE_INTEGER) * count - F.col(a).cast(
            WIDE_INTEGER
        ) * F.col(b)
        centred_sums[f"{a}_{b}"] = centred_sums[f"{b}_{a}"] = numerator.cast(
            "double"
        ) / (count * (FEATURE_SCALES[a] * FEATURE_SCALES[b]))
    for name, scale in FEATURE_SCALES.items():
        centred_xy = (F.col(f"{name}_y") - F.col(name) * F.col("y") / count) / scale
        centred_sums[f"{name}_y"] = F.when(
            centred_sums[f"{name}_{name}"] > 0, centred_xy
        ).otherwise(0.0)
        centred_sums[f"{name}_{name}"] += penalty

    def cramer_determinant(solve_for: str | None = None) -> Column:
        return _determinant(
            [
                [
                    F.col(f"{a}_y" if b == solve_for else f"{a}_{b}")
                    for b in FEATURE_SCALES
                ]
                for a in FEATURE_SCALES
            ]
        )

    # Solve with Cramer's rule. Adding zero normalizes -0.0 to 0.0.
    effects = {
        f"{name}_effect": cramer_determinant(name) / cramer_determinant() + 0.0
        for name in FEATURE_SCALES
    }
    total_effect = sum(
        F.col(f"{name}_effect") * F.col(name) / scale
        for name, scale in FEATURE_SCALES.items()
    )
    fitted_df = (
        _compute_station_sums(raw_df)
        .filter(count >= min_rows)
        .withColumns(centred_sums)
        .withColumns(effects)
    )
    return fitted_df.select(
        "station_id",
        count,
        ((F.col("y") - total_effect) / count).alias("intercept"),
        *effects,
    )
