"""K-means clustering of stations by their weekday traffic profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.analysis.hourly import HOURS_PER_DAY
from roadmart.functions.arrays import array_sum, euclidean_distance, let
from roadmart.functions.times import is_weekend
from roadmart.runtime import run_concurrently, create_small_dataframe, written

CENTROIDS_SCHEMA = (
    "cluster_number int, label int, stations bigint, mean_profile array<double>"
)


def build_weekday_profiles(raw_df: DataFrame) -> DataFrame:
    """Compute weekday hourly means, normalized to sum to 1, for each station with data for all 24 hours."""
    hourly_means = F.col("means")
    return (
        raw_df.filter(~is_weekend("observed_at"))
        .groupBy("station_id", F.hour("observed_at").alias("hour"))
        .agg(F.avg("traffic_volume").alias("mean"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "means"
            )
        )
        .filter(
            (F.size(hourly_means) == HOURS_PER_DAY) & (F.array_max(hourly_means) > 0)
        )
        .select(
            "station_id",
            (F.array_position(hourly_means, F.array_max(hourly_means)) - 1)
            .cast("int")
            .alias("peak_hour"),
            let(
                array_sum(hourly_means),
                lambda total: F.transform(hourly_means, lambda mean: mean / total),
            ).alias("profile"),
        )
    )


def _labelled_by_k_means(
    profiles_df: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Label profiles using the best of several concurrent k-means runs, as one may reach a poor local optimum."""
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(predictionCol="label", k=num_clusters, initSteps=num_clusters, seed=seed)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _summarize_clusters(labelled_df: DataFrame) -> list[dict]:
    """Collect one summary per cluster, sorted by the cluster's smallest station ID."""
    profile = F.col("profile")
    clusters_df = labelled_df.groupBy("label").agg(
        F.min("station_id").alias("first_station"),
        F.count("*").alias("stations"),
        F.array(*[F.avg(profile[hour]) for hour in range(HOURS_PER_DAY)]).alias(
            "mean_profile"
        ),
        F.when(F.min(profile) != F.max(profile), F.max(profile)).alias("spare_profile"),
    )
    return sorted(
        (row.asDict() for row in clusters_df.collect()),
        key=lambda cluster: cluster["first_station"],
    )


def cluster_stations(
    raw_df: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster the stations and return their assignments (with distance to the centroid) and the centroids.

    Fewer than `num_clusters` clusters are returned only if there are too few distinct profiles.
    """
    profiles_df = written(build_weekday_profiles(raw_df))
    num_clusters = min(num_clusters, profiles_df.select("profile").distinct().count())
    if num_clusters < 2:
        labelled_df = profiles_df.withColumn("label", F.lit(0))
    else:
        labelled_df = _labelled_by_k_means(profiles_df, num_clusters, num_restarts)

    # K-means may leave a cluster empty. Fill it by reassigning one profile from a cluster with several distinct ones.
    clusters = _summarize_clusters(labelled_df)
    while len(clusters) < num_clusters and (
        spare_profile := next(
            filter(None, (cluster["spare_profile"] for cluster in clusters)), None
        )
    ):
        new_label = F.when(
            F.col("profile") == F.lit(spare_profile), num_clusters + len(clusters)
        )
        labelled_df = labelled_df.withColumn("label", F.coalesce(new_label, "label"))
        clusters = _summarize_clusters(labelled_df)

    numbered_clusters = [
        {**cluster, "cluster_number": number} for number, cluster in enumerate(clusters)
    ]
    centroids_df = create_small_dataframe(
        raw_df.sparkSession, CENTROIDS_SCHEMA, numbered_clusters
    )
    assignments_df = labelled_df.join(centroids_df, "label").select(
        "station_id",
        "peak_hour",
        F.array_max("profile").alias("peak_share"),
        "cluster_number",
        euclidean_distance("profile", "mean_profile").alias("distance"),
    )
    return assignments_df, centroids_df.drop("label")
