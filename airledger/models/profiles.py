"""Cluster and forecast the official time series using their daily profiles."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.functions.pollutants import (
    MEASUREMENT_KEY,
    SERIES_KEY,
    is_valid_measurement,
)
from airledger.functions.times import hours_between, add_hours
from airledger.scratch import checkpoint, checkpoint_lookup_table

MIN_ROWS_PER_HOUR = 3
MIN_HISTORY_ROWS = 72

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
KMEANS_SEEDS = (1, 2, 3)

# Half-lives in hours for the daily profile weights, the current level weights, and the decay of
# that level back to the baseline over the forecast horizon.
SHAPE_HALF_LIFE = 14 * 24
LEVEL_HALF_LIFE = 6
DECAY_HALF_LIFE = 48


def cluster_daily_profiles(measurements: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster series by their average daily profile, normalized to a mean of one."""
    profiles = (
        measurements.filter(is_valid_measurement())
        .groupBy(*SERIES_KEY, F.hour("ts").alias("hour"))
        .agg(F.expr("count(*) as n"), F.expr("avg(value) as mean"))
        .filter(f"n >= {MIN_ROWS_PER_HOUR}")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(hour, mean))).mean as means"),
            F.expr("avg(mean) as level"),
        )
        .filter("size(means) = 24 and level > 0")
        .selectExpr(*SERIES_KEY, "transform(means, mean -> mean / level) as profile")
    )
    profiles = checkpoint(profiles)
    # K-means fails if initialization finds fewer distinct points than the requested number of clusters.
    n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.selectExpr("*", "0 as cluster", "0d as distance")

    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=5,
            maxIter=100,
            tol=1e-6,
            predictionCol="cluster",
        )
        for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    clustered = checkpoint(
        min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
    )
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> pow(a - b, 2))"
    return clustered.join(checkpoint_lookup_table(centroids), "cluster").selectExpr(
        *SERIES_KEY,
        "profile",
        "cluster",
        f"sqrt(reduce({squared_diffs}, 0d, (a, b) -> a + b)) as distance",
    )


def forecast_pollutants(
    measurements: DataFrame, cutoff: datetime, horizon_hours: int = 24
) -> DataFrame:
    """Forecast each series `horizon_hours` ahead from data up to `cutoff`, which must be on the hour.

    The forecast is the series' baseline for that hour of day, scaled by the ratio of its recent
    values to their baselines. `actual` is the observed value, if any.
    """
    valid_rows = measurements.filter(is_valid_measurement()).withColumn(
        "age", hours_between("ts", F.lit(cutoff))
    )
    # The weight floor prevents a zero total weight for series with only very old rows.
    profile_weight = f"(pow(0.5, age / {SHAPE_HALF_LIFE}) + 1e-6)"
    level_weight = f"pow(0.5, age / {LEVEL_HALF_LIFE})"
    models = (
        valid_rows.filter("age >= 0")
        .groupBy(*SERIES_KEY, F.hour("ts").alias("hour"))
        .agg(
            F.expr("count(*) as n"),
            F.expr(f"sum({profile_weight} * value) / sum({profile_weight}) as usual"),
            F.expr(f"sum({level_weight} * value) as recent"),
            F.expr(f"sum({level_weight}) as recent_weight"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sum(n) as n"),
            F.expr(
                "map_from_entries(collect_list(struct(hour, usual))) as usual_by_hour"
            ),
            F.expr("avg(usual) as mean"),
            # Add one pseudo-observation at the baseline to stabilize series with few recent rows.
            F.expr(
                "try_divide(sum(recent) + avg(usual), sum(recent_weight * usual) + avg(usual)) as level"
            ),
        )
        .filter(f"n >= {MIN_HISTORY_ROWS}")
    )
    actuals = valid_rows.filter(f"-age between 1 and {horizon_hours}").selectExpr(
        *MEASUREMENT_KEY, "value as actual"
    )
    scale = f"1 + (coalesce(level, 1) - 1) * pow(0.5, lead / {DECAY_HALF_LIFE})"
    return (
        models.selectExpr("*", f"explode(sequence(1L, {horizon_hours})) as lead")
        .withColumn("ts", add_hours(F.lit(cutoff), F.col("lead")))
        .withColumn(
            "predicted", F.expr(f"coalesce(usual_by_hour[hour(ts)], mean) * ({scale})")
        )
        .join(actuals, MEASUREMENT_KEY, "left")
        .select(*MEASUREMENT_KEY, "actual", "predicted")
    )
