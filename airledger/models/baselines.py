"""Baseline resistance and operating ranges of sensors."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models.groups import (
    MAX_LOCAL_VALUES,
    find_oversized_groups,
    iterate_until_converged,
)
from airledger.scratch import checkpoint

# Three standard deviations, plus a tolerance so that rounding never clips a value exactly on the boundary.
CLIP_SIGMAS = 3 * (1 + 1e-12)

CLIPPED_SCHEMA = "n_readings bigint, n_kept bigint, n_rounds int, baseline double, min_kept bigint, max_kept bigint"


def approx_resistance_quantiles(
    readings: DataFrame, sensors: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p05, p50 and p95 resistance per sensor type, within a rank error of 1 / `accuracy`."""
    quantiles = F.percentile_approx("r2", [0.05, 0.5, 0.95], accuracy).alias("at")
    return (
        readings.join(sensors, "sensor_id")
        .groupBy("description")
        .agg(F.count("*").alias("n_readings"), quantiles)
        .selectExpr("* except (at)", "at[0] as p05", "at[1] as p50", "at[2] as p95")
    )


def clipped_sensor_baseline(
    readings: DataFrame, max_local_values: int = MAX_LOCAL_VALUES
) -> DataFrame:
    """Compute each sensor's mean resistance after sigma clipping until no outliers remain."""
    histogram = checkpoint(readings.groupBy("sensor_id", "r2").count())
    oversized = find_oversized_groups(histogram, ["sensor_id"], max_local_values)
    if oversized is None:
        return _sigma_clip_local(histogram)
    return _sigma_clip_local(
        histogram.join(oversized, "sensor_id", "left_anti")
    ).unionByName(
        _sigma_clip_distributed(readings.join(oversized, "sensor_id", "left_semi"))
    )


def _sigma_clip_local(histogram: DataFrame) -> DataFrame:
    @F.pandas_udf(CLIPPED_SCHEMA)
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_sigma_clip, values, counts))

    return (
        histogram.groupBy("sensor_id")
        .agg(F.expr("sort_array(collect_list(struct(r2, count))) as bins"))
        .select("sensor_id", clip("bins.r2", "bins.count").alias("clipped"))
        .select("sensor_id", "clipped.*")
    )


def _sigma_clip(values: np.ndarray, counts: np.ndarray) -> tuple:
    """Compute a `CLIPPED_SCHEMA` row from a sensor's distinct values, sorted ascending, and their counts."""
    n_readings, n_rounds = counts.sum(), 0
    while True:
        mean = np.average(values, weights=counts)
        deviations = np.abs(values - mean)
        stddev = np.sqrt(counts @ deviations**2 / max(counts.sum() - 1, 1))
        is_inlier = deviations <= CLIP_SIGMAS * stddev
        if is_inlier.all():
            return n_readings, counts.sum(), n_rounds, mean, values[0], values[-1]
        values = values[is_inlier]
        counts = counts[is_inlier]
        n_rounds = n_rounds + 1


def _sigma_clip_distributed(readings: DataFrame) -> DataFrame:
    values = checkpoint(readings.select("sensor_id", "r2"))

    def compute_stats(
        inliers: DataFrame, n_readings_expr: str, n_rounds_expr: str
    ) -> DataFrame:
        return (
            inliers.groupBy("sensor_id")
            .agg(
                F.expr(f"{n_readings_expr} as n_readings"),
                F.expr("count(*) as n_kept"),
                F.expr(f"{n_rounds_expr} as n_rounds"),
                F.expr("avg(r2) as baseline"),
                F.expr("min(r2) as min_kept"),
                F.expr("max(r2) as max_kept"),
                F.expr(f"{CLIP_SIGMAS}d * stddev_samp(r2) as reach"),
            )
            .selectExpr(
                "*",
                "min_kept = max_kept"
                " or greatest(baseline - min_kept, max_kept - baseline) <= reach as is_settled",
            )
        )

    def clip_once(state: DataFrame) -> DataFrame:
        inliers = values.join(state, "sensor_id").where(
            "r2 between min_kept and max_kept and abs(r2 - baseline) <= reach"
        )
        return compute_stats(inliers, "max(n_readings)", "max(n_rounds) + 1")

    return iterate_until_converged(
        compute_stats(values, "count(*)", "0"), clip_once
    ).drop("reach", "is_settled")
