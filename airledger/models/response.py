"""Each sensor's power-law response to NO2, fitted so that spikes and saturation barely move it.

The fit is a line through `x = ln(NO2)` and `y = ln(mean r2)` that minimizes the Huber loss. It is
found by reweighted least squares, each step of which lowers the loss. It always starts from the ordinary
least-squares line, so where many lines are equally good, a sensor's size does not pick among them.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models.groups import (
    MAX_LOCAL_VALUES,
    find_oversized_groups,
    iterate_until_converged,
)
from airledger.operators.colocation import (
    NODE_SENSOR_KEY,
    MIN_HOURS,
    join_colocated_hours,
)
from airledger.scratch import checkpoint

# Residuals beyond this size count linearly instead of quadratically.
HUBER_DELTA = 0.1

# The fit stops when a step gains less than this share of the loss.
MIN_IMPROVEMENT = 1e-9

# Below this variance `x` is constant, and the line is taken to be level.
MIN_VARIANCE = 1e-12


def fit_robust_response_curve(
    readings: DataFrame,
    packets: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """The `intercept`, `exponent` and `mean_loss` of every sensor that stands at a station."""
    no2 = measurements.where("pollutant = 'NO2' and value > 0")
    hours = join_colocated_hours(readings, packets, nodes, stations, no2)
    return fit_huber_lines(
        hours.selectExpr(*NODE_SENSOR_KEY, "ln(value) as x", "ln(mean_r2) as y")
    )


def fit_huber_lines(
    points: DataFrame, max_local_values: int = MAX_LOCAL_VALUES
) -> DataFrame:
    """Fit the columns `x` and `y` of each sensor that has enough hours."""
    points = checkpoint(points)
    oversized = find_oversized_groups(
        points, NODE_SENSOR_KEY, max(max_local_values, MIN_HOURS)
    )
    if oversized is None:
        return _fit_local(points)
    return _fit_local(points.join(oversized, NODE_SENSOR_KEY, "left_anti")).unionByName(
        _fit_distributed(
            checkpoint(points.join(oversized, NODE_SENSOR_KEY, "left_semi"))
        )
    )


def _fit_local(points: DataFrame) -> DataFrame:
    @F.pandas_udf("intercept double, exponent double, mean_loss double")
    def fit(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_fit_huber_line, x, y))

    return (
        points.groupBy(*NODE_SENSOR_KEY)
        .agg(
            F.expr("count(*) as n_hours"),
            F.expr("sort_array(collect_list(struct(x, y))) as hours"),
        )
        .where(f"n_hours >= {MIN_HOURS}")
        .select(*NODE_SENSOR_KEY, "n_hours", fit("hours.x", "hours.y").alias("fit"))
        .select(*NODE_SENSOR_KEY, "n_hours", "fit.*")
    )


def _fit_huber_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    weights, previous_loss = np.ones_like(x), np.inf
    while True:
        weights = weights / weights.sum()
        mean_x, mean_y = weights @ x, weights @ y
        variance = weights @ (x - mean_x) ** 2
        slope = (
            weights @ ((x - mean_x) * y) / variance if variance > MIN_VARIANCE else 0.0
        )
        intercept = mean_y - slope * mean_x
        misses = np.abs(y - intercept - slope * x)
        clipped = np.minimum(misses, HUBER_DELTA)
        loss = clipped @ (misses - clipped / 2) / len(x)
        if loss >= previous_loss * (1 - MIN_IMPROVEMENT):
            return intercept, slope, loss
        weights = 1 / np.maximum(misses, HUBER_DELTA)
        previous_loss = loss


def _fit_distributed(points: DataFrame) -> DataFrame:
    """The same steps as `_huber_line`. One aggregation scores a line and proposes the next."""

    def mean(term: str) -> str:
        return f"(sum(weight * {term}) / sum(weight))"

    variance = f"({mean('x * x')} - pow({mean('x')}, 2))"
    covariance = f"({mean('x * y')} - {mean('x')} * {mean('y')})"
    slope = f"if({variance} > {MIN_VARIANCE}, {covariance} / {variance}, 0)"
    loss = f"avg(least(miss, {HUBER_DELTA}) * (miss - least(miss, {HUBER_DELTA}) / 2))"
    next_line = (
        F.expr(f"{mean('y')} - {slope} * {mean('x')} as next_intercept"),
        F.expr(f"{slope} as next_exponent"),
    )

    def advance(state: DataFrame) -> DataFrame:
        return (
            points.join(state, NODE_SENSOR_KEY)
            .selectExpr("*", "abs(y - next_intercept - next_exponent * x) as miss")
            .selectExpr("*", f"1 / greatest(miss, {HUBER_DELTA}) as weight")
            .groupBy(*NODE_SENSOR_KEY)
            .agg(
                F.expr("count(*) as n_hours"),
                F.expr("first(next_intercept) as intercept"),
                F.expr("first(next_exponent) as exponent"),
                F.expr(f"{loss} as mean_loss"),
                *next_line,
                F.expr(
                    f"{loss} >= first(mean_loss) * (1 - {MIN_IMPROVEMENT}) as is_settled"
                ),
            )
        )

    unweighted = points.withColumn("weight", F.lit(1.0)).groupBy(*NODE_SENSOR_KEY)
    start = unweighted.agg(*next_line, F.expr("double('inf') as mean_loss"))
    fits = iterate_until_converged(advance(checkpoint(start)), advance)
    return fits.drop("next_intercept", "next_exponent", "is_settled")
