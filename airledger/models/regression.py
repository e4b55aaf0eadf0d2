"""Grouped ordinary least squares (OLS) regression."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance below which a term's variation is rounding error and the term is treated as constant.
EPSILON = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    target: str,
    min_rows: int,
) -> DataFrame:
    """Return the OLS `intercept` and named coefficients for each group with at least `min_rows` rows.

    Spark aggregates means and covariances, so groups can be any size; only the small system of normal
    equations is solved in NumPy. Constant or collinear terms get the minimum-norm solution.
    """
    variables = [*terms.values(), target]
    means_sql = ", ".join(f"avg({variable})" for variable in variables)
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a, b in product(terms.values(), variables)
    )

    @F.pandas_udf(", ".join(f"{name} double" for name in ["intercept", *terms]))
    def solve(mean: pd.Series, covariance: pd.Series) -> pd.DataFrame:
        shape = (len(mean), len(terms), len(variables))
        return pd.DataFrame(
            _solve_normal_equations(np.stack(mean), np.stack(covariance).reshape(shape))
        )

    return (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) as n"),
            F.expr(f"array({means_sql}) as mean"),
            F.expr(f"array({covariances_sql}) as covariance"),
        )
        .where(f"n >= {min_rows}")
        .select(*keys, solve("mean", "covariance").alias("fit"))
        .select(*keys, "fit.*")
    )


def _solve_normal_equations(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Solve a batch of normal equations using standardized terms. The target is the last variable."""
    term_cov = covariances[:, :, :-1]
    target_cov = covariances[:, :, -1]
    stddev = np.sqrt(np.einsum("gii->gi", term_cov))
    has_variance = stddev > EPSILON * np.abs(means[:, :-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlations = np.nan_to_num(term_cov * scale[:, :, None] * scale[:, None, :])
    pseudoinverse = np.linalg.pinv(correlations, rcond=EPSILON, hermitian=True)
    slopes = np.einsum("gij,gj->gi", pseudoinverse, target_cov * scale) * scale
    return np.column_stack(
        [means[:, -1] - (slopes * means[:, :-1]).sum(axis=1), slopes]
    )
