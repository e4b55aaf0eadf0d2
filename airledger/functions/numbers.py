"""Rounding, validation and statistics for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away_from_zero(number: str) -> Column:
    """Round a double column half away from zero, matching how resistances and values are stored.

    Equivalent to Spark's `round`, but avoids converting every value to a decimal string.
    """
    return F.expr(f"bigint({number} * 2) - bigint({number})")


def is_finite(number: Column | str) -> Column:
    """Return whether `number` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two SQL expressions, or null if either is constant."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"if(min({x}) < max({x}) and min({y}) < max({y}), {pearson}, null)")
