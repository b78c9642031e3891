"""Frequency-weighted aggregates. A row with weight n represents n identical observations.

Undefined results are null, never NaN. Constant columns are detected by comparing min and max, because
their floating-point variance may not be exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(x: Column) -> Column:
    """Check whether the column has more than one distinct value."""
    return F.min(x) < F.max(x)


def mean(x: Column, weight: Column) -> Column:
    """Compute the weighted mean, ignoring rows with a null weight."""
    return F.try_divide(F.sum(weight.cast("double") * x), F.sum(weight))


def covariance(x: Column, y: Column, weight: Column) -> Column:
    """Compute the weighted population covariance."""
    return mean(x.cast("double") * y, weight) - mean(x, weight) * mean(y, weight)


def variance(x: Column, weight: Column) -> Column:
    """Compute the weighted population variance."""
    return F.abs(covariance(x, x, weight))


def root_mean_square(x: Column, weight: Column) -> Column:
    """Compute the weighted root mean square, which is the RMSE when ``x`` is a prediction error."""
    return F.sqrt(mean(x * x, weight))


def r_squared(label: Column, error: Column, weight: Column) -> Column:
    """Compute the weighted R-squared: 1 - MSE / label variance."""
    return F.when(
        is_non_constant(label),
        1 - F.try_divide(mean(error * error, weight), variance(label, weight)),
    )


def pearson(cov_xy: Column, var_x: Column, var_y: Column) -> Column:
    """Compute the Pearson correlation from a covariance and two variances with the same scale factor."""
    r = F.try_divide(cov_xy.cast("double"), F.sqrt(var_x) * F.sqrt(var_y))
    return F.when(
        (var_x > 0) & (var_y > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


def correlation(x: Column, y: Column, weight: Column) -> Column:
    """Compute the weighted Pearson correlation."""
    r = pearson(covariance(x, y, weight), variance(x, weight), variance(y, weight))
    return F.when(is_non_constant(x) & is_non_constant(y), r)


def to_exact_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products and their sums do not overflow or lose precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def scaled_covariance(n: int, sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
    """Compute ``n * n`` times the covariance of two series of ``n`` counts from their sums.

    Zeros do not affect the sums, so sparse series need no zero-filling. If ``sum_xy`` is computed
    from counts cast with :func:`to_exact_decimal`, the result is exact and is 0 for a constant series.
    """
    return n * sum_xy - to_exact_decimal(sum_x) * to_exact_decimal(sum_y)


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values (at most 33 kB, standard error 0.6%).

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 15)
