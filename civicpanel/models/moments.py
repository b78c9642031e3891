"""Fit and evaluate the linear model from sufficient statistics that Spark computes once.

A least-squares fit and its error depend on the data only through the weighted cross-product sums of
features and label, which are additive across groups of cells. One aggregation by fold or year
therefore supports any number of fits, instead of scanning the cells three times per fit. The
objective matches Spark ML's ``LinearRegression``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civicpanel.models.encoding import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    WEIGHT_COLUMN,
    indicator_name_sql,
)
from civicpanel.models.linear import INTERCEPT, LABEL_COLUMN, Hyperparameters

# Relative tolerance below which a result is treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-13

# The non-indicator terms and their pairwise products. Pairs that include the intercept come first.
_NUMERIC_TERMS = (INTERCEPT, *NUMERIC_PREDICTORS, LABEL_COLUMN)
_NUMERIC_PAIRS = tuple(combinations_with_replacement(_NUMERIC_TERMS, 2))


def product_sums(cells: DataFrame, weight: str = WEIGHT_COLUMN) -> DataFrame:
    """Sum the weighted numeric cross-products into ``totals``, per ``group`` and set of up to two ``indicators``.

    Multiplying by an indicator is equivalent to filtering, so grouping sets compute all the sums in one
    aggregation. Each cell contributes to eleven rows regardless of the number of categories.
    """
    term_cols = {
        name: F.lit(1) if name == INTERCEPT else F.col(name) for name in _NUMERIC_TERMS
    }
    totals = [
        F.sum(F.col(weight).cast("double") * term_cols[x] * term_cols[y])
        for x, y in _NUMERIC_PAIRS
    ]
    indicators = {
        f"{name}_label": F.expr(indicator_name_sql(name))
        for name in CATEGORICAL_PREDICTORS
    }
    grouping_sets = [
        ["group", *names]
        for size in range(3)
        for names in combinations(indicators, size)
    ]
    sums_df = (
        cells.withColumns(indicators)
        .groupingSets(grouping_sets, "group", *indicators)
        .agg(F.array(totals).alias("totals"))
    )
    return sums_df.select(
        "group", F.array_compact(F.array(*indicators)).alias("indicators"), "totals"
    )


def matrix_entries(row: Row) -> Iterator[tuple[str, str, float]]:
    """Yield the ``(term, term, sum)`` Gram matrix entries from one row of :func:`product_sums`."""
    if not row.indicators:
        yield from ((*pair, total) for pair, total in zip(_NUMERIC_PAIRS, row.totals))
        return
    first = row.indicators[0]
    last = row.indicators[-1]
    yield first, last, row.totals[0]
    if first == last:
        yield from (
            (first, term, total) for term, total in zip(_NUMERIC_TERMS, row.totals)
        )


@dataclass(frozen=True)
class Moments:
    """The weighted Gram matrix of a set of cells, with the intercept first and the label last.

    Coefficient vectors use the same term order without the label, so the intercept comes first.
    """

    sums: np.ndarray

    @property
    def weight(self) -> int:
        """The total weight, which is the number of requests."""
        return int(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The weighted mean of each term."""
        return self.sums[0] / self.weight

    @property
    def deviations(self) -> np.ndarray:
        """The weighted population standard deviation of each term; exactly 0 for a constant term."""
        mean_squares = np.diag(self.sums) / self.weight
        variances = mean_squares - self.means**2
        return np.sqrt(
            np.where(variances > _NOISE_TOLERANCE * mean_squares, variances, 0.0)
        )

    def mean_squared_error(self, coefs: np.ndarray) -> float:
        """Return the weighted mean squared error of the given coefficients on these cells."""
        residual_coefs = np.append(-coefs, 1.0)
        return max(
            float(residual_coefs @ self.sums @ residual_coefs) / self.weight, 0.0
        )

    def fit(self, params: Hyperparameters) -> np.ndarray:
        """Solve exactly for the coefficients. Constant features get 0, as do all features if the label is constant."""
        means, stds = self.means, self.deviations
        coefs = np.zeros(len(means) - 1)
        non_constant = np.flatnonzero(stds[:-1])
        label_std = stds[-1]
        if label_std and non_constant.size:
            term_indices = np.append(non_constant, -1)
            second_moments = self.sums / self.weight - params.fit_intercept * np.outer(
                means, means
            )
            standardised = second_moments[
                np.ix_(term_indices, term_indices)
            ] / np.outer(stds[term_indices], stds[term_indices])
            penalty = params.reg_param / label_std
            l1_ratio = params.elastic_net_param
            # Collinear indicators need an L2 term larger than rounding error to be solvable, even for pure lasso.
            l2 = np.maximum(
                penalty * (1 - l1_ratio),
                _NOISE_TOLERANCE
                * (1 + (means[non_constant] / stds[non_constant]) ** 2),
            )
            solution = _minimise(
                standardised[:-1, :-1] + np.diag(l2),
                standardised[-1, :-1],
                penalty * l1_ratio,
            )
            coefs[non_constant] = solution * label_std / stds[non_constant]
        if params.fit_intercept:
            coefs[0] = means[-1] - coefs @ means[:-1]
        return coefs


def _minimise(hessian: np.ndarray, target: np.ndarray, l1: float) -> np.ndarray:
    """Minimise ``b'Hb/2 - t'b + l1*|b|`` using feature-sign search (Lee et al., 2007).

    For fixed signs, the minimum takes one linear solve. Unlike gradient descent, this stays fast when
    large counts make the penalty relatively tiny and collinear indicators leave the system ill-conditioned.
    """
    coefs = np.linalg.solve(hessian + l1 * np.eye(len(target)), target)
    if not l1:
        return coefs

    def objective(b: np.ndarray) -> float:
        return b @ (hessian @ b / 2 - target) + l1 * np.abs(b).sum()

    signs, best_objective = np.sign(coefs), np.inf
    while True:
        active = np.flatnonzero(signs)
        candidate = np.zeros_like(coefs)
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (target - l1 * signs)[active]
        )
        flipped = np.flatnonzero(candidate * signs < 0)
        if flipped.size:
            # Step to the first zero crossing, or zero all sign-flipped coefficients if that gives a lower objective.
            step_sizes = coefs[flipped] / (coefs - candidate)[flipped]
            zero_crossing = coefs + step_sizes.min() * (candidate - coefs)
            zero_crossing[flipped[step_sizes.argmin()]] = candidate[flipped] = 0.0
            coefs = min(zero_crossing, candidate, key=objective)
            signs = np.sign(coefs)
            continue
        # No signs changed. Activate the zero coefficient with the steepest gradient, unless converged.
        coefs, signs = candidate, np.sign(candidate)
        neg_gradient = np.where(signs, 0.0, target - hessian @ coefs)
        steepest_index = np.abs(neg_gradient).argmax()
        if (
            abs(neg_gradient[steepest_index]) <= l1 + _NOISE_TOLERANCE
            or not objective(coefs) < best_objective
        ):
            return coefs
        best_objective = objective(coefs)
        signs[steepest_index] = np.sign(neg_gradient[steepest_index])
