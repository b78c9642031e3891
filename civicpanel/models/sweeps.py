"""Model sweeps over the same cells: cross-validation, grid search, regularisation paths, ablations, backtests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from math import sqrt
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civicpanel.models.encoding import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    WEIGHT_COLUMN,
    get_predictor_name,
)
from civicpanel.models.linear import (
    PARAM_GRID,
    INTERCEPT,
    LABEL_COLUMN,
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
)
from civicpanel.models.moments import Moments, matrix_entries, product_sums
from civicpanel.operators.cells import NUM_FOLDS

# Group IDs for a sweep over the train/test split.
TRAINING_GROUPS = tuple(range(NUM_FOLDS))
HELD_OUT_GROUPS = (NUM_FOLDS,)


@dataclass
class FitResult:
    """The coefficients and test metrics of one fit. Metrics that are undefined on empty data are None."""

    train_rows: int
    test_rows: int
    coefficients: dict[str, float] = field(default_factory=dict)
    objective: float | None = None
    rmse: float | None = None
    r2: float | None = None
    mean_actual: float | None = None
    mean_prediction: float | None = None


def _objective(
    params: Hyperparameters, mse: float, scaled_coefs: np.ndarray, label_std: float
) -> float:
    """Compute the elastic net objective. ``scaled_coefs`` is each coefficient times its feature's standard deviation."""
    if not label_std:
        return 0.0
    l1_penalty = params.elastic_net_param * np.abs(scaled_coefs).sum()
    l2_penalty = (
        (1 - params.elastic_net_param) * (scaled_coefs**2).sum() / (2 * label_std)
    )
    return float(mse / 2 + params.reg_param * (l1_penalty + l2_penalty))


class Sweep:
    """Fits models from the collected :func:`product_sums` without rescanning the cells."""

    def __init__(self, sums: Sequence[Row], features: Sequence[str]) -> None:
        self._terms = [INTERCEPT, *features, LABEL_COLUMN]
        term_index = {name: index for index, name in enumerate(self._terms)}
        self._sums: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros((len(term_index), len(term_index)))
        )
        for row in sums:
            matrix = self._sums[row.group]
            for left, right, total in matrix_entries(row):
                matrix[term_index[left], term_index[right]] = matrix[
                    term_index[right], term_index[left]
                ] = total

    def run(
        self,
        train_groups: Sequence[int],
        test_groups: Sequence[int],
        param_grid: Sequence[Hyperparameters] = (DEFAULT_HYPERPARAMETERS,),
        predictors: Sequence[str] = PREDICTORS,
    ) -> list[FitResult]:
        """Fit each hyperparameter set on ``train_groups`` and evaluate it on ``test_groups``."""
        train_sums, test_sums = (
            sum(self._sums[group] for group in groups)
            for groups in (train_groups, test_groups)
        )
        term_indices = [
            index
            for index, name in enumerate(self._terms)
            if name in (INTERCEPT, LABEL_COLUMN, *predictors)
            or (get_predictor_name(name) in predictors and train_sums[0, index])
        ]
        train_moments, test_moments = (
            Moments(sums[np.ix_(term_indices, term_indices)])
            for sums in (train_sums, test_sums)
        )
        results = [
            FitResult(train_moments.weight, test_moments.weight) for _ in param_grid
        ]
        if not train_moments.weight:
            return results
        *feature_stds, label_std = train_moments.deviations
        for result, params in zip(results, param_grid):
            coefs = train_moments.fit(params)
            result.coefficients = {
                self._terms[index]: value
                for index, value in zip(term_indices, coefs.tolist())
            }
            result.objective = _objective(
                params,
                train_moments.mean_squared_error(coefs),
                coefs * feature_stds,
                label_std,
            )
            if test_moments.weight:
                test_mse = test_moments.mean_squared_error(coefs)
                test_label_std = float(test_moments.deviations[-1])
                result.rmse = sqrt(test_mse)
                result.r2 = 1 - test_mse / test_label_std**2 if test_label_std else None
                result.mean_actual = float(test_moments.means[-1])
                result.mean_prediction = float(test_moments.means[:-1] @ coefs)
        return results


def sweep_by_group(
    cells: DataFrame, group_col: Column, weight: str = WEIGHT_COLUMN
) -> Sweep:
    """Build a sweep over panel cells divided into a few numbered groups, such as folds or years.

    ``weight`` names the column holding the number of requests each cell represents. The data collected
    to the driver scales with the number of features, not the number of requests.
    """
    sums = product_sums(cells.withColumn("group", group_col), weight).collect()
    return Sweep(
        sums,
        sorted(
            {*NUMERIC_PREDICTORS, *(name for row in sums for name in row.indicators)}
        ),
    )


def sweep_by_fold(cells: DataFrame) -> Sweep:
    """Build a sweep over the ``TRAINING_GROUPS`` folds and the ``HELD_OUT_GROUPS`` cells."""
    return sweep_by_group(cells, F.coalesce("fold", F.lit(NUM_FOLDS)))


def cross_validate(
    sweep: Sweep, param_grid: Sequence[Hyperparameters] = (DEFAULT_HYPERPARAMETERS,)
) -> dict[Hyperparameters, tuple[FitResult, ...]]:
    """Evaluate each hyperparameter set on every fold after fitting on the remaining folds."""
    fold_results = [
        sweep.run(
            [other for other in TRAINING_GROUPS if other != fold], [fold], param_grid
        )
        for fold in TRAINING_GROUPS
    ]
    return dict(zip(param_grid, zip(*fold_results)))


def mean_rmse(fold_results: Iterable[FitResult]) -> float | None:
    """Return the unweighted mean RMSE across folds, skipping those where it is undefined."""
    scores = [result.rmse for result in fold_results if result.rmse is not None]
    return fmean(scores) if scores else None


def grid_scores(
    sweep: Sweep, param_grid: Sequence[Hyperparameters] = PARAM_GRID
) -> dict[Hyperparameters, float | None]:
    """Map each hyperparameter set to its cross-validated RMSE, or to None if any fold is empty."""
    return {
        params: (
            mean_rmse(fold_results)
            if all(result.test_rows for result in fold_results)
            else None
        )
        for params, fold_results in cross_validate(sweep, param_grid).items()
    }
