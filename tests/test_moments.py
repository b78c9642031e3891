"""Tests that fits from the weighted Gram matrix minimise the objective, even with large counts or few cells."""

from datetime import date, timedelta

import numpy as np
import pytest

from civicpanel.models.linear import PARAM_GRID
from civicpanel.models.moments import Moments
from tests.brute_force import Cell, LinearProblem


def _generate_cells(seed, size, volume):
    """Generate cells with about ``volume`` requests each across three boroughs, plus a few misspelled boroughs."""
    rng = np.random.default_rng(seed)
    days = [
        str(date(2010, 1, 1) + timedelta(days=int(offset)))
        for offset in rng.integers(1_500, size=size)
    ]
    cells = [Cell(day, f"typo {day}", 1) for day in days[:4]]
    for day in days:
        borough = int(rng.integers(3))
        request_count = 1 + int(volume * rng.gamma(4, 0.25))
        cells.append(
            Cell(
                day,
                str(borough),
                request_count,
                1 + int(request_count * (0.1 * borough + rng.random())),
            )
        )
    return cells


def _assert_fits_minimise_objective(cells):
    """Assert that the fit satisfies the KKT optimality conditions for every hyperparameter combination."""
    problem = LinearProblem(cells)
    augmented_matrix = np.column_stack([np.ones(len(cells)), problem.x, problem.y])
    moments = Moments(
        (augmented_matrix.T * [cell.requests for cell in cells]) @ augmented_matrix
    )
    has_variance = problem.sx > 0

    for params in PARAM_GRID:
        coefs = moments.fit(params)
        residuals = (
            problem.w * (problem.y - augmented_matrix[:, :-1] @ coefs) / problem.sy
        )
        assert abs(residuals.sum()) < 1e-9 if params.fit_intercept else coefs[0] == 0
        assert not coefs[1:][~has_variance].any()

        penalty = params.reg_param / problem.sy
        l1_ratio = params.elastic_net_param
        std_coefs = (coefs[1:] * problem.sx / problem.sy)[has_variance]
        neg_grad = (
            residuals @ problem.x[:, has_variance] / problem.sx[has_variance]
            - penalty * (1 - l1_ratio) * std_coefs
        )
        violations = np.where(
            std_coefs,
            np.abs(neg_grad - penalty * l1_ratio * np.sign(std_coefs)),
            np.abs(neg_grad) - penalty * l1_ratio,
        )
        assert violations.max() < 1e-7, params


@pytest.mark.parametrize("volume", [3, 1_000, 10_000_000])
@pytest.mark.parametrize("size", [2, 12, 2_000])
@pytest.mark.parametrize("seed", range(3))
def test_fits_satisfy_kkt_conditions_across_param_grid(seed, size, volume):
    _assert_fits_minimise_objective(_generate_cells(seed, size, volume))


def test_solver_converges_when_one_cell_dominates_weights():
    _assert_fits_minimise_objective(_generate_cells(seed=3, size=1, volume=100_000))


def test_solver_does_not_stop_early_when_gradient_equals_l1_penalty():
    _assert_fits_minimise_objective(
        [*_generate_cells(seed=14, size=3, volume=1), Cell("2011-07-04", "1", 2, 1)]
    )
