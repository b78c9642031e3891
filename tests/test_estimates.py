"""Test that jobs using approximation, random sampling or iterative fitting stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from civicpanel.domain import PROFILED_REQUEST_COLUMNS
from civicpanel.plans import features, quality, service, variants, volumes
from civicpanel.plans.inputs_sql import WITH_INPUTS
from civicpanel.plans.panels_sql import FULL_CALENDAR_PANEL
from tests import brute_force
from tests.checks import assert_same_rows, sql


def _assert_distinct_estimates(rows, groups):
    """Check rows of (*group key, exact count, approximate distinct count) against each group's values."""
    assert {tuple(row[:-2]): row[-2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for *key, _, estimate in rows:
        exact = len(set(groups[tuple(key)]))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approximate_borough_counts(spark, source_dir):
    groups = defaultdict(list)
    query = (
        f"{WITH_INPUTS} SELECT dataset, borough, event_year, record_key FROM records"
    )
    for dataset, borough, year, key in sql(source_dir, query).fetchall():
        for period in ("all", str(year or "undated")):
            groups[dataset, borough, period].append(key)
    _assert_distinct_estimates(
        volumes.approx_borough_counts(spark, source_dir).collect(), groups
    )


def test_approximate_column_cardinality(spark, source_dir):
    groups = defaultdict(list)
    for row in brute_force.table(source_dir, "service_requests"):
        created_at = brute_force.read_time(row["created_date"])
        for name in PROFILED_REQUEST_COLUMNS:
            groups[created_at and created_at.year, name] += (
                [] if row[name] is None else [row[name]]
            )
    _assert_distinct_estimates(
        quality.approx_column_cardinality(spark, source_dir).collect(), groups
    )


def test_approximate_quantiles_are_observed_durations_within_rank_error(
    spark, source_dir
):
    groups = defaultdict(list)
    for row in brute_force.table(source_dir, "service_requests"):
        created_at, closed_at = map(
            brute_force.read_time, (row["created_date"], row["closed_date"])
        )
        if created_at and closed_at and created_at <= closed_at:
            key = tuple(
                "Unknown" if row[name] is None else row[name]
                for name in ("borough", "complaint_type")
            )
            groups[key].append((closed_at - created_at).total_seconds())

    rows = service.approx_closing_time_quantiles(spark, source_dir).collect()
    assert {row[:2]: row.duration_count for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        durations, n = sorted(groups[row[:2]]), row.duration_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_random_split_preserves_rows_and_flags_cell_leakage(spark, source_dir):
    rows = features.random_request_split(spark, source_dir).collect()
    requests = sql(
        source_dir,
        f"{WITH_INPUTS} SELECT unique_key, created_date, borough FROM cleaned_requests",
    )
    assert_same_rows([row[:3] for row in rows], requests.fetchall())

    groups = defaultdict(list)
    for row in rows:
        for group in (
            "all",
            ("borough", row.borough),
            ("year", (row.created_date or "")[:4]),
            row[1:3],
        ):
            groups[group].append(row.split)
    for splits in groups.values():
        assert (
            abs(splits.count("train") - 0.7 * len(splits))
            <= 3 * math.sqrt(len(splits)) + 5
        )
    assert all(
        row.cell_leaks
        == (row.created_date is not None and len(set(groups[row[1:3]])) == 2)
        for row in rows
    )


def test_bootstrap_interval_approximates_reference_with_more_resamples(
    spark, sample_dir
):
    panel_pdf = sql(sample_dir, f"{FULL_CALENDAR_PANEL} ORDER BY created_date").df()
    resample_weights = np.random.default_rng(1).multinomial(
        156, np.full(156, 1 / 156), size=20_000
    )
    rows = variants.bootstrap_slope_interval(spark, sample_dir).collect()
    assert len(rows) == 5
    for row in rows:
        borough_pdf = panel_pdf[panel_pdf.borough == row.borough]
        x, y = (
            borough_pdf.complaint_counts.to_numpy(),
            borough_pdf.arrest_counts.to_numpy(),
        )
        month_index = np.unique(borough_pdf.created_date.str[:7], return_inverse=True)[
            1
        ]
        n, sx, sy, sxx, sxy = (
            resample_weights @ np.bincount(month_index, values)
            for values in (x * 0 + 1, x, y, x * x, x * y)
        )
        low, high = np.percentile(
            (n * sxy - sx * sy) / (n * sxx - sx * sx), [2.5, 97.5]
        )
        assert (row.slope, row.resamples) == (
            pytest.approx(np.polyfit(x, y, 1)[0]),
            1_000,
        )
        assert (row.lower_bound, row.upper_bound) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )


def test_bootstrap_of_constant_series_is_undefined(spark, empty_dir):
    intervals_df = variants.bootstrap_slope_interval(spark, empty_dir).drop("borough")
    assert_same_rows(intervals_df, [(None, 1_000, None, None)] * 5)


class CalendarDesignMatrix:
    """Design matrix for the full calendar panel, ordered to match a job's output rows."""

    def __init__(self, source_dir, rows):
        counts = {
            row[:2]: row[2:] for row in sql(source_dir, FULL_CALENDAR_PANEL).fetchall()
        }
        assert sorted(row[:2] for row in rows) == sorted(counts)
        cells = [brute_force.Cell(*row[:2], *counts[row[:2]]) for row in rows]
        assert [row.split for row in rows] == [cell.split for cell in cells]
        indicator_names = sorted({name for cell in cells for name in cell.indicators})
        self.x = np.array(
            [
                [
                    math.log1p(cell.requests),
                    *(name in cell.features for name in indicator_names),
                ]
                for cell in cells
            ]
        )
        self.arrests = np.array([cell.arrests for cell in cells])
        self.training = np.array([cell.split == "train" for cell in cells])

    def assert_linear(self, linear_predictor):
        assert self.x @ np.linalg.lstsq(self.x, linear_predictor)[0] == pytest.approx(
            linear_predictor, abs=1e-5
        )

    def lowest_loss(self, y, loss_fn, inverse_link, variance_fn):
        """Return the minimum training loss found by Newton's method with step halving."""
        x, y, linear_predictor = (
            self.x[self.training],
            y[self.training],
            np.zeros(self.training.sum()),
        )
        for _ in range(30):
            newton_step = (
                x
                @ np.linalg.lstsq(
                    (x.T * variance_fn(inverse_link(linear_predictor))) @ x,
                    x.T @ (y - inverse_link(linear_predictor)),
                )[0]
            )
            linear_predictor = min(
                (
                    linear_predictor + newton_step / 2**halvings
                    for halvings in range(12)
                ),
                key=lambda candidate: loss_fn(y, candidate),
            )
        return loss_fn(y, linear_predictor)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_poisson_model_minimises_deviance(spark, request, data):
    def deviance(y, linear_predictor):
        return np.mean(
            2
            * (
                y * (np.log(np.maximum(y, 1)) - linear_predictor)
                - y
                + np.exp(np.minimum(linear_predictor, 50))
            )
        )

    source_dir = request.getfixturevalue(f"{data}_dir")
    rows = variants.poisson_arrest_model(spark, source_dir).collect()
    design = CalendarDesignMatrix(source_dir, rows)
    linear_predictor = np.log([row.expected_arrests for row in rows])
    assert [row.arrest_counts for row in rows] == design.arrests.tolist()
    design.assert_linear(linear_predictor)
    min_loss = design.lowest_loss(design.arrests, deviance, np.exp, lambda mean: mean)
    assert (
        deviance(design.arrests[design.training], linear_predictor[design.training])
        <= min_loss * 1.0001 + 1e-5
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_busy_day_classifier_minimises_log_loss(spark, request, data, output_dir):
    def log_loss(y, logits):
        return np.mean(np.logaddexp(0, logits) - y * logits)

    source_dir = request.getfixturevalue(f"{data}_dir")
    rows = variants.busy_day_classifier(spark, source_dir, output_dir).collect()
    design = CalendarDesignMatrix(source_dir, rows)
    boroughs = np.array([row.borough for row in rows])
    mean_arrests = {
        borough: design.arrests[design.training & (boroughs == borough)].mean()
        for borough in set(boroughs)
    }
    is_busy = design.arrests > [mean_arrests[borough] for borough in boroughs]
    assert [row.busy for row in rows] == is_busy.tolist()

    probabilities = np.array([row.probability for row in rows])
    logits = np.log(probabilities / (1 - probabilities))
    design.assert_linear(logits)
    min_loss = design.lowest_loss(
        is_busy * 1.0,
        log_loss,
        lambda z: (1 + np.tanh(z / 2)) / 2,
        lambda p: p * (1 - p),
    )
    assert (
        log_loss(is_busy[design.training], logits[design.training])
        <= min_loss * 1.0001 + 1e-5
    )

    (auc,) = spark.read.parquet(f"{output_dir}/results/busy_day_accuracy").first()
    concordance = np.sign(
        probabilities[~design.training & is_busy][:, None]
        - probabilities[~design.training & ~is_busy]
    )
    assert auc == (
        pytest.approx((1 + concordance.mean()) / 2) if concordance.size else None
    )
