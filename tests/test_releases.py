"""Test model releases, charts, result refreshes and drift against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pytest

from civicpanel.plans import charts, releases
from tests import brute_force, made_up
from tests.brute_force import (
    LinearProblem,
    build_panel,
    filter_split,
    latest,
    predict,
    readings,
    count_requests,
    rmse_and_r2,
)
from tests.checks import assert_same_rows, data_file_mtimes
from tests.test_restarts import Stopped, inject_failure


def _landed_cells(source_dir):
    requests = brute_force.cleaned_request_files(source_dir)
    arrests = brute_force.cleaned_arrest_files(source_dir)
    return build_panel(
        [(row[1], row[4]) for row in requests], [row[1:3] for row in arrests]
    )


def test_released_model_is_optimal_and_residual_chart_does_not_refit(
    spark, sample_dir, output_dir
):
    cells = _landed_cells(sample_dir)
    problem = LinearProblem(filter_split(cells, "train"))
    test_cells = filter_split(cells, "test")
    rows = releases.release_tuned_model(spark, sample_dir, output_dir).collect()
    coefficients = {row.feature: row.coefficient for row in rows}
    hyperparams = rows[0][2:5]
    assert coefficients.keys() == {"intercept", *problem.names}
    min_objective = problem.objective(
        problem.elastic_net(*hyperparams), *hyperparams[1:]
    )
    assert problem.objective(coefficients, *hyperparams[1:]) <= 1.001 * min_objective
    assert_same_rows(
        {row[6:] for row in rows},
        [(count_requests(test_cells), *rmse_and_r2(coefficients, test_cells))],
    )

    mtimes_before = data_file_mtimes(output_dir)
    chart_df = releases.publish_residual_chart(spark, sample_dir, output_dir)
    assert mtimes_before.items() < data_file_mtimes(output_dir).items()
    actual, predicted = brute_force.predict_per_request(coefficients, test_cells)
    trend = np.polynomial.Polynomial.fit(actual - predicted, actual, 1)
    points = [
        (*cell.key, cell.requests, cell.arrests, predict(coefficients, cell))
        for cell in test_cells
    ]
    assert_same_rows(
        chart_df,
        [(*p, p[3] - p[4], float(trend(p[3] - p[4])), *hyperparams) for p in points],
        1e-7,
    )


def _expected_scores(requests, arrests):
    cells = build_panel(
        [row.cell for row in latest(requests)], [row.cell for row in arrests]
    )
    coefficients = LinearProblem(filter_split(cells, "train")).ridge()
    return {
        (*cell.key, cell.arrests): (cell.requests, predict(coefficients, cell))
        for cell in filter_split(cells, "test")
    }


def test_refresh_propagates_updates_to_charts_after_job_failure(
    spark, awkward_dir, output_dir, monkeypatch
):
    tables = "service_requests", "request_updates", "arrests"
    requests, updates, arrests = (readings(awkward_dir, name) for name in tables)
    before = _expected_scores(requests, arrests)
    after = _expected_scores(requests + updates, arrests)
    expected = []
    for cell in before.keys() | after.keys():
        counts, predictions = zip(
            before.get(cell, (0, None)), after.get(cell, (0, None))
        )
        expected.append((*cell, *counts, *predictions))

    inject_failure(monkeypatch, charts, "correlations", 2)
    with pytest.raises(Stopped):
        releases.refresh_stale_results(spark, awkward_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/charts/correlation").count() == 0
    raw_mtimes = data_file_mtimes(f"{output_dir}/raw")

    assert_same_rows(
        releases.refresh_stale_results(spark, awkward_dir, output_dir), expected, 1e-6
    )
    points_df = spark.read.parquet(f"{output_dir}/charts/residual_points").select(
        "point_count", "prediction"
    )
    assert_same_rows(points_df, after.values(), 1e-6)
    output_mtimes = data_file_mtimes(output_dir)
    assert_same_rows(
        releases.refresh_stale_results(spark, awkward_dir, output_dir), expected, 1e-6
    )
    assert (
        data_file_mtimes(output_dir) == output_mtimes
        and data_file_mtimes(f"{output_dir}/raw") == raw_mtimes
    )


def test_predictor_drift_matches_reference(spark, source_dir):
    train_cells = filter_split(
        build_panel([row.cell for row in readings(source_dir, "service_requests")], []),
        "train",
    )
    datasets = (train_cells, _landed_cells(source_dir))
    expected = []
    for name in ("borough", "dayofweek", "year", "month", "counts"):
        baseline, current = Counter(), Counter()
        for histogram, cells in zip((baseline, current), datasets):
            for cell in cells:
                histogram[cell.categories.get(name, cell.requests)] += cell.requests
        diffs = np.array(
            [
                baseline[value] / baseline.total() - current[value] / current.total()
                for value in sorted(baseline + current)
            ]
        )
        distance = (
            np.abs(diffs.cumsum()).max()
            if name == "counts"
            else np.abs(diffs).sum() / 2
        )
        known_values = (
            range(min(baseline), max(baseline) + 1) if name == "counts" else baseline
        )
        unseen_count = sum(
            count for value, count in current.items() if value not in known_values
        )
        predictor = name if name == "borough" else f"complaint_{name}"
        expected.append(
            (
                predictor,
                baseline.total(),
                current.total(),
                float(distance),
                unseen_count,
            )
        )
    assert_same_rows(releases.predictor_drift(spark, source_dir), expected)


def test_drift_reports_all_rows_as_unseen_without_training_data(spark, tmp_path):
    file = made_up.make_store_object(
        "landing/page.csv", "created_date\n03/01/2015\n03/01/2015\npending\n"
    )
    drift_df = releases.predictor_drift(
        spark, made_up.write_source(tmp_path, request_files=[file])
    )
    assert_same_rows(drift_df.drop("predictor"), [(0, 2, None, 2)] * 5)


@pytest.mark.parametrize("name", releases.__all__)
def test_empty_sources(spark, empty_dir, name):
    rows = [row[1:] for row in getattr(releases, name)(spark, empty_dir).collect()]
    assert rows == ([(0, 0, None, 0)] * 5 if name == "predictor_drift" else [])
