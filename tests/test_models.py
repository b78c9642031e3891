"""Tests for the linear model and its downstream jobs, using fits on the full design matrix as the reference."""

import math
from collections import Counter, defaultdict
from copy import copy

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS
from civicpanel.models.linear import PARAM_GRID, Hyperparameters
from civicpanel.plans import (
    charts,
    charts_sql,
    diagnostics,
    features,
    panels,
    training,
    validation,
    variants,
)
from civicpanel.plans.inputs_sql import WITH_INPUTS
from civicpanel.plans.stages import run_all_stages
from civicpanel.streaming.jobs import stream_score_cells
from tests import brute_force, made_up
from tests.brute_force import (
    LinearProblem,
    filter_split,
    predict_per_request,
    predict,
    count_requests,
    rmse_and_r2,
)
from tests.checks import assert_same_rows, data_file_mtimes, sql

TOLERANCE = 1e-7


class ReferenceStudy:
    """Cleaned requests, panel cells and default ridge fit for a source directory, computed without Spark."""

    def __init__(self, source_dir):
        self.dir = source_dir
        columns = "created_date, borough, unique_key, closed_date, complaint_type"
        self.requests = sql(
            source_dir, f"{WITH_INPUTS} SELECT {columns} FROM cleaned_requests"
        ).fetchall()
        arrests = sql(
            source_dir,
            f"{WITH_INPUTS} SELECT created_date, borough FROM cleaned_arrests",
        ).fetchall()
        self.cells = brute_force.build_panel(
            [row[:2] for row in self.requests], arrests
        )
        self.training, self.held_out = filter_split(self.cells, "train"), filter_split(
            self.cells, "test"
        )
        self.fit = LinearProblem(self.training).ridge()
        cells_by_key = {cell.key: cell for cell in self.held_out}
        self.held_out_requests = [
            (row, cells_by_key[row[:2]])
            for row in self.requests
            if row[:2] in cells_by_key
        ]

    def residual(self, cell):
        return cell.arrests - predict(self.fit, cell)

    def folds(self):
        """Return the training and validation cells for each cross-validation fold."""
        return [
            (
                [cell for cell in self.training if cell.fold != fold],
                [cell for cell in self.training if cell.fold == fold],
            )
            for fold in range(3)
        ]

    def trend(self):
        actual, predicted = predict_per_request(self.fit, self.held_out)
        slope, intercept = np.polyfit(actual - predicted, actual, 1).tolist()
        return (
            len(actual),
            slope,
            intercept,
            float(np.corrcoef(actual - predicted, actual)[0, 1] ** 2),
        )


@pytest.fixture
def study(source_dir):
    return ReferenceStudy(source_dir)


def test_ridge_coefficients(spark, study):
    assert_same_rows(
        training.ridge_coefficients(spark, study.dir), study.fit.items(), TOLERANCE
    )


def test_feature_vectors(spark, study):
    rows = features.feature_vectors(spark, study.dir).collect()
    expected = [
        (*cell.key, name, cell.split, value)
        for cell in study.cells
        for name, value in cell.features.items()
        if value and name in study.fit
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    slots = {(row.feature, row.slot) for row in rows}
    assert (
        len(slots) == len(dict(slots)) == len({slot for _, slot in slots if slot >= 0})
    )


def test_training_persists_predictions_and_metrics(spark, study, output_dir):
    def build_category_index(predictor):
        counts = Counter()
        for cell in study.training:
            counts[cell.categories[predictor]] += cell.requests
        labels = sorted(counts, key=lambda value: (-counts[value], value))
        return defaultdict(
            lambda: float(len(labels)),
            {value: float(index) for index, value in enumerate(labels)},
        )

    borough_index = build_category_index("borough")
    weekday_index = build_category_index("dayofweek")
    expected = []
    for request, cell in study.held_out_requests:
        borough, weekday, year, month = cell.categories.values()
        values = (
            weekday,
            cell.features["complaint_weekend"],
            year,
            month,
            cell.requests,
            cell.arrests,
        )
        expected.append(
            (
                *request,
                *values,
                borough_index[borough],
                weekday_index[weekday],
                predict(study.fit, cell),
            )
        )
    assert_same_rows(
        training.train_arrest_model(spark, study.dir, output_dir), expected, TOLERANCE
    )

    cv_rmse = float(
        np.mean(
            [
                rmse_and_r2(LinearProblem(train).ridge(), val)[0]
                for train, val in study.folds()
            ]
        )
    )
    row_counts = count_requests(study.training), count_requests(study.held_out)
    metrics = (*row_counts, cv_rmse, *rmse_and_r2(study.fit, study.held_out))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/results/accuracy"), [metrics], TOLERANCE
    )


def test_residual_jobs_reuse_predictions_until_source_changes(
    spark, study, empty_dir, output_dir
):
    expected = [
        (
            request[2],
            *cell.key,
            cell.arrests,
            predict(study.fit, cell),
            study.residual(cell),
        )
        for request, cell in study.held_out_requests
    ]
    assert_same_rows(
        diagnostics.residuals(spark, study.dir, output_dir), expected, TOLERANCE
    )
    mtimes_before = data_file_mtimes(output_dir)
    assert_same_rows(
        diagnostics.residual_trend(spark, study.dir, output_dir),
        [study.trend()],
        TOLERANCE,
    )
    assert data_file_mtimes(output_dir) == mtimes_before
    assert_same_rows(
        diagnostics.residual_trend(spark, empty_dir, output_dir),
        [(0, None, None, None)],
    )


def test_residual_bins(spark, study):
    bins = defaultdict(list)
    for cell in study.held_out:
        bins[cell.arrests, math.floor(study.residual(cell))].append(cell)
    expected = [
        (*key, count_requests(cells), len(cells)) for key, cells in bins.items()
    ]
    assert_same_rows(diagnostics.residual_bins(spark, study.dir), expected)


def test_errors_by_borough_and_year(spark, study):
    groups = defaultdict(list)
    for _, cell in study.held_out_requests:
        groups[cell.key[1], cell.day.year].append(study.residual(cell))
    expected = [
        (
            *key,
            len(errors),
            errors.mean(),
            abs(errors).mean(),
            np.sqrt((errors**2).mean()),
            abs(errors).max(),
        )
        for key, errors in zip(groups, map(np.array, groups.values()))
    ]
    assert_same_rows(
        diagnostics.error_by_borough_and_year(spark, study.dir), expected, TOLERANCE
    )


def test_plot_sample_is_representative_of_held_out_requests(spark, study):
    sample = diagnostics.residual_plot_sample(spark, study.dir).collect()
    cells_by_key = {cell.key: cell for cell in study.held_out}
    assert len(sample) == min(2_000, len(study.held_out_requests))
    assert Counter(row[:3] for row in sample) <= Counter(
        (row[2], *cell.key) for row, cell in study.held_out_requests
    )
    assert [row.residual for row in sample] == pytest.approx(
        [study.residual(cells_by_key[row[1:3]]) for row in sample]
    )
    residuals = [study.residual(cell) for _, cell in study.held_out_requests]
    assert abs(
        np.mean([row.residual for row in sample]) - np.mean(residuals)
    ) < 0.12 * np.std(residuals)


def test_model_metrics(spark, study):
    baseline = {"intercept": predict_per_request(study.fit, study.training)[0].mean()}
    expected = [
        (
            split,
            count_requests(cells),
            *rmse_and_r2(study.fit, cells),
            rmse_and_r2(baseline, cells)[0],
        )
        for split, cells in [("train", study.training), ("test", study.held_out)]
    ]
    assert_same_rows(training.model_metrics(spark, study.dir), expected, TOLERANCE)


def test_saved_model_scores_landed_requests(spark, study, tmp_path, output_dir):
    cells = brute_force.build_panel(
        [(row[1], row[4]) for row in brute_force.cleaned_request_files(study.dir)], []
    )
    expected = [
        (
            *cell.key,
            cell.requests,
            predict(study.fit, cell),
            sum(name not in study.fit for name in cell.indicators),
        )
        for cell in cells
    ]
    assert_same_rows(
        training.score_with_saved_model(spark, study.dir, output_dir),
        expected,
        TOLERANCE,
    )

    files_only_dir = made_up.add_part_file(
        tmp_path, "request_files", brute_force.table(study.dir, "request_files")
    )
    rescored_df = training.score_with_saved_model(
        spark, files_only_dir, model_dir=f"{output_dir}/models/arrests"
    )
    assert_same_rows(rescored_df, expected, TOLERANCE)


def test_final_streaming_scores_match_reference(spark, study):
    expected = [
        (*c.key, c.requests, c.arrests, predict(study.fit, c), study.residual(c))
        for c in study.cells
    ]
    assert_same_rows(stream_score_cells(spark, study.dir), expected, TOLERANCE)


def test_published_charts(spark, study):
    expected = [
        ("correlation", *row)
        for row in sql(study.dir, charts_sql.CORRELATION_MATRIX).fetchall()
    ]
    expected += [
        ("residual", "trend", *entry)
        for entry in zip(("slope", "intercept"), study.trend()[1:])
    ]
    for chart, query in [
        ("yearly", charts_sql.YEARLY_TOTALS),
        ("yearly", charts_sql.YEARLY_SUMS_ROW_GRAIN),
        ("borough", charts_sql.BOROUGH_COUNTS),
    ]:
        table = sql(study.dir, query)
        for row in table.fetchall():
            expected += [
                (chart, str(row[0]), table.columns[i], float(row[i])) for i in (-2, -1)
            ]
    assert_same_rows(charts.publish_chart_tables(spark, study.dir), expected, TOLERANCE)


def test_run_all_stages(spark, source_dir):
    requests = [
        (row[1], row[4]) for row in brute_force.cleaned_request_files(source_dir)
    ]
    arrests = [row[1:3] for row in brute_force.cleaned_arrest_files(source_dir)]
    train, test = (
        filter_split(brute_force.build_panel(requests, arrests), split)
        for split in ("train", "test")
    )
    null_date_count = sum(day is None for day, _ in requests)
    row_counts = (
        len(requests),
        len(arrests),
        null_date_count,
        count_requests(train),
        count_requests(test),
    )
    metrics = rmse_and_r2(LinearProblem(train).ridge(), test)
    assert_same_rows(
        run_all_stages(spark, source_dir), [row_counts + metrics], TOLERANCE
    )


def test_cross_validation_folds(spark, study):
    fold_metrics = [
        (
            fold,
            count_requests(train),
            count_requests(val),
            rmse_and_r2(LinearProblem(train).ridge(), val)[0],
        )
        for fold, (train, val) in enumerate(study.folds())
    ]
    expected = [
        (*metrics, sum(row[3] for row in fold_metrics) / 3) for metrics in fold_metrics
    ]
    assert_same_rows(
        validation.cross_validation_folds(spark, study.dir), expected, TOLERANCE
    )


def test_grid_search_and_tuning(spark, study, output_dir):
    folds = [(LinearProblem(train), val) for train, val in study.folds()]
    scores = {
        params: sum(
            rmse_and_r2(problem.elastic_net(*params), val)[0] for problem, val in folds
        )
        / 3
        for params in PARAM_GRID
    }
    assert len(scores) == 50
    assert_same_rows(
        validation.grid_search_scores(spark, study.dir),
        [(*p, rmse) for p, rmse in scores.items()],
        1e-4,
    )

    tuned = training.tune_arrest_model(spark, study.dir, output_dir).first()
    best_params = Hyperparameters(*tuned[1:4])
    assert scores[best_params] == pytest.approx(min(scores.values()), rel=1e-5)
    metrics = rmse_and_r2(
        LinearProblem(study.training).elastic_net(*best_params), study.held_out
    )
    assert_same_rows(
        [tuned],
        [
            (
                50,
                *best_params,
                scores[best_params],
                count_requests(study.held_out),
                *metrics,
            )
        ],
        1e-4,
    )
    assert (
        spark.read.parquet(f"{output_dir}/results/tuned_results").count()
        == tuned.test_rows
    )


def test_elastic_net_path_minimises_objective_for_each_penalty(spark, study):
    problem = LinearProblem(study.training)
    rows = validation.elastic_net_path(spark, study.dir).collect()
    for penalty in (0.001, 0.01, 0.1, 1.0, 10.0):
        coefs = {
            row.feature: row.coefficient for row in rows if row.reg_param == penalty
        }
        (objective,) = {row.objective for row in rows if row.reg_param == penalty}
        assert coefs.keys() == study.fit.keys()
        assert objective == pytest.approx(problem.objective(coefs, penalty, 0.5))
        assert objective <= problem.objective(
            problem.elastic_net(True, penalty, 0.5), penalty, 0.5
        ) * (1 + 1e-9)


def test_feature_ablation(spark, study):
    expected = []
    for dropped in (
        "none",
        "complaint_counts",
        "borough",
        "dayofweek",
        "year",
        "month",
    ):
        problem = LinearProblem(
            study.training,
            [dropped, "complaint_weekend"] if dropped == "dayofweek" else [dropped],
        )
        expected.append(
            (dropped, len(problem.names), *rmse_and_r2(problem.ridge(), study.held_out))
        )
    assert_same_rows(validation.feature_ablation(spark, study.dir), expected, TOLERANCE)


def test_yearly_backtest(spark, study):
    expected = []
    for year in range(2011, 2023):
        train = [cell for cell in study.cells if 2010 <= cell.day.year < year]
        test = [cell for cell in study.cells if cell.day.year == year]
        if train and test:
            coefs = LinearProblem(train, without=["year"]).ridge()
            (rmse, r2), means = rmse_and_r2(coefs, test), map(
                np.mean, predict_per_request(coefs, test)
            )
            expected.append(
                (year, count_requests(train), count_requests(test), rmse, *means, r2)
            )
    assert_same_rows(validation.yearly_backtest(spark, study.dir), expected, TOLERANCE)


def _expected_comparison_row(name, train, test):
    coefs = LinearProblem(train).ridge()
    return (
        name,
        count_requests(train),
        count_requests(test),
        coefs["complaint_counts"],
        *rmse_and_r2(coefs, test),
    )


def test_split_comparison(spark, study):
    split_counts = Counter(
        row[1:4] for row in features.random_request_split(spark, study.dir).collect()
    )

    def reweight_cells(split):
        """Return copies of the cells weighted by their request count in the split, with features unchanged."""
        cells = [copy(cell) for cell in study.cells if split_counts[(*cell.key, split)]]
        for cell in cells:
            cell.requests = split_counts[(*cell.key, split)]
        return cells

    expected = [
        _expected_comparison_row("cell", study.training, study.held_out),
        _expected_comparison_row(
            "request", reweight_cells("train"), reweight_cells("test")
        ),
    ]
    assert_same_rows(validation.split_comparison(spark, study.dir), expected, TOLERANCE)


def test_missing_labels_are_zero_filled_or_dropped(spark, study, output_dir):
    labelled = [cell for cell in study.cells if cell.arrests]
    drop_metrics = _expected_comparison_row(
        "drop", filter_split(labelled, "train"), filter_split(labelled, "test")
    )
    expected = [
        _expected_comparison_row("zero", study.training, study.held_out),
        drop_metrics,
    ]
    assert_same_rows(
        validation.missing_label_comparison(spark, study.dir), expected, TOLERANCE
    )

    _, train_rows, test_rows, _, rmse, r2 = drop_metrics
    assert (
        training.train_arrest_model(
            spark, study.dir, output_dir, missing_label="drop"
        ).count()
        == test_rows
    )
    stored_df = spark.read.parquet(f"{output_dir}/results/accuracy").drop("cv_rmse")
    assert_same_rows(stored_df, [(train_rows, test_rows, rmse, r2)], TOLERANCE)


def test_unknown_missing_label_strategy_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="missing_label"):
        training.train_arrest_model(spark, empty_dir, missing_label="mean")


def test_complaint_mix_model(spark, study):
    cells_by_key = {cell.key: cell for cell in study.training}
    for (day, borough, complaint_type), count in Counter(
        (*row[:2], row[4]) for row in study.requests
    ).items():
        if (day, borough) in cells_by_key:
            cells_by_key[day, borough].features[f"type={complaint_type}"] = float(count)
    expected = LinearProblem(study.training, without=["complaint_counts"]).ridge()
    assert_same_rows(
        variants.complaint_mix_model(spark, study.dir), expected.items(), TOLERANCE
    )


def test_weighted_cell_scores_match_request_level_cross_validator(spark, awkward_dir):
    folds_df = (
        features.train_test_split(spark, awkward_dir)
        .select(*CELL_KEYS, "fold")
        .dropna()
    )
    requests_df = (
        panels.model_table(spark, awkward_dir)
        .join(folds_df, CELL_KEYS)
        .fillna({"arrest_counts": 0})
    )
    categorical_cols = [
        "place",
        "complaint_dayofweek",
        "complaint_year",
        "complaint_month",
    ]
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    regression = LinearRegression(
        labelCol="arrest_counts", regParam=0.1, maxIter=1_000, tol=1e-12
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*vector_cols, "complaint_weekend", "complaint_counts"],
            outputCol="features",
        ),
        regression,
    ]
    grid = ParamGridBuilder().addGrid(regression.elasticNetParam, [0.0, 0.5]).build()
    validator = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="arrest_counts"),
        foldCol="fold",
    )
    expected = validator.fit(
        requests_df.withColumn("place", F.concat(F.lit("in "), "borough"))
    ).avgMetrics
    scores = {
        tuple(row[:3]): row.mean_rmse
        for row in validation.grid_search_scores(spark, awkward_dir).collect()
    }
    assert [scores[True, 0.1, 0.0], scores[True, 0.1, 0.5]] == pytest.approx(
        expected, rel=1e-5
    )


def test_grid_search_with_high_cardinality_borough_and_constant_label(spark, tmp_path):
    cells = [
        (f"03/0{day}/2015", f"spelling {n}")
        for n in range(1_100)
        for day in range(1, 6)
    ]
    requests, arrests = (
        [make_row(1, *cell) for cell in cells]
        for make_row in (made_up.request, made_up.arrest)
    )
    source = made_up.write_source(
        tmp_path, service_requests=requests, arrests=arrests * 3
    )
    expected = [
        (*params, 0.0 if params.fit_intercept else 3.0) for params in PARAM_GRID
    ]
    assert_same_rows(validation.grid_search_scores(spark, source), expected)


def _dates_in_split(split, count):
    days = (f"2015-03-{day:02d}" for day in range(1, 32))
    return [
        f"{day}T08:00:00.000"
        for day in days
        if brute_force.Cell(day, "QUEENS", 1).split == split
    ][:count]


def test_constant_label_yields_intercept_only_model(spark, tmp_path):
    days = _dates_in_split("train", 12) + _dates_in_split("test", 2)
    requests = [
        made_up.request(key, day)
        for index, day in enumerate(days)
        for key in range(index + 1)
    ]
    arrests = [made_up.arrest(1, day) for day in days] * 3
    source = made_up.write_source(tmp_path, service_requests=requests, arrests=arrests)
    assert training.ridge_coefficients(spark, source).filter(
        "coefficient <> 0"
    ).collect() == [("intercept", 3)]
    metrics = [("train", 78, 0.0, None, 0.0), ("test", 27, 0.0, None, 0.0)]
    assert_same_rows(training.model_metrics(spark, source), metrics)
    assert_same_rows(
        training.tune_arrest_model(spark, source),
        [(50, True, 0.001, 0.0, 0.0, 27, 0.0, None)],
    )
    assert_same_rows(
        diagnostics.residual_trend(spark, source), [(27, None, None, None)]
    )
    reg_path_df = validation.elastic_net_path(spark, source).filter(
        "coefficient <> 0 or objective <> 0"
    )
    assert_same_rows(reg_path_df.drop("reg_param"), [("intercept", 3.0, 0.0)] * 5)


@pytest.mark.parametrize(
    "job, expected",
    [
        (training.train_arrest_model, []),
        (training.ridge_coefficients, []),
        (training.model_metrics, []),
        (training.score_with_saved_model, []),
        (training.tune_arrest_model, [(50, None, None, None, None, 0, None, None)]),
        (
            validation.cross_validation_folds,
            [(fold, 0, 0, None, None) for fold in range(3)],
        ),
        (validation.grid_search_scores, [(*params, None) for params in PARAM_GRID]),
        (validation.elastic_net_path, []),
        (validation.yearly_backtest, []),
        (variants.complaint_mix_model, []),
        (diagnostics.residual_trend, [(0, None, None, None)]),
        (diagnostics.residual_plot_sample, []),
        (stream_score_cells, []),
        (run_all_stages, [(1, 0, 0, 0, 1, None, None)]),
    ],
)
def test_jobs_handle_empty_training_set(spark, tmp_path, job, expected):
    requests = [made_up.request(1, *_dates_in_split("test", 1))]
    file = made_up.make_store_object(
        "landing/page.csv",
        made_up.csv_body(["unique_key", "created_date", "borough"], requests),
    )
    source = made_up.write_source(
        tmp_path, service_requests=requests, request_files=[file]
    )
    assert_same_rows(job(spark, source), expected)


def test_empty_training_set_yields_only_numeric_features(spark, tmp_path):
    source = made_up.write_source(
        tmp_path, service_requests=[made_up.request(1, *_dates_in_split("test", 1))] * 2
    )
    vectors_df = features.feature_vectors(spark, source).filter(
        "feature <> 'complaint_weekend'"
    )
    assert_same_rows(vectors_df.select("feature", "value"), [("complaint_counts", 2.0)])
