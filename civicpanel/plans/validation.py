"""Validation jobs for the linear model. Each scans the sources once, regardless of the number of fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, FIRST_YEAR, LAST_YEAR, REQUESTS
from civicpanel.functions.dates import is_study_year
from civicpanel.models.encoding import NUMERIC_PREDICTORS, PREDICTORS
from civicpanel.models.linear import (
    INTERCEPT,
    REG_PARAMS,
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
)
from civicpanel.models.sweeps import (
    HELD_OUT_GROUPS,
    TRAINING_GROUPS,
    FitResult,
    Sweep,
    cross_validate,
    grid_scores,
    mean_rmse,
    sweep_by_group,
    sweep_by_fold,
)
from civicpanel.operators.cells import (
    SPLIT_SEED,
    TRAIN_FRACTION,
    count_by_cell,
    has_label,
    build_cell_panel,
    training_cells,
    with_split,
)
from civicpanel.operators.sampling import random_split
from civicpanel.plans.inputs import load_cleaned_tables, split_panel
from civicpanel.sources.tables import materialise, create_small_dataframe

__all__ = [
    "cross_validation_folds",
    "grid_search_scores",
    "elastic_net_path",
    "feature_ablation",
    "yearly_backtest",
    "split_comparison",
    "missing_label_comparison",
]

# Predictors excluded by each ablation. The weekend flag is derived from the weekday, so both are dropped together.
ABLATIONS = {
    "none": (),
    "complaint_counts": ("complaint_counts",),
    "borough": ("borough",),
    "dayofweek": ("dayofweek", "complaint_weekend"),
    "year": ("year",),
    "month": ("month",),
}


def _training_sweep(spark: SparkSession, source_dir: str) -> Sweep:
    return sweep_by_fold(training_cells(split_panel(spark, source_dir)))


def cross_validation_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-fold metrics from three-fold cross-validation of the standard model.

    Each fold is scored by a model fitted on the other two, and ``rmse`` weights its requests equally.
    ``mean_rmse`` is the unweighted mean over the folds. Held-out cells are excluded.
    """
    folds = cross_validate(_training_sweep(spark, source_dir))[DEFAULT_HYPERPARAMETERS]
    rows = [
        (index, fold.train_rows, fold.test_rows, fold.rmse, mean_rmse(folds))
        for index, fold in enumerate(folds)
    ]
    schema = "fold int, train_rows bigint, validation_rows bigint, rmse double, mean_rmse double"
    return create_small_dataframe(spark, rows, schema)


def grid_search_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of all 50 combinations of intercept, penalty and lasso/ridge mix.

    There is one row per combination, with hyperparameters named as in Spark ML's ``LinearRegression``.
    ``mean_rmse`` is null if a fold is empty.
    """
    rows = [
        (*params, rmse)
        for params, rmse in grid_scores(_training_sweep(spark, source_dir)).items()
    ]
    schema = "fit_intercept boolean, reg_param double, elastic_net_param double, mean_rmse double"
    return create_small_dataframe(spark, rows, schema)


def elastic_net_path(
    spark: SparkSession, source_dir: str, *, mix: float = 0.5
) -> DataFrame:
    """Compute the regularisation path, showing which coefficients stay non-zero as the penalty increases.

    Returns one row per penalty and feature, including features whose coefficient is 0. ``mix`` ranges
    from ridge (0) to lasso (1). ``objective`` is the final penalised training loss.
    """
    param_grid = [Hyperparameters(True, penalty, mix) for penalty in REG_PARAMS]
    fits = _training_sweep(spark, source_dir).run(
        TRAINING_GROUPS, HELD_OUT_GROUPS, param_grid
    )
    rows = [
        (penalty, feature, coefficient, fit.objective)
        for penalty, fit in zip(REG_PARAMS, fits)
        for feature, coefficient in fit.coefficients.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "reg_param double, feature string, coefficient double, objective double",
    )


def feature_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit without each predictor in turn, to measure what request volume adds to borough and calendar.

    Returns one row per ``dropped`` predictor, and ``none`` for the full model. Each fit is evaluated on
    the held-out requests. Cells keep their weights when the request count is dropped as a feature.
    """
    sweep = sweep_by_fold(split_panel(spark, source_dir))
    rows = []
    for ablation, excluded in ABLATIONS.items():
        predictors = [name for name in PREDICTORS if name not in excluded]
        (fit,) = sweep.run(TRAINING_GROUPS, HELD_OUT_GROUPS, predictors=predictors)
        features = {*NUMERIC_PREDICTORS, *fit.coefficients} - {INTERCEPT, *excluded}
        rows.append((ablation, len(features), fit.rmse, fit.r2))
    return create_small_dataframe(
        spark,
        rows,
        "dropped string, feature_count int, test_rmse double, test_r2 double",
    )


def yearly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an expanding-window backtest: test on each year after training on all earlier years.

    Year is excluded as a predictor because the test year never appears in the training data.
    """
    cell_year = F.col("complaint_year")
    sweep = sweep_by_group(
        split_panel(spark, source_dir).filter(is_study_year(cell_year)), cell_year
    )
    predictors = [name for name in PREDICTORS if name != "year"]
    rows = []
    for year in range(FIRST_YEAR + 1, LAST_YEAR + 1):
        (fit,) = sweep.run(range(FIRST_YEAR, year), [year], predictors=predictors)
        if fit.train_rows and fit.test_rows:
            rows.append(
                (
                    year,
                    fit.train_rows,
                    fit.test_rows,
                    fit.rmse,
                    fit.mean_actual,
                    fit.mean_prediction,
                    fit.r2,
                )
            )
    return create_small_dataframe(
        spark,
        rows,
        "test_year int, train_rows bigint, test_rows bigint, "
        "rmse double, mean_actual double, mean_prediction double, r2 double",
    )


def _split_flag_group(flag: Column) -> Column:
    """Encode the split and flag as a group ID: 0 for train and 2 for test, plus 1 if the flag is set."""
    return 2 * (F.col("split") == "test").cast("int") + flag.cast("int")


def _compare_fits(
    spark: SparkSession, choice: str, fits: dict[str, FitResult]
) -> DataFrame:
    rows = [
        (
            name,
            fit.train_rows,
            fit.test_rows,
            fit.coefficients.get("complaint_counts"),
            fit.rmse,
            fit.r2,
        )
        for name, fit in fits.items()
    ]
    metrics_schema = "train_rows bigint, test_rows bigint, arrests_per_request double, test_rmse double, test_r2 double"
    return create_small_dataframe(spark, rows, f"{choice} string, {metrics_schema}")


def split_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the standard model's metrics under cell-level and request-level train/test splits.

    A request-level split, as in ``random_request_split``, tests the model mostly on cells that it was
    also trained on. The difference between the two rows shows how this leakage affects the metrics.
    ``arrests_per_request`` is the fitted coefficient of the request count.
    """
    requests, arrests = load_cleaned_tables(spark, source_dir)
    split_requests = random_split(
        requests.select(REQUESTS.key, *CELL_KEYS), TRAIN_FRACTION, SPLIT_SEED
    )
    split_counts = materialise(
        split_requests.groupBy(
            *CELL_KEYS, (F.col("split") == "test").alias("held_out_singly")
        ).count()
    )
    cells = with_split(
        build_cell_panel(
            count_by_cell(split_counts, arrests, request_rows=F.col("count"))
        )
    )
    sweep = sweep_by_group(
        cells.join(split_counts, CELL_KEYS),
        _split_flag_group(F.col("held_out_singly")),
        weight="count",
    )
    (cell_split_fit,), (request_split_fit,) = sweep.run([0, 1], [2, 3]), sweep.run(
        [0, 2], [1, 3]
    )
    return _compare_fits(
        spark, "split_by", {"cell": cell_split_fit, "request": request_split_fit}
    )


def missing_label_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the standard model when cells without arrest records are zero-filled and when they are dropped.

    Such a cell either had no arrests or is missing data in the extract. If the two rows differ
    substantially, results are sensitive to the ``missing_label`` option of ``train_arrest_model``.
    """
    sweep = sweep_by_group(
        split_panel(spark, source_dir), _split_flag_group(has_label("drop"))
    )
    (zero_fill_fit,), (drop_missing_fit,) = sweep.run([0, 1], [2, 3]), sweep.run(
        [1], [3]
    )
    return _compare_fits(
        spark, "missing_label", {"zero": zero_fill_fit, "drop": drop_missing_fit}
    )
