"""Train, tune and save the ridge regression of daily arrests, and write its predictions.

All requests in a cell share the same label and features, so models are fitted on cells weighted by
request count. Requests are read again only to write one prediction per held-out request.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, REQUESTS
from civicpanel.functions import statistics
from civicpanel.models.encoding import WEIGHT_COLUMN
from civicpanel.models.linear import (
    PARAM_GRID,
    LABEL_COLUMN,
    DEFAULT_HYPERPARAMETERS,
    ArrestModel,
    Hyperparameters,
    regression_metric_aggs,
)
from civicpanel.models.sweeps import (
    HELD_OUT_GROUPS,
    TRAINING_GROUPS,
    cross_validate,
    grid_scores,
    mean_rmse,
    sweep_by_fold,
)
from civicpanel.operators.cells import (
    COUNT_COLUMNS,
    count_by_cell,
    drop_null_dates,
    has_label,
    held_out_cells,
    build_cell_panel,
    count_requests_by_cell,
    training_cells,
    with_calendar_features,
    with_split,
)
from civicpanel.operators.cleaning import clean_files
from civicpanel.operators.joins import join_lookup
from civicpanel.plans.inputs import Study, load_cleaned_tables, read_study
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.stores import read_store
from civicpanel.sources.tables import (
    is_finished,
    materialise,
    create_small_dataframe,
    get_or_create_table,
    write_table,
)

__all__ = [
    "train_arrest_model",
    "tune_arrest_model",
    "ridge_coefficients",
    "model_metrics",
    "score_with_saved_model",
]

log = logging.getLogger(__name__)

# Predictions path for each model. Cell-level scores use the same path with a ``_cells`` suffix.
PREDICTIONS = {"standard": "results/cv_results", "tuned": "results/tuned_results"}
ACCURACY = "results/accuracy"
MODEL = "models/arrests"
TUNED_MODEL = "models/tuned_arrests"

PREDICTION_COLUMNS = [
    *CELL_KEYS,
    "unique_key",
    "closed_date",
    "complaint_type",
    "complaint_dayofweek",
    "complaint_weekend",
    "complaint_year",
    "complaint_month",
    *COUNT_COLUMNS,
    "borough_index",
    "dayofweek_index",
    "prediction",
]


def build_model_cells(requests: DataFrame, arrests: DataFrame) -> DataFrame:
    """Build the cell panel with its train/test split, materialised so that fitting never rescans the inputs."""
    return materialise(with_split(build_cell_panel(count_by_cell(requests, arrests))))


def get_or_create_cells(study: Study, output_root: str) -> DataFrame:
    """Read the study's split panel from ``features/panel``, writing it first if it is missing or stale."""

    def build_panel() -> DataFrame:
        return with_split(
            build_cell_panel(count_by_cell(study.requests, study.arrests))
        )

    return get_or_create_table(
        study.requests.sparkSession,
        f"{output_root}/features/panel",
        build_panel,
        study.version,
    )


def request_predictions(requests: DataFrame, scored_cells: DataFrame) -> DataFrame:
    """Join cleaned requests to their scored cells, returning one row per matched request."""
    return join_lookup(
        drop_null_dates(requests), scored_cells, CELL_KEYS, frequency=WEIGHT_COLUMN
    ).select(PREDICTION_COLUMNS)


class Scores(NamedTuple):
    """A model's stored held-out predictions, at request level and at cell level."""

    predictions: DataFrame
    cells: DataFrame


def store_scores(
    study: Study,
    model: ArrestModel,
    cells: DataFrame,
    output_root: str,
    name: str = "standard",
) -> Scores:
    """Overwrite the named model's stored scores. The scored cells also include its hyperparameters."""
    path = f"{output_root}/{PREDICTIONS[name]}"
    param_columns = {
        field: F.lit(value) for field, value in model.setting()._asdict().items()
    }
    held_out = model.score(held_out_cells(cells)).withColumns(param_columns)
    scored_cells = write_table(held_out, f"{path}_cells", version=study.version)
    return Scores(
        write_table(
            request_predictions(study.requests, scored_cells),
            path,
            version=study.version,
        ),
        scored_cells,
    )


def _store_standard_scores(study: Study, cells: DataFrame, output_root: str) -> Scores:
    return store_scores(
        study, ArrestModel.fit(training_cells(cells)), cells, output_root
    )


def read_current_scores(study: Study, output_root: str, model: str) -> Scores | None:
    """Read the ``standard`` or ``tuned`` model's scores, or return None if they are missing, incomplete or stale."""
    if model not in PREDICTIONS:
        raise ValueError(f"model must be one of {sorted(PREDICTIONS)}")
    spark = study.requests.sparkSession
    path = f"{output_root}/{PREDICTIONS[model]}"
    table_paths = path, f"{path}_cells"
    is_current = all(
        is_finished(spark, table_path, study.version) for table_path in table_paths
    )
    return Scores(*map(spark.read.parquet, table_paths)) if is_current else None


def get_or_create_scores(
    study: Study,
    output_root: str,
    model: str = "standard",
    cells: DataFrame | None = None,
) -> Scores:
    """Return the scores from :func:`read_current_scores`, or fit the model (on ``cells``, if given) to create them."""
    if scores := read_current_scores(study, output_root, model):
        return scores
    cells = build_model_cells(study.requests, study.arrests) if cells is None else cells
    return (
        tune_model(study, cells, output_root)[0]
        if model == "tuned"
        else _store_standard_scores(study, cells, output_root)
    )


def train(study: Study, cells: DataFrame, output_root: str) -> Scores:
    """Cross-validate and fit the standard model, write its scores and metrics, and return the scores."""
    spark = cells.sparkSession
    sweep, scores = run_concurrently(
        spark,
        lambda: sweep_by_fold(cells),
        lambda: _store_standard_scores(study, cells, output_root),
    )
    cv_rmse, (test_result,) = mean_rmse(
        cross_validate(sweep)[DEFAULT_HYPERPARAMETERS]
    ), sweep.run(TRAINING_GROUPS, HELD_OUT_GROUPS)
    log.info("Cross-validated RMSE: %s", cv_rmse)
    log.info("Held-out RMSE: %s, R-squared: %s", test_result.rmse, test_result.r2)
    metrics = create_small_dataframe(
        spark,
        [
            (
                test_result.train_rows,
                test_result.test_rows,
                cv_rmse,
                test_result.rmse,
                test_result.r2,
            )
        ],
        "train_rows bigint, test_rows bigint, cv_rmse double, rmse double, r2 double",
    )
    write_table(metrics, f"{output_root}/{ACCURACY}", version=study.version)
    return scores


def tune_model(
    study: Study, cells: DataFrame, output_root: str
) -> tuple[Scores, Hyperparameters | None, float | None]:
    """Refit and save the model with the lowest cross-validated RMSE. Return its scores, hyperparameters and that RMSE."""
    train_cells = training_cells(cells)
    rmse_by_params = {
        params: rmse
        for params, rmse in grid_scores(sweep_by_fold(train_cells)).items()
        if rmse is not None
    }
    best_params = min(rmse_by_params, key=rmse_by_params.get, default=None)
    model = (
        ArrestModel.fit(train_cells, best_params)
        if best_params
        else ArrestModel.untrained()
    )
    scores, _ = run_concurrently(
        cells.sparkSession,
        lambda: store_scores(study, model, cells, output_root, "tuned"),
        lambda: model.save(f"{output_root}/{TUNED_MODEL}"),
    )
    return scores, best_params, rmse_by_params.get(best_params)


def train_arrest_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    missing_label: str = "zero",
) -> DataFrame:
    """Fit the ridge regression of daily arrests and write a prediction for every held-out request.

    Predictions overwrite ``results/cv_results``. The cross-validated RMSE and the held-out RMSE and
    R-squared are logged and written to ``results/accuracy``. A day and borough without arrest records
    is treated as having zero arrests; with ``missing_label="drop"`` it is excluded instead.
    """
    label_filter = has_label(missing_label)
    study = read_study(spark, source_dir, output_dir)
    cells = build_model_cells(study.requests, study.arrests).filter(label_filter)
    return train(study, cells, resolve_output_folder(spark, output_dir)).predictions


def tune_arrest_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate 50 hyperparameter combinations, refit the best and evaluate it on held-out requests.

    The model is saved to ``models/tuned_arrests`` and its predictions overwrite ``results/tuned_results``,
    which the chart and residual jobs read with ``model="tuned"``. If a fold is empty, no hyperparameters
    are selected and no rows are scored.
    """
    study = read_study(spark, source_dir, output_dir)
    scores, best_params, cv_rmse = tune_model(
        study,
        build_model_cells(study.requests, study.arrests),
        resolve_output_folder(spark, output_dir),
    )
    return create_small_dataframe(
        spark,
        [
            (
                len(PARAM_GRID),
                *(best_params or (None, None, None)),
                cv_rmse,
                *scores.cells.agg(*regression_metric_aggs()).first(),
            )
        ],
        "settings_tried int, fit_intercept boolean, reg_param double, elastic_net_param double, cv_rmse double, "
        "test_rows bigint, test_rmse double, test_r2 double",
    )


def fit_standard_model(spark: SparkSession, source_dir: str) -> ArrestModel:
    """Fit the standard model on the training cells of the input tables."""
    return ArrestModel.fit(
        training_cells(build_model_cells(*load_cleaned_tables(spark, source_dir)))
    )


def ridge_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the intercept and coefficients of the standard ridge regression, in original units.

    There is one row per feature and one named ``intercept``. The ``complaint_counts`` coefficient is the
    study's main result: additional arrests per additional request, controlling for borough and calendar.
    """
    coefficients = fit_standard_model(spark, source_dir).coefficients()
    return create_small_dataframe(
        spark, coefficients.items(), "feature string, coefficient double"
    )


def model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute RMSE and R-squared on training and held-out requests, plus the RMSE of a training-mean baseline.

    Returns one row per split. ``r2`` is measured against that split's own mean, so it can be negative;
    it is null if the split's arrest counts are constant.
    """
    cells = build_model_cells(*load_cleaned_tables(spark, source_dir))
    train_cells = training_cells(cells)
    label = F.col(LABEL_COLUMN)
    weight = F.col(WEIGHT_COLUMN)
    baseline = train_cells.agg(statistics.mean(label, weight)).scalar()
    scored_cells = (
        ArrestModel.fit(train_cells)
        .score(cells)
        .withColumn("baseline_error", label - baseline)
    )
    baseline_rmse = statistics.root_mean_square(F.col("baseline_error"), weight)
    return scored_cells.groupBy("split").agg(
        *regression_metric_aggs(), baseline_rmse.alias("baseline_rmse")
    )


def score_requests(model: ArrestModel, requests: DataFrame) -> DataFrame:
    """Aggregate new cleaned requests by cell and predict each cell's arrests."""
    scored_cells = model.score(with_calendar_features(count_requests_by_cell(requests)))
    return scored_cells.select(
        *CELL_KEYS, "complaint_counts", "prediction", "unseen_values"
    )


def score_with_saved_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Load a saved model and predict arrests for each day and borough in newly landed requests.

    Without a ``model_dir``, the standard model is first fitted and saved to ``models/arrests``. The
    predictions overwrite ``results/landed_predictions``. ``unseen_values`` counts the cell's categorical
    values that were not seen in training; they contribute nothing to the prediction.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        model_dir = f"{output_root}/{MODEL}"
        fit_standard_model(spark, source_dir).save(model_dir)
    landed_requests = clean_files(read_store(spark, source_dir, REQUESTS), REQUESTS)
    return write_table(
        score_requests(ArrestModel.load(model_dir), landed_requests),
        f"{output_root}/results/landed_predictions",
    )
