"""Model deployment jobs: release, chart publishing, refresh and input drift monitoring.

Every stored result is tagged with its input version. Jobs reuse up-to-date results and rebuild stale
ones, so a restarted run produces the same output as an uninterrupted one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import ARRESTS, CELL_KEYS, REQUESTS
from civicpanel.frames import union_by_name
from civicpanel.models.encoding import CATEGORICAL_PREDICTORS, WEIGHT_COLUMN
from civicpanel.models.linear import ArrestModel, regression_metric_aggs
from civicpanel.operators.cells import (
    held_out_cells,
    count_requests_by_cell,
    training_cells,
    with_calendar_features,
    with_split,
)
from civicpanel.operators.cleaning import clean_files
from civicpanel.operators.drift import category_drift, numeric_drift
from civicpanel.plans import deliveries
from civicpanel.plans.charts import CHARTS, chart_path, write_charts
from civicpanel.plans.inputs import Study, cleaned, cleaned_path, landed_study, origin
from civicpanel.plans.training import (
    MODEL,
    TUNED_MODEL,
    store_scores,
    get_or_create_cells,
    get_or_create_scores,
    tune_model,
)
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.stores import read_store
from civicpanel.sources.tables import (
    is_finished,
    mark_finished,
    materialise,
    create_small_dataframe,
    get_or_create_table,
)

__all__ = [
    "release_tuned_model",
    "publish_residual_chart",
    "refresh_stale_results",
    "predictor_drift",
]


def release_tuned_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best of 50 candidate regressions on the landed files and save it with its held-out predictions.

    Returns one row per feature plus an ``intercept`` row, with coefficients from the model reloaded from
    ``models/tuned_arrests``. Every row includes the selected hyperparameters, the cross-validated RMSE and
    the metrics on held-out requests. If any fold is empty, no model is selected and the result is empty.
    """
    output_path = resolve_output_folder(spark, output_dir)
    study = landed_study(spark, source_dir, output_path)
    scores, best_params, cv_rmse = tune_model(
        study, get_or_create_cells(study, output_path), output_path
    )
    released_model, test_metrics = run_concurrently(
        spark,
        lambda: ArrestModel.load(f"{output_path}/{TUNED_MODEL}"),
        lambda: scores.cells.agg(*regression_metric_aggs()).first(),
    )
    return create_small_dataframe(
        spark,
        [
            (*coefficient, *best_params, cv_rmse, *test_metrics)
            for coefficient in released_model.coefficients().items()
        ],
        "feature string, coefficient double, fit_intercept boolean, reg_param double, elastic_net_param double, "
        "cv_rmse double, test_rows bigint, test_rmse double, test_r2 double",
    )


def publish_residual_chart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "tuned",
) -> DataFrame:
    """Publish all charts for the ``tuned`` or ``standard`` run to ``output_dir`` and return the residual chart data.

    The model is fitted only if no stored run matches the current landed files. Returns one row per held-out
    cell, representing ``point_count`` identical points. ``trend`` is the value of the trend line at the
    cell's residual, or null if all residuals are equal.
    """
    output_path = resolve_output_folder(spark, output_dir)
    study = landed_study(spark, source_dir, output_path)
    cells = get_or_create_cells(study, output_path)
    write_charts(
        study,
        cells,
        get_or_create_scores(study, output_path, model, cells).cells,
        output_path,
    )
    return spark.read.parquet(chart_path(output_path, "residual_points"))


def _refresh_standard_scores(
    study: Study, cells: DataFrame, output_path: str
) -> DataFrame:
    """Rebuild the standard model, predictions and charts if missing or stale, and return the scored cells."""
    spark = study.requests.sparkSession
    model_path = f"{output_path}/{MODEL}"
    if not all(
        is_finished(spark, path, study.version)
        for path in (model_path, *map(partial(chart_path, output_path), CHARTS))
    ):
        model = ArrestModel.fit(training_cells(cells))
        scores, _ = run_concurrently(
            spark,
            lambda: store_scores(study, model, cells, output_path),
            lambda: model.save(model_path),
        )
        mark_finished(spark, model_path, study.version)
        write_charts(study, cells, scores.cells, output_path)
    return get_or_create_scores(study, output_path).cells


def refresh_stale_results(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the current requests, rebuild stale outputs and compare old and new predictions.

    The model, predictions and charts are overwritten; the cleaned arrests are unchanged. Returns one row per
    held-out cell with requests before or after the merge, with its request count and prediction in both
    snapshots. A prediction is null if that snapshot had no requests in the cell or no training data.
    """
    output_path = resolve_output_folder(spark, output_dir)
    arrests_version = origin(spark, source_dir, ARRESTS)
    clean_arrests = partial(cleaned, spark, source_dir, ARRESTS)
    requests_table, arrests = run_concurrently(
        spark,
        lambda: deliveries.open_current_requests(spark, source_dir, output_path),
        lambda: get_or_create_table(
            spark, cleaned_path(output_path, ARRESTS), clean_arrests, arrests_version
        ),
    )

    def build_snapshot(suffix: str) -> DataFrame:
        study = Study(
            requests_table.read(),
            arrests,
            f"{requests_table.version()} {arrests_version}",
        )
        cells = get_or_create_cells(study, output_path)
        predictions = _refresh_standard_scores(study, cells, output_path).select(
            *CELL_KEYS, F.col("prediction").alias(f"prediction_{suffix}")
        )
        cell_counts = held_out_cells(cells).select(
            *CELL_KEYS, "arrest_counts", F.col(WEIGHT_COLUMN).alias(f"count_{suffix}")
        )
        return cell_counts.join(predictions, CELL_KEYS, "left")

    delivery, incoming_records = deliveries.read_delivery(spark, source_dir)
    before_snapshot = deliveries.get_or_create_journal_entry(
        requests_table, delivery, "results", lambda: build_snapshot("before")
    )
    deliveries.merge_delivery(requests_table, delivery, incoming_records)
    comparison = before_snapshot.withColumnRenamed(
        "arrest_counts", "arrests_before"
    ).join(build_snapshot("after"), CELL_KEYS, "full")
    request_counts = [
        F.zeroifnull(name).alias(name) for name in ("count_before", "count_after")
    ]
    arrest_counts = F.coalesce("arrest_counts", "arrests_before").alias("arrest_counts")
    return comparison.select(
        *CELL_KEYS,
        arrest_counts,
        *request_counts,
        "prediction_before",
        "prediction_after",
    )


def predictor_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure drift in each predictor between the training requests and the newly landed requests.

    Returns one row per predictor. ``distance`` ranges from 0 to 1: total variation distance for categorical
    predictors and Kolmogorov-Smirnov distance for the request count. It is null if either sample is empty.
    ``unseen_rows`` counts new requests with a category unseen in training or a count outside the training range.
    """
    train_cells = training_cells(
        with_split(count_requests_by_cell(cleaned(spark, source_dir, REQUESTS)))
    )
    new_cells = count_requests_by_cell(
        clean_files(read_store(spark, source_dir, REQUESTS), REQUESTS)
    )
    cells = with_calendar_features(
        union_by_name(
            train_cells.withColumn("train", F.col(WEIGHT_COLUMN)),
            new_cells.withColumn("new", F.col(WEIGHT_COLUMN)),
        )
    )
    predictors = [*CATEGORICAL_PREDICTORS.values(), WEIGHT_COLUMN]
    predictor_values = cells.select(
        "train", "new", *(F.col(name).cast("string") for name in predictors)
    )
    value_counts = materialise(
        predictor_values.unpivot(["train", "new"], predictors, "predictor", "value")
        .groupBy("predictor", "value")
        .agg(
            *(F.zeroifnull(F.sum(sample)).alias(sample) for sample in ("train", "new"))
        )
    )
    # The distinct count values sum to at most the request total, so n requests yield at most sqrt(2n) of them.
    numeric_counts = value_counts.filter(F.col("predictor") == WEIGHT_COLUMN)
    category_counts = value_counts.filter(F.col("predictor") != WEIGHT_COLUMN)
    sample_sizes = [
        total or 0 for total in numeric_counts.groupBy().sum("train", "new").first()
    ]
    drift = union_by_name(
        category_drift(category_counts, *sample_sizes),
        numeric_drift(numeric_counts, *sample_sizes),
    )
    schema = "predictor string, train_rows bigint, new_rows bigint"
    all_predictors = create_small_dataframe(
        spark, [(name, *sample_sizes) for name in predictors], schema
    )
    return all_predictors.join(drift, "predictor", "left").fillna({"unseen_rows": 0})
