"""Alternative arrest models: per-borough, complaint-type and Poisson regressions, and a busy-day classifier."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, FIRST_YEAR, STUDY_MONTHS
from civicpanel.functions import statistics
from civicpanel.functions.dates import extract_month, year_of
from civicpanel.functions.draws import uniform_hash
from civicpanel.models.encoding import CATEGORICAL_PREDICTORS, feature_names
from civicpanel.models.generalised import with_linear_predictor
from civicpanel.models.linear import (
    DEFAULT_HYPERPARAMETERS,
    ArrestModel,
    build_complaint_type_vectors,
)
from civicpanel.operators.cells import (
    COUNT_COLUMNS,
    count_by_cell,
    drop_null_dates,
    held_out_cells,
    build_cell_panel,
    training_cells,
    with_split,
)
from civicpanel.plans.inputs import (
    load_cleaned_tables,
    build_calendar_cells,
    split_panel,
)
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.tables import materialise, create_small_dataframe, write_table

__all__ = [
    "borough_ridge_fits",
    "bootstrap_slope_interval",
    "complaint_mix_model",
    "poisson_arrest_model",
    "busy_day_classifier",
]

log = logging.getLogger(__name__)


def _regression_moments(split: str) -> Column:
    """Aggregate one split's cells into a struct of total requests and the weighted moments of both counts."""
    x, y = (F.when(F.col("split") == split, F.col(name)) for name in COUNT_COLUMNS)
    return F.struct(
        F.coalesce(F.sum(x), F.lit(0)).alias("rows"),
        (statistics.is_non_constant(x) & statistics.is_non_constant(y)).alias("varied"),
        statistics.mean(x, weight=x).alias("x"),
        statistics.mean(y, weight=x).alias("y"),
        statistics.variance(x, weight=x).alias("xx"),
        statistics.covariance(x, y, weight=x).alias("xy"),
        statistics.variance(y, weight=x).alias("yy"),
    ).alias(split)


def borough_ridge_fits(
    spark: SparkSession,
    source_dir: str,
    *,
    penalty: float = DEFAULT_HYPERPARAMETERS.reg_param,
) -> DataFrame:
    """Fit a ridge regression of daily arrests on daily requests for each borough.

    A single-feature fit and its error have closed forms, so one aggregation covers all boroughs.
    """
    borough_moments = (
        split_panel(spark, source_dir)
        .groupBy("borough")
        .agg(_regression_moments("train"), _regression_moments("test"))
    )
    train = F.col("train")
    test = F.col("test")
    slope = F.col("slope")
    ridge_slope = train["xy"] / (train["xx"] * (1 + penalty / F.sqrt(train["yy"])))
    intercept = train["y"] - slope * train["x"]
    bias = test["y"] - intercept - slope * test["x"]
    residual_variance = F.abs(
        test["yy"] - 2 * slope * test["xy"] + slope * slope * test["xx"]
    )
    borough_fits = borough_moments.filter(train["rows"] > 0).withColumn(
        "slope", F.when(train["varied"], ridge_slope).otherwise(0.0)
    )
    return borough_fits.select(
        "borough",
        train["rows"].alias("train_rows"),
        slope,
        intercept.alias("intercept"),
        test["rows"].alias("test_rows"),
        F.sqrt(residual_variance + bias * bias).alias("test_rmse"),
    )


def bootstrap_slope_interval(
    spark: SparkSession, source_dir: str, *, resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Compute a 95% block-bootstrap confidence interval for each borough's arrests-per-request slope.

    Daily counts are autocorrelated, so whole months are resampled. Months are pre-aggregated, so a
    resample only adds up their sums. Resample 0 uses every month once and gives the point estimate.
    """
    x, y = (F.col(name).cast("double") for name in COUNT_COLUMNS)
    month_index = (
        (year_of("created_date") - FIRST_YEAR) * 12 + extract_month("created_date") - 1
    )
    sum_aggs = [
        F.sum(value).alias(name)
        for name, value in dict(n=F.lit(1), x=x, y=y, xx=x * x, xy=x * y).items()
    ]
    monthly_stats = (
        build_calendar_cells(spark, source_dir)
        .groupBy("borough", month_index.alias("month"))
        .agg(*sum_aggs, F.min(x).alias("low"), F.max(x).alias("high"))
    )

    draw_index = F.explode(F.sequence(F.lit(0), F.lit(STUDY_MONTHS - 1)))
    resample_grid = spark.range(resamples + 1).select(
        F.col("id").alias("resample"), draw_index.alias("turn")
    )
    sampled_month = (uniform_hash(seed, "resample", "turn") * STUDY_MONTHS).cast("int")
    is_point_estimate = F.col("resample") == 0
    samples = resample_grid.withColumn(
        "month", F.when(is_point_estimate, F.col("turn")).otherwise(sampled_month)
    )

    slope = F.expr(
        "try_divide(sum(n) * sum(xy) - sum(x) * sum(y), sum(n) * sum(xx) - sum(x) * sum(x))"
    )
    # Safe to broadcast: the study calendar fixes the monthly stats at 156 rows for each of the five boroughs.
    slopes = (
        samples.join(F.broadcast(monthly_stats), "month")
        .groupBy("borough", "resample")
        .agg(F.when(F.min("low") < F.max("high"), slope).alias("slope"))
    )
    bootstrap_slope = F.when(~is_point_estimate, F.col("slope"))
    return slopes.groupBy("borough").agg(
        F.max(F.when(is_point_estimate, F.col("slope"))).alias("slope"),
        F.lit(resamples).alias("resamples"),
        F.percentile(bootstrap_slope, 0.025).alias("lower_bound"),
        F.percentile(bootstrap_slope, 0.975).alias("upper_bound"),
    )


def complaint_mix_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the standard model with one count per complaint type, to show which are associated with arrests.

    The request count is replaced by features named like ``type=Noise``, one for every type in the
    training requests, however rare. Returns one row per feature and one named ``intercept``.
    """
    requests, arrests = load_cleaned_tables(spark, source_dir)
    type_counts = with_split(
        drop_null_dates(requests.groupBy(*CELL_KEYS, "complaint_type").count())
    )
    train_type_counts = materialise(training_cells(type_counts).drop("split", "fold"))
    type_vectors, type_features = build_complaint_type_vectors(train_type_counts)
    coefficients = {}
    if type_features:
        cells = build_cell_panel(
            count_by_cell(train_type_counts, arrests, request_rows=F.col("count"))
        )
        train_cells = materialise(cells.join(type_vectors, CELL_KEYS))
        model = ArrestModel.fit(
            train_cells,
            predictors=(*CATEGORICAL_PREDICTORS, "complaint_weekend", "types"),
        )
        coefficients = model.coefficients(
            feature_names(model.pipeline)[:-1] + type_features
        )
    return create_small_dataframe(
        spark, coefficients.items(), "feature string, coefficient double"
    )


def poisson_arrest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a Poisson regression of daily arrests on the gap-filled calendar. Predictions are never negative.

    Returns one row per calendar cell. The log of ``expected_arrests`` is linear in ``ln(1 + requests)``,
    borough, weekday, year and month, fitted on the training cells without weights.
    """
    cells = materialise(with_split(build_calendar_cells(spark, source_dir)))
    scored_cells = with_linear_predictor(cells, "arrest_counts", "poisson")
    return scored_cells.select(
        *CELL_KEYS, "split", "arrest_counts", F.exp("link").alias("expected_arrests")
    )


def _area_under_roc(cells: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` against ``busy``, or None unless both classes are present."""
    if cells.select("busy").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(cells.withColumn("label", F.col("busy").cast("double")))


def busy_day_classifier(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a borough's daily arrests exceed its training mean.

    The area under the ROC curve on the test cells is logged and written to ``results/busy_day_accuracy``.
    """
    arrest_counts = F.col("arrest_counts")
    train_mean = F.avg(F.when(F.col("split") == "train", arrest_counts)).over(
        Window.partitionBy("borough")
    )
    cells = materialise(
        with_split(build_calendar_cells(spark, source_dir)).withColumn(
            "busy", arrest_counts > train_mean
        )
    )
    probability = (1 / (1 + F.exp(-F.col("link")))).alias("probability")
    scored_cells = with_linear_predictor(cells, "busy", "binomial").select(
        *CELL_KEYS, "split", "busy", probability
    )

    auc = _area_under_roc(held_out_cells(scored_cells))
    log.info("Held-out area under the ROC curve: %s", auc)
    metrics = create_small_dataframe(spark, [(auc,)], "area_under_roc double")
    write_table(
        metrics, f"{resolve_output_folder(spark, output_dir)}/results/busy_day_accuracy"
    )
    return scored_cells
