"""Residual diagnostics on held-out requests. A residual is actual minus predicted arrests.

Each job analyses the ``standard`` or ``tuned`` model whose results are stored in ``output_dir``.
The model is fitted first unless those results match the cleaned tables there or the current source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, REQUESTS
from civicpanel.functions import statistics
from civicpanel.models.encoding import WEIGHT_COLUMN
from civicpanel.models.linear import residual, with_residual
from civicpanel.operators.charts import binned_residuals, fit_residual_trend
from civicpanel.operators.sampling import uniform_sample
from civicpanel.plans.inputs import read_study, read_stored_study
from civicpanel.plans.training import Scores, read_current_scores, get_or_create_scores
from civicpanel.sources.filesystem import resolve_output_folder

__all__ = [
    "residuals",
    "residual_trend",
    "residual_bins",
    "residual_plot_sample",
    "error_by_borough_and_year",
]


def _load_scores_with_residuals(
    spark: SparkSession, source_dir: str, output_dir: str | None, model: str
) -> Scores:
    output = resolve_output_folder(spark, output_dir)
    stored_study = read_stored_study(spark, output)
    scores = stored_study and read_current_scores(stored_study, output, model)
    return Scores(
        *map(
            with_residual,
            scores
            or get_or_create_scores(
                read_study(spark, source_dir, output), output, model
            ),
        )
    )


def residuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
) -> DataFrame:
    """Return each held-out request's residual from the stored predictions of the standard or tuned model."""
    predictions = _load_scores_with_residuals(
        spark, source_dir, output_dir, model
    ).predictions
    return predictions.select(
        REQUESTS.key, *CELL_KEYS, "arrest_counts", "prediction", "residual"
    )


def residual_trend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
) -> DataFrame:
    """Fit the residual plot's trend line by regressing actual arrests on the stored predictions' residuals.

    Returns one row with the least-squares ``slope``, ``intercept`` and ``r2`` over all held-out
    requests.
    """
    return fit_residual_trend(
        _load_scores_with_residuals(spark, source_dir, output_dir, model).cells
    )


def residual_bins(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
) -> DataFrame:
    """Bin the residual scatter plot by arrest count and integer residual, so it stays small at any scale.

    ``residual_bin`` is the floor of the residual. ``row_count`` is the number of held-out requests in
    the bin and ``cell_count`` is the number of cells they belong to.
    """
    return binned_residuals(
        _load_scores_with_residuals(spark, source_dir, output_dir, model).cells
    )


def residual_plot_sample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
    size: int = 2_000,
    seed: int = 43,
) -> DataFrame:
    """Return a uniform sample of held-out requests for the residual scatter plot.

    Requests are sampled by key and cell only, so floating-point noise in a fit cannot change the sample.
    """
    predictions, cells = _load_scores_with_residuals(
        spark, source_dir, output_dir, model
    )
    held_out_count = cells.agg(F.sum(WEIGHT_COLUMN)).first()[0] or 0
    points = predictions.select(REQUESTS.key, *CELL_KEYS, "arrest_counts", "residual")
    return uniform_sample(
        points, size, seed, by=[REQUESTS.key, *CELL_KEYS], row_count=held_out_count
    )


def error_by_borough_and_year(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
) -> DataFrame:
    """Compute the model's bias and error metrics on held-out requests by borough and year.

    A positive ``mean_residual`` means the model underpredicts arrests. ``mae``, ``rmse`` and
    ``largest_error`` measure error magnitude. All requests are weighted equally.
    """
    weight = F.col(WEIGHT_COLUMN)
    abs_error = F.abs(residual())
    groups = _load_scores_with_residuals(
        spark, source_dir, output_dir, model
    ).cells.groupBy("borough", "complaint_year")
    return groups.agg(
        F.sum(weight).alias("row_count"),
        statistics.mean(residual(), weight).alias("mean_residual"),
        statistics.mean(abs_error, weight).alias("mae"),
        statistics.root_mean_square(abs_error, weight).alias("rmse"),
        F.max(abs_error).alias("largest_error"),
    )
