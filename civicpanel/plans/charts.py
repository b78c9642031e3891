"""Build the data for the yearly, borough, correlation and residual charts. Plotting is left to the caller."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, DATASETS, Dataset
from civicpanel.frames import union_by_name
from civicpanel.models.linear import Hyperparameters, with_residual
from civicpanel.operators.cells import COUNT_COLUMNS, held_out_cells, build_cell_panel
from civicpanel.operators.charts import (
    binned_residuals,
    count_distinct_by_borough,
    correlations,
    request_weighted_sums,
    totals_by_year,
    fit_residual_trend,
    unmatched_boroughs,
)
from civicpanel.plans.inputs import (
    Study,
    load_cleaned_tables,
    cleaned,
    cleaned_path,
    build_cell_counts,
    origin,
    split_panel,
    read_stored_study,
)
from civicpanel.plans.training import get_or_create_cells, get_or_create_scores
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.tables import is_finished, write_table

__all__ = [
    "borough_counts",
    "borough_counts_unmatched",
    "yearly_totals",
    "yearly_sums_row_grain",
    "correlation_matrix",
    "publish_chart_tables",
]

CHARTS = (
    "yearly",
    "borough",
    "correlation",
    "residual",
    "residual_points",
    "residual_bins",
)


def borough_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct requests and arrests for each borough present in both sources, for the bar chart.

    Rows with null dates are included. A key that appears under two boroughs is counted in both.
    """
    return count_distinct_by_borough(*load_cleaned_tables(spark, source_dir))


def borough_counts_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the borough values excluded from the bar chart because they appear in only one source.

    Each value has one row with its ``dataset``, row count and distinct key count.
    """
    return unmatched_boroughs(*load_cleaned_tables(spark, source_dir))


def yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the panel's requests and arrests by year, counting each day-borough cell once.

    The panel excludes arrests in cells without requests; ``join_coverage`` reports how many.
    """
    return totals_by_year(build_cell_panel(build_cell_counts(spark, source_dir)))


def yearly_sums_row_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum both count columns by year over the held-out request rows.

    A cell with 3 requests and 2 arrests contributes 9 and 6. For true totals see :func:`yearly_totals`.
    """
    return request_weighted_sums(held_out_cells(split_panel(spark, source_dir)))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate the weekend flag, year, month and both counts over held-out requests, for the heat map.

    Returns one row per ordered pair of the five columns. Pearson's ``r`` is 1 on the diagonal. Off the
    diagonal it is null if either column is constant.
    """
    return correlations(held_out_cells(split_panel(spark, source_dir)))


def chart_path(output: str, chart: str) -> str:
    """Return the path of a chart's table."""
    return f"{output}/charts/{chart}"


def _unpivot_series(
    table: DataFrame, label: Column, series_cols: list[str]
) -> DataFrame:
    wide = table.select(
        label.cast("string").alias("label"),
        *(F.col(name).cast("double") for name in series_cols),
    )
    return wide.unpivot("label", series_cols, "series", "value")


def _residual_points(scored: DataFrame) -> DataFrame:
    """Return one point per held-out cell, weighted by ``point_count``, with the trend value at its residual."""
    coefficients = (
        fit_residual_trend(scored).select(F.struct("intercept", "slope")).scalar()
    )
    points = scored.withColumn(
        "trend", coefficients["intercept"] + coefficients["slope"] * F.col("residual")
    )
    point_count = F.col("complaint_counts").alias("point_count")
    return points.select(
        *CELL_KEYS,
        point_count,
        "arrest_counts",
        "prediction",
        "residual",
        "trend",
        *Hyperparameters._fields,
    )


def write_charts(
    study: Study, cells: DataFrame, scored: DataFrame, output: str
) -> DataFrame:
    """Write one table of ``label``, ``series`` and ``value`` per chart, and return their union.

    The residual points and bins have different schemas, so they are written but not returned. Tables built from
    another input version are truncated first, so an interrupted run never leaves a mix of old and new charts.
    """
    spark, scored, year = (
        cells.sparkSession,
        with_residual(scored),
        F.col("complaint_year"),
    )
    series_builders: dict[str, Callable[[], DataFrame]] = {
        "yearly": lambda: union_by_name(
            _unpivot_series(
                request_weighted_sums(scored, "double"),
                year,
                ["complaint_counts_sum", "arrest_counts_sum"],
            ),
            _unpivot_series(totals_by_year(cells), year, COUNT_COLUMNS),
        ),
        "borough": lambda: _unpivot_series(
            count_distinct_by_borough(study.requests, study.arrests),
            F.col("borough"),
            COUNT_COLUMNS,
        ),
        "correlation": lambda: correlations(scored).toDF("label", "series", "value"),
        "residual": lambda: _unpivot_series(
            fit_residual_trend(scored), F.lit("trend"), ["slope", "intercept"]
        ),
    }
    point_builders = {
        "residual_points": partial(_residual_points, scored),
        "residual_bins": partial(binned_residuals, scored),
    }

    def truncate_if_stale(path: str) -> None:
        if is_finished(spark, path) and not is_finished(spark, path, study.version):
            write_table(
                spark.read.schema(spark.read.parquet(path).schema).parquet(), path
            )

    def write_chart(chart: str) -> DataFrame:
        return write_table(
            (series_builders | point_builders)[chart](),
            chart_path(output, chart),
            version=study.version,
        )

    run_concurrently(
        spark,
        *(partial(truncate_if_stale, chart_path(output, chart)) for chart in CHARTS),
    )
    tables = dict(
        zip(
            CHARTS,
            run_concurrently(spark, *(partial(write_chart, chart) for chart in CHARTS)),
        )
    )
    return union_by_name(
        *(
            tables[chart].select(F.lit(chart).alias("chart"), "*")
            for chart in series_builders
        )
    )


def publish_chart_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "standard",
) -> DataFrame:
    """Publish the four chart tables under ``charts/`` from the stored cleaned tables and predictions.

    ``model`` is ``standard`` or ``tuned``. Upstream outputs missing from ``output_dir`` are built and written
    first, and predictions are rebuilt if their input version differs from that of the cleaned tables.
    The data underlying the residual trend line is written to ``residual_points`` and ``residual_bins``.
    """
    output = resolve_output_folder(spark, output_dir)

    def ensure_cleaned_table(dataset: Dataset) -> None:
        if not is_finished(spark, path := cleaned_path(output, dataset)):
            write_table(
                cleaned(spark, source_dir, dataset),
                path,
                version=origin(spark, source_dir, dataset),
            )

    run_concurrently(
        spark, *(partial(ensure_cleaned_table, dataset) for dataset in DATASETS)
    )
    study = read_stored_study(spark, output)
    cells = get_or_create_cells(study, output)
    return write_charts(
        study, cells, get_or_create_scores(study, output, model, cells).cells, output
    )
