"""Summary tables for the charts.

For charts of held-out requests, these functions take held-out cells and weight each by its
``complaint_counts``. This gives the same results as using one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.domain import ARRESTS, REQUESTS
from civicpanel.frames import union_by_name
from civicpanel.functions import statistics
from civicpanel.operators.cells import (
    COUNT_COLUMNS,
    events,
    dataset_count_aggs,
    sum_count_aggs,
)
from civicpanel.operators.distinct import count_distinct_keys
from civicpanel.operators.joins import join_lookup

CORRELATED_COLUMNS = (
    "complaint_weekend",
    "complaint_year",
    "complaint_month",
    "complaint_counts",
    "arrest_counts",
)


def count_distinct_by_borough(requests: DataFrame, arrests: DataFrame) -> DataFrame:
    """Return exact distinct request and arrest counts for each borough value present in both datasets."""

    def count_keys(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        return count_distinct_keys(df, ["borough"], key_col).select(
            "borough", F.col("key_count").alias(output_col)
        )

    return count_keys(requests, REQUESTS.key, "complaint_counts").join(
        count_keys(arrests, ARRESTS.key, "arrest_counts"), "borough"
    )


def unmatched_boroughs(requests: DataFrame, arrests: DataFrame) -> DataFrame:
    """Return borough values present in only one ``dataset``, with their ``row_count`` and exact ``key_count``.

    They are identified from the borough column alone, so only the keys of unmatched rows are shuffled.
    """
    events_df = events(requests, arrests)
    borough_counts = events_df.groupBy("borough").agg(
        *dataset_count_aggs(F.lit(1)), F.count("*").alias("row_count")
    )
    unmatched_counts = borough_counts.filter(F.least(*COUNT_COLUMNS) == 0).drop(
        *COUNT_COLUMNS
    )
    unmatched_df = join_lookup(
        events_df, unmatched_counts, ["borough"], frequency="row_count"
    )
    return count_distinct_keys(unmatched_df, ["borough", "dataset"], "record_key")


def totals_by_year(cells: DataFrame) -> DataFrame:
    """Sum requests and arrests per year, counting each cell once."""
    return cells.groupBy("complaint_year").agg(
        F.count("*").alias("cell_count"), *sum_count_aggs()
    )


def request_weighted_sums(cells: DataFrame, sum_type: str = "bigint") -> DataFrame:
    """Sum both counts per year, weighting each cell by its request count.

    The sums grow quadratically with cell size. Above three billion requests in one cell, they need
    a ``sum_type`` wider than ``bigint`` to avoid overflow.
    """
    request_count, arrest_count = (
        statistics.to_exact_decimal(name) for name in COUNT_COLUMNS
    )
    return cells.groupBy("complaint_year").agg(
        F.sum("complaint_counts").alias("row_count"),
        F.sum(request_count * request_count)
        .cast(sum_type)
        .alias("complaint_counts_sum"),
        F.sum(request_count * arrest_count).cast(sum_type).alias("arrest_counts_sum"),
    )


def correlations(
    cells: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the long-format Pearson matrix in one aggregation. Constant columns give null off the diagonal."""
    # An all-null row does not affect the statistics, but ensures every matrix entry exists for empty input.
    padded_df = union_by_name(
        cells, cells.sparkSession.range(1, numPartitions=1).drop("id")
    )
    value_map = F.map_from_arrays(
        F.lit(list(columns)), F.array(*columns).cast("array<double>")
    )
    pairs_df = padded_df.select(
        "*",
        F.explode(value_map).alias("row_name", "x"),
        F.explode(value_map).alias("col_name", "y"),
    )
    r = statistics.correlation(F.col("x"), F.col("y"), F.col("complaint_counts"))
    on_diagonal = F.col("row_name") == F.col("col_name")
    return pairs_df.groupBy("row_name", "col_name").agg(
        F.when(on_diagonal, 1.0).otherwise(r).alias("r")
    )


def fit_residual_trend(cells: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line of actual arrests on ``residual`` and return it as one row."""
    x = F.col("residual")
    y = F.col("arrest_counts")
    weight = F.col("complaint_counts")
    covariance = F.when(
        statistics.is_non_constant(y), statistics.covariance(x, y, weight)
    ).otherwise(0.0)
    slope = F.when(
        statistics.is_non_constant(x),
        F.try_divide(covariance, statistics.variance(x, weight)),
    )
    return cells.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("point_count"),
        slope.alias("slope"),
        (statistics.mean(y, weight) - slope * statistics.mean(x, weight)).alias(
            "intercept"
        ),
        F.pow(statistics.correlation(x, y, weight), 2).alias("r2"),
    )


def binned_residuals(cells: DataFrame) -> DataFrame:
    """Count requests and cells per arrest count and ``residual_bin`` (the floor of ``residual``)."""
    bins = cells.groupBy("arrest_counts", F.floor("residual").alias("residual_bin"))
    return bins.agg(
        F.sum("complaint_counts").alias("row_count"), F.count("*").alias("cell_count")
    )
