"""Time series statistics for daily request and arrest counts across the study period and five boroughs.

Days without rows count as 0. Every window partition covers at most one borough's 4,748 days,
regardless of input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, STUDY_DAYS
from civicpanel.functions.statistics import (
    correlation,
    to_exact_decimal,
    pearson,
    scaled_covariance,
)
from civicpanel.operators.series import category_counts, correlate_all, sparse_series
from civicpanel.plans.inputs import load_cleaned_tables, build_calendar_cells
from civicpanel.session import run_concurrently
from civicpanel.sources.tables import materialise

__all__ = [
    "complaint_type_correlation",
    "type_offence_correlation",
    "lagged_correlation",
    "rolling_daily_means",
]


def _borough_date_window() -> WindowSpec:
    return Window.partitionBy("borough").orderBy("created_date")


def complaint_type_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each complaint type's daily request count with the borough's daily arrest count.

    Returns one row per borough and type, with Pearson's ``r`` over all days, or null if either series is
    constant. Only the ``active_days`` on which a type occurs are aggregated; other days add zero to the sums.
    """
    requests, arrests = load_cleaned_tables(spark, source_dir)
    daily_arrests = category_counts(arrests).withColumnRenamed("count", "y")
    x = to_exact_decimal("count")
    y = to_exact_decimal("y")
    borough_stats = daily_arrests.groupBy("borough").agg(
        F.sum("y").alias("y_total"), F.sum(y * y).alias("yy")
    )
    # Both tables are small enough to broadcast: at most 23,740 cells and five boroughs.
    type_stats = (
        category_counts(requests, "complaint_type")
        .join(F.broadcast(daily_arrests), CELL_KEYS, "left")
        .fillna({"y": 0})
        .groupBy("borough", "complaint_type")
        .agg(
            F.sum("count").alias("request_count"),
            F.count("*").alias("active_days"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
        .join(F.broadcast(borough_stats), "borough", "left")
    )
    x_total = F.col("request_count")
    y_total = F.col("y_total")
    r = pearson(
        scaled_covariance(STUDY_DAYS, F.col("xy"), x_total, y_total),
        scaled_covariance(STUDY_DAYS, F.col("xx"), x_total, x_total),
        scaled_covariance(STUDY_DAYS, F.col("yy"), y_total, y_total),
    )
    return type_stats.select(
        "borough", "complaint_type", "request_count", "active_days", r.alias("r")
    )


def type_offence_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate every complaint type with every offence across days and boroughs.

    Returns one row per pair, even if the two never co-occur; ``shared_cells`` counts cells containing both.
    ``r`` is computed over all study cells and is null if either count is constant.
    """

    def build_series(df: DataFrame, category_col: str) -> DataFrame:
        return materialise(
            sparse_series(df.withColumnRenamed(category_col, "category"))
        )

    requests, arrests = load_cleaned_tables(spark, source_dir)
    series_pair = run_concurrently(
        spark,
        lambda: build_series(requests, "complaint_type"),
        lambda: build_series(arrests, "pd_desc"),
    )
    return correlate_all(*series_pair).withColumnsRenamed(
        {"left": "complaint_type", "right": "pd_desc"}
    )


def lagged_correlation(
    spark: SparkSession, source_dir: str, *, max_lag: int = 7
) -> DataFrame:
    """Compute the Pearson and Spearman cross-correlation of requests and arrests at each lag.

    Returns one row per borough and lag. Each day's requests are paired with the arrests ``lag_days`` later,
    so a peak at a positive lag means that requests lead arrests.
    """
    lag_structs = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.lead("arrest_counts", lag).over(_borough_date_window()).alias("y"),
        )
        for lag in range(-max_lag, max_lag + 1)
    ]
    cells = build_calendar_cells(spark, source_dir).withColumn(
        "shifted", F.array(*lag_structs)
    )
    pairs = cells.select(
        "borough", F.col("complaint_counts").alias("x"), F.inline("shifted")
    ).dropna()
    series_keys = ["borough", "lag_days"]

    def average_rank(col_name: str) -> Column:
        rank_window = Window.partitionBy(series_keys).orderBy(col_name)
        return (
            F.sum("count").over(rank_window)
            - (F.sum("count").over(rank_window.rangeBetween(0, 0)) - 1) / 2
        )

    ranked = (
        pairs.groupBy(*series_keys, "x", "y")
        .count()
        .withColumns({"x_rank": average_rank("x"), "y_rank": average_rank("y")})
    )
    weight = F.col("count")
    return ranked.groupBy(series_keys).agg(
        F.sum(weight).alias("pair_count"),
        correlation(F.col("x"), F.col("y"), weight).alias("pearson_r"),
        correlation(F.col("x_rank"), F.col("y_rank"), weight).alias("spearman_r"),
    )


def rolling_daily_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day means of each borough's counts, plus a request surge ratio.

    ``request_surge`` is the day's request count divided by the mean of the preceding 28 days.
    At the start of the study period the means use partial windows. No window includes
    future days.
    """
    rolling_means = {
        f"{prefix}_mean_{window_days}": F.avg(count_col).over(
            _borough_date_window().rowsBetween(1 - window_days, 0)
        )
        for window_days in (7, 28)
        for prefix, count_col in (
            ("request", "complaint_counts"),
            ("arrest", "arrest_counts"),
        )
    }
    surge_ratio = F.try_divide(
        "complaint_counts",
        F.avg("complaint_counts").over(_borough_date_window().rowsBetween(-28, -1)),
    )
    return build_calendar_cells(spark, source_dir).withColumns(
        {**rolling_means, "request_surge": surge_ratio}
    )
