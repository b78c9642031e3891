"""Measure feature drift between a model's training data and new data.

Both functions take one row per ``predictor`` and ``value`` with ``train`` and ``new`` counts, plus both
dataset sizes. They return each predictor's ``distance`` (null if either dataset is empty) and ``unseen_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_drift(counts_df: DataFrame, train_total: int, new_total: int) -> DataFrame:
    """Compute the total variation distance. Values absent from the training data count as unseen."""
    distance = (
        F.sum(
            _abs_proportion_diff(F.col("train"), F.col("new"), train_total, new_total)
        )
        / 2
    )
    return _aggregate_by_predictor(
        counts_df, F.when(distance > 1, 1.0).otherwise(distance), F.col("train") == 0
    )


def numeric_drift(counts_df: DataFrame, train_total: int, new_total: int) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance. Values outside the training range count as unseen.

    Each predictor's distinct values are sorted in a single task, so cardinality must be low.
    """
    window = Window.partitionBy("predictor").orderBy(F.col("value").cast("bigint"))
    cumulative_df = counts_df.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in ("train", "new")}
    )
    train_cumsum = F.col("train_so_far")
    out_of_range = (train_cumsum == 0) | (train_cumsum - F.col("train") == train_total)
    return _aggregate_by_predictor(
        cumulative_df,
        F.max(
            _abs_proportion_diff(
                train_cumsum, F.col("new_so_far"), train_total, new_total
            )
        ),
        out_of_range,
    )


def _abs_proportion_diff(
    train_count: Column, new_count: Column, train_total: int, new_total: int
) -> Column:
    return F.abs(
        F.try_divide(train_count, F.lit(train_total))
        - F.try_divide(new_count, F.lit(new_total))
    )


def _aggregate_by_predictor(
    counts_df: DataFrame, distance: Column, is_unseen: Column
) -> DataFrame:
    unseen_rows = F.sum(F.when(is_unseen, F.col("new")).otherwise(0))
    return counts_df.groupBy("predictor").agg(
        distance.alias("distance"), unseen_rows.alias("unseen_rows")
    )
