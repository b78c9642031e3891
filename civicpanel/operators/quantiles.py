"""Exact quantiles per group, without sorting or collecting any group."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.operators.joins import join_lookup


def exact_quantiles(
    frequencies: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group as the value at ascending rank ``ceil(q * n)``.

    ``frequencies`` has one row per group and non-negative integer value, with its ``count``.
    Values are bucketed by their square root. Cumulative bucket counts identify the bucket containing
    each target rank, and only that bucket's values are sorted. For values below V, each step processes
    at most about ``2 * sqrt(V)`` rows per group, regardless of the group's record count.
    """
    bucketed = frequencies.withColumn("bucket", F.floor(F.sqrt(value_col)))
    group_window = Window.partitionBy(group_col)
    buckets = (
        bucketed.groupBy(group_col, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(group_window),
                "through": F.sum("size").over(group_window.orderBy("bucket")),
            }
        )
        .withColumn("below", F.col("through") - F.col("size"))
    )
    positions = [
        F.struct(
            F.lit(name).alias("quantile"),
            F.expr(
                f"(total * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
            ).alias("position"),
        )
        for name, q in quantiles.items()
    ]
    target_buckets = buckets.select("*", F.inline(F.array(*positions))).filter(
        "below < position and position <= through"
    )
    value_window = Window.partitionBy(group_col, "quantile").orderBy(value_col)
    candidates = (
        join_lookup(bucketed, target_buckets, [group_col, "bucket"], frequency="size")
        .withColumn("rank", F.col("below") + F.sum("count").over(value_window))
        .filter("rank >= position")
    )
    return candidates.groupBy(group_col).agg(
        *(
            F.min(F.when(F.col("quantile") == name, F.col(value_col))).alias(name)
            for name in quantiles
        )
    )
