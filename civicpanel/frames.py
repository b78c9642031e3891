"""DataFrame helpers for unions, predicate pushdown control and repartitioning."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.domain import DATASETS, Dataset


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_datasets(build_fn: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the results of ``build_fn`` for requests and arrests, labelled by a leading ``dataset`` column."""
    return union_by_name(
        *(
            build_fn(dataset).select(F.lit(dataset.name).alias("dataset"), "*")
            for dataset in DATASETS
        )
    )


def with_pushdown_barrier(
    df: DataFrame, col_name: str, expr: Column | None = None
) -> DataFrame:
    """Put a new or existing column behind a pushdown barrier so downstream filters do not recompute it.

    Catalyst pushes a filter below the projection that defines its column by inlining the expression,
    which would reparse every date or body for each predicate. It does not push past a generator.
    """
    return df.withColumn(
        col_name, F.explode(F.array(F.col(col_name) if expr is None else expr))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame to the default parallelism if it has fewer partitions than that.

    Use before expensive parsing: text compresses well, so a few input splits can take minutes to
    process. DataFrames that already have enough partitions are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )
