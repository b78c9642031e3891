"""Row indices and cumulative sums within groups of any size.

A window function would sort an entire group in one task, so the rows are range-partitioned evenly instead.
Each result is the row's partition-local value plus its group's total from the preceding partitions.

The input is scanned twice, once to sample the partition bounds, so it should be materialised or cheap to compute.
Null keys form their own group, and the order of tied rows is undefined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.sources.tables import materialise


def with_row_index(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index within each group, using one shuffle.

    One row per partition and group is broadcast, so the number of groups must be bounded.
    """
    partitioned = _range_partition(df, order_by, group_cols)
    sizes = partitioned.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets = sizes.select(
        "_group", "_slice", (_partition_offset("size") - F.col("first")).alias("_shift")
    )
    row_index = (F.col("_serial") + F.col("_shift")).alias(name)
    return partitioned.join(F.broadcast(offsets), ["_group", "_slice"]).select(
        *df.columns, row_index
    )


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    value_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group. Supports any number of groups."""
    partitioned = _range_partition(df, order_by, group_cols)
    sums = partitioned.groupBy("_group", "_slice").agg(F.sum(value_col).alias("size"))
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    offsets = sums.select(
        "_group", "_slice", _partition_offset("size").alias("_shift")
    ).filter(F.col("_shift") != 0)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_group", "_slice").orderBy("_serial")
    ) - F.col(value_col)
    cumsum = (local_sum + F.coalesce("_shift", F.lit(0))).alias(name)
    return partitioned.join(F.broadcast(offsets), ["_group", "_slice"], "left").select(
        *df.columns, cumsum
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID and a row ID that is consecutive per partition.

    The input partition ID breaks ties, so even heavily duplicated rows are split across partitions. Range
    bounds are sampled, so the result is materialised to keep it consistent when read twice.
    """
    partitioned = materialise(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_origin")
        .sortWithinPartitions(*group_cols, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    return partitioned.withColumn(
        "_group", F.struct(F.lit(0).alias("_all"), *group_cols)
    )


def _partition_offset(value_col: str) -> Column:
    return F.sum(value_col).over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col(value_col)
