"""Exact distinct key counts. Rows are shuffled by both key and group to avoid skew from large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_distinct_keys(
    df: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Count rows (``row_count``) and distinct integer keys (``key_count``) per group.

    Each range of 64 consecutive keys is shuffled as one bitmap. Source keys are sequential, so this
    shuffles far fewer rows than one per key, and never more.
    """
    bit_mask = F.expr(f"shiftleft(1L, int(`{key_col}` & 63))")
    bitmaps_df = df.groupBy(*group_cols, F.shiftright(key_col, 6)).agg(
        F.count("*").alias("rows"), F.bit_or(bit_mask).alias("bits")
    )
    key_count = F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))
    return bitmaps_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"), key_count.alias("key_count")
    )


def roll_up_keys(
    df: DataFrame, levels: Mapping[str, Sequence[str]], key_col: str
) -> DataFrame:
    """Compute the distinct ``key_count`` per group at each named ``level``; columns outside a level are null.

    Distinct counts are not additive, so a plain rollup would shuffle every key once per level. However,
    nearly all keys belong to a single finest-grain group, so they can be counted there and summed.
    Only the few keys that span groups are deduplicated at each level. Keys must not be null.
    """
    group_cols = list(
        dict.fromkeys(name for names in levels.values() for name in names)
    )
    distinct_df = df.select(key_col, *group_cols).distinct()
    # Each key's window partition has at most one row per output row.
    spans_groups = F.count("*").over(Window.partitionBy(key_col)) > 1
    counts_df = (
        distinct_df.withColumn(key_col, F.when(spans_groups, F.col(key_col)))
        .groupBy(key_col, *group_cols)
        .count()
    )

    def build_level_struct(level: str) -> Column:
        columns = (
            F.when(F.lit(name in levels[level]), F.col(name)).alias(name)
            for name in group_cols
        )
        return F.struct(F.lit(level).alias("level"), *columns)

    additive_count = F.sum(F.when(F.col(key_col).isNull(), F.col("count")).otherwise(0))
    exploded_df = counts_df.select(
        key_col, "count", F.inline(F.array(*map(build_level_struct, levels)))
    )
    return exploded_df.groupBy("level", *group_cols).agg(
        (additive_count + F.count_distinct(key_col)).alias("key_count")
    )
