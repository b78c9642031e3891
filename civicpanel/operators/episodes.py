"""Gap-based sessionisation that scales to any number of events per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.dates import millis_between


def sessionise_events(
    events_df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    key_col: str,
    gap_millis: int,
) -> DataFrame:
    """Return one row per group and session, with its minimum key, ``first`` and ``last`` times and ``events`` count.

    Consecutive events at most ``gap_millis`` apart share a session. Time buckets of that width can therefore
    be pre-aggregated before the shuffle, so each group's window has at most one row per bucket.
    """
    if gap_millis < 1:
        raise ValueError("the gap must be positive")
    offset_millis = millis_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), F.col(time_col)
    )
    time_bucket = (offset_millis - offset_millis % gap_millis).alias("stretch")
    buckets_df = events_df.groupBy(*group_cols, time_bucket).agg(
        F.min(key_col).alias(key_col),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
    )
    window = Window.partitionBy(*group_cols).orderBy("stretch")
    gaps_df = buckets_df.withColumn(
        "pause", millis_between(F.lag("last").over(window), F.col("first"))
    )
    sessions_df = gaps_df.withColumn(
        "episode", F.count_if(F.col("pause") > gap_millis).over(window)
    )
    session_aggs = [
        F.min(key_col).alias(key_col),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    return (
        sessions_df.groupBy(*group_cols, "episode")
        .agg(*session_aggs, F.sum("events").alias("events"))
        .drop("episode")
    )
