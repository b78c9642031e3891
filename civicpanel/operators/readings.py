"""Deduplicate readings (fetched versions of a record) and compare a delivery with the stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_readings(
    readings: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return all columns of the latest reading for each key, followed by ``extra_aggs``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key regardless
    of how many duplicates the key has.
    """
    value_cols = [name for name in readings.columns if name != key]
    latest = readings.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), "fetched_at").alias("latest"), *extra_aggs
    )
    return latest.select(key, "latest.*", *latest.columns[2:])


def _pack_rows_by_key(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Select the key and a struct named ``struct_name`` containing the full row."""
    return df.select(key, F.struct(*df.columns).alias(struct_name))


def compare_delivery(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the upsert ``outcome`` and the ``before`` and ``after`` rows for each key in a delivery.

    ``existing`` holds the stored rows for those keys. The outcome is ``inserted`` for a new key, ``stale`` if
    the incoming reading is older than the stored one, and ``updated`` otherwise. Both sides have one row
    per key, so the join cannot be skewed.
    """
    before = _pack_rows_by_key(existing.select(incoming.columns), key, "before")
    joined = _pack_rows_by_key(incoming, key, "offered").join(before, key, "left")
    is_stale = F.col("offered.fetched_at") < F.col("before.fetched_at")
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    after = F.when(is_stale, F.col("before")).otherwise(F.col("offered"))
    return joined.select(key, outcome.alias("outcome"), "before", after.alias("after"))


def filter_effective_changes(changes: DataFrame) -> DataFrame:
    """Drop no-op changes from the output of :func:`compare_delivery`."""
    return changes.filter(~F.col("before").eqNullSafe(F.col("after")))
