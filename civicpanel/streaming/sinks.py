"""Streaming aggregations and sinks. Each sink returns a configured writer that has not been started.

Every sink uses either Spark's exactly-once file sink or an idempotent batch write, so restarting a
query neither loses nor duplicates rows. Each checkpoint is stored with its table, because the two
are only valid together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civicpanel.domain import ARRESTS, CELL_KEYS, REQUESTS
from civicpanel.functions.dates import parse_time
from civicpanel.models.linear import ArrestModel, residual
from civicpanel.operators.cells import COUNT_COLUMNS, drop_null_dates, build_cell_panel
from civicpanel.operators.joins import broadcast_if_small
from civicpanel.operators.readings import get_latest_readings
from civicpanel.sources.keyed import KeyedTable
from civicpanel.sources.tables import write_table

_DAY_SECONDS = 86_400


def append_to_table(rows: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream's rows to a Parquet table."""
    return rows.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def _foreach_batch(
    rows: DataFrame, checkpoint_path: str, store: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``store`` on each micro-batch."""
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )


def upsert_requests(readings: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert cleaned readings into the current requests table, writing each micro-batch's latest reading per key."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.append(f"batch-{batch_no}", get_latest_readings(batch_df, REQUESTS.key))

    return _foreach_batch(readings, f"{table.journal}/checkpoint", write_batch)


def upsert_cells(
    counts: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Upsert the changed cells of a streaming aggregation, applying ``transform`` first if provided.

    The state store holds the running totals, so each write contains totals rather than increments.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with _cached(batch_df):
            # Force evaluation so that state is committed, even on a replay or when the transform returns no rows.
            batch_df.count()
            table.append(
                f"batch-{batch_no}", transform(batch_df) if transform else batch_df
            )

    return _foreach_batch(counts, f"{table.journal}/checkpoint", write_batch)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def scored_cells(model: ArrestModel, counts: DataFrame) -> DataFrame:
    """Return the counts, prediction and residual for each cell that has requests."""
    return model.score(build_cell_panel(counts)).select(
        *CELL_KEYS, *COUNT_COLUMNS, "prediction", residual().alias("residual")
    )


def running_profile(arrests: DataFrame) -> DataFrame:
    """Compute the running row count, date range and null counts of raw arrests per event year."""
    profiled_columns = ("arrest_date", "arrest_boro", "pd_desc")
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(f"null_{name}")
        for name in profiled_columns
    ]
    return (
        arrests.withColumn("time", parse_time(ARRESTS.date))
        .groupBy(F.year("time").alias("event_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
            *null_counts,
        )
    )


def overwrite_table(totals: DataFrame, path: str) -> DataStreamWriter:
    """Overwrite a table with the complete result of a small streaming aggregation after each micro-batch."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_table(batch_df, path)

    writer = totals.writeStream.outputMode("complete").option(
        "checkpointLocation", f"{path}_checkpoint"
    )
    return writer.foreachBatch(write_batch)


def append_deduplicated(rows: DataFrame, path: str, key: str) -> DataStreamWriter:
    """Append new rows, deduplicating against the table's full history.

    Duplicates are looked up in the table itself, which avoids unbounded streaming state. Parquet statistics
    prune the scan to the batch's key range. If the keys are small enough to broadcast, a map-side semi join
    narrows it to those keys, so shuffle size does not grow with the table. Each batch writes its own
    partition, which a replay overwrites. The key must not be null.
    """
    schema = rows.withColumn("batch_no", F.lit(0).cast("bigint")).schema

    def write_batch(incoming_df: DataFrame, batch_no: int) -> None:
        with _cached(incoming_df) as batch_df:
            row_count, min_key, max_key = batch_df.agg(
                F.count("*"), F.min(key), F.max(key)
            ).first()
            history_filter = (F.col("batch_no") < batch_no) & F.col(key).between(
                F.lit(min_key), F.lit(max_key)
            )
            history_df = (
                rows.sparkSession.read.schema(schema)
                .parquet(path)
                .filter(history_filter)
            )
            existing_df = history_df.join(
                broadcast_if_small(batch_df.select(key), row_count), key, "left_semi"
            ).select(batch_df.columns)
            combined_df = existing_df.withColumn("seen", F.lit(True)).union(
                batch_df.withColumn("seen", F.lit(False))
            )
            new_df = (
                combined_df.groupBy(batch_df.columns)
                .agg(F.bool_or("seen").alias("seen"))
                .filter("not seen")
                .drop("seen")
            )
            write_table(new_df, f"{path}/batch_no={batch_no}")

    return _foreach_batch(rows, f"{path}/_checkpoint", write_batch)


def finalised_counts(arrests: DataFrame, watermark_days: int) -> DataFrame:
    """Count cleaned arrests per cell, emitting each count once its day is more than ``watermark_days`` behind.

    The watermark then evicts that day's state, and late rows are dropped. Event time is shifted so that
    year 1 maps to the epoch, because Spark always treats timestamps before 1970 as late.
    """
    day_offset = F.datediff(
        F.col("created_date").cast("date"), F.lit("0001-01-01").cast("date")
    ).cast("bigint")
    events_df = drop_null_dates(arrests).withColumn(
        "event_time", F.timestamp_seconds(day_offset * _DAY_SECONDS)
    )
    grouped = events_df.withWatermark("event_time", f"{watermark_days} days").groupBy(
        F.window("event_time", "1 day"), *CELL_KEYS
    )
    return grouped.agg(F.count("*").alias("arrest_counts")).drop("window")
