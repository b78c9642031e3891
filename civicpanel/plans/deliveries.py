"""Upsert a delivery (a batch of closed, corrected and new requests) into stored tables.

The latest reading for each key is kept, and the incoming one wins ties. Each table is initialised from
the extracted requests on the first run. A delivery is identified by a fingerprint of its files, and its
changes are journalled before any data is rewritten. Jobs are therefore idempotent: rerunning an
interrupted or completed job produces the same state and the same report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, REQUESTS
from civicpanel.frames import union_by_name
from civicpanel.operators.cells import count_requests_by_cell
from civicpanel.operators.cleaning import clean_records
from civicpanel.operators.readings import (
    filter_effective_changes,
    compare_delivery,
    get_latest_readings,
)
from civicpanel.plans.inputs import cleaned, current_requests
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.keyed import KeyedTable
from civicpanel.sources.partitioned import BY_MONTH, BY_YEAR, PartitionedTable
from civicpanel.sources.tables import (
    REQUEST_UPDATES,
    fingerprint_files,
    materialise,
    read_request_updates,
    table_path,
    get_or_create_table,
)

__all__ = [
    "upsert_request_updates",
    "refresh_changed_months",
    "merge_daily_count_changes",
]

KEY = REQUESTS.key
_CHANGES = "changes"

Table = KeyedTable | PartitionedTable


def open_requests_table(path: str, initial: DataFrame) -> KeyedTable:
    """Open a requests table that keeps the latest reading per key. The most recent delivery wins ties."""
    return KeyedTable(path, [KEY], initial, recency=["fetched_at"])


def open_current_requests(
    spark: SparkSession, source_dir: str, output: str
) -> KeyedTable:
    """Open ``current/requests``, initialised with the latest reading of each extracted request."""
    return open_requests_table(
        f"{output}/current/requests", current_requests(spark, source_dir)
    )


def read_delivery(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """Return the delivery's ID and its cleaned readings."""
    delivery_id = (
        f"delivery-{fingerprint_files(spark, table_path(source_dir, REQUEST_UPDATES))}"
    )
    return delivery_id, clean_records(
        read_request_updates(spark, source_dir), REQUESTS, "fetched_at"
    )


def get_or_create_journal_entry(
    table: Table, delivery_id: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the journal entry describing a delivery's effect on the table, building and writing it if missing.

    An existing entry is recomputed only if the delivery was never applied and the table has since changed.
    """
    base_version = None if table.has_applied(delivery_id) else table.version()
    return get_or_create_table(
        table.spark,
        f"{table.journal}/{delivery_id}/{name}",
        build,
        version=base_version,
    )


def _log_changes(table: Table, delivery_id: str, readings: DataFrame) -> DataFrame:
    """Record the delivery's per-key changes in the journal and return them."""

    def compute_changes() -> DataFrame:
        incoming = materialise(get_latest_readings(readings.select(table.columns), KEY))
        return compare_delivery(table.lookup(incoming), incoming, KEY)

    return get_or_create_journal_entry(table, delivery_id, _CHANGES, compute_changes)


def merge_delivery(
    table: KeyedTable, delivery_id: str, readings: DataFrame
) -> DataFrame:
    """Idempotently append a delivery's new and changed rows, and return its per-key changes."""
    changes = _log_changes(table, delivery_id, readings)
    table.append(delivery_id, filter_effective_changes(changes).select("after.*"))
    return changes


def _apply_changes(
    table: PartitionedTable, delivery_id: str, changes: DataFrame
) -> None:
    """Rewrite the source and target partitions of the changed rows."""
    changed = filter_effective_changes(changes)
    table.exchange(
        delivery_id,
        changed.filter(F.col("before").isNotNull()).select("before.*"),
        changed.select("after.*"),
    )


def upsert_request_updates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into the current requests table by key. Only changed rows are written.

    Returns the updated ``current/requests`` with each key's ``outcome``: ``inserted``, ``updated``,
    ``stale`` (the incoming reading was older) or ``kept`` (the key was not in the delivery).
    """
    table = open_current_requests(
        spark, source_dir, resolve_output_folder(spark, output_dir)
    )
    changes = merge_delivery(table, *read_delivery(spark, source_dir))
    return (
        table.read()
        .join(changes.select(KEY, "outcome"), KEY, "left")
        .fillna({"outcome": "kept"})
    )


def _sum_counts(group: list[str], count_cols: list[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum ``count_cols`` per group, treating missing columns as zero."""
    return (
        union_by_name(*dfs)
        .groupBy(group)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


def _summarise_month_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    month_col = BY_MONTH.column
    source, target = (
        BY_MONTH.folder(F.col(f"{side}.created_date")) for side in ("before", "after")
    )
    transitions = (
        filter_effective_changes(changes)
        .select(F.when(F.col("before").isNotNull(), source), target)
        .toDF("source", "target")
    )
    is_same_month = F.col("source").eqNullSafe(F.col("target"))
    summary = _sum_counts(
        [month_col],
        ["rows_before", "rows_added", "rows_removed", "rows_changed"],
        existing.select(month_col, F.lit(1).alias("rows_before")),
        transitions.select(
            "target", (~is_same_month).cast("int"), is_same_month.cast("int")
        ).toDF(month_col, "rows_added", "rows_changed"),
        transitions.filter("source <> target")
        .select("source", F.lit(1))
        .toDF(month_col, "rows_removed"),
    )
    return summary.withColumns(
        {
            "rows_after": F.expr("rows_before + rows_added - rows_removed"),
            "rewritten": F.expr("rows_added + rows_removed + rows_changed > 0"),
        }
    )


def refresh_changed_months(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a delivery to the month-partitioned requests table, rewriting only the affected partitions.

    Returns the number of rows added, removed and changed in each month of ``current/requests_by_month``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/current/requests_by_month"
    table = PartitionedTable(path, [KEY], BY_MONTH, current_requests(spark, source_dir))
    delivery_id, readings = read_delivery(spark, source_dir)
    changes = _log_changes(table, delivery_id, readings)
    report = get_or_create_journal_entry(
        table,
        delivery_id,
        "months",
        lambda: _summarise_month_changes(table.read(), changes),
    )
    _apply_changes(table, delivery_id, changes)
    return report


def _summarise_cell_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    source, target = (
        F.struct(*(F.col(f"{side}.{name}") for name in CELL_KEYS))
        for side in ("before", "after")
    )
    transitions = changes.filter(~source.eqNullSafe(target))
    is_new = F.col("before").isNull()
    summary = _sum_counts(
        CELL_KEYS,
        ["count_before", "inserted", "moved_in", "moved_out"],
        counts.select(*CELL_KEYS, F.col("complaint_counts").alias("count_before")),
        transitions.select(
            "after.*",
            is_new.cast("int").alias("inserted"),
            (~is_new).cast("int").alias("moved_in"),
        ),
        transitions.select("before.*", F.lit(1).alias("moved_out")),
    )
    dated_cells = summary.filter(F.col("created_date").isNotNull())
    return dated_cells.withColumn(
        "count_after", F.expr("count_before + inserted + moved_in - moved_out")
    )


def _update_counts(
    counts: PartitionedTable, requests: KeyedTable, delivery_id: str
) -> DataFrame:
    """Idempotently apply a delivery's journalled changes to the counts, and return a per-cell change summary."""
    changes = counts.spark.read.parquet(f"{requests.journal}/{delivery_id}/{_CHANGES}")
    report = get_or_create_journal_entry(
        counts,
        delivery_id,
        "cells",
        lambda: _summarise_cell_changes(counts.read(), changes),
    )

    def select_changed_cells(count_col: str) -> DataFrame:
        changed = report.filter(
            (F.col("count_after") != F.col("count_before")) & (F.col(count_col) > 0)
        )
        return changed.select(*CELL_KEYS, F.col(count_col).alias("complaint_counts"))

    counts.exchange(
        delivery_id,
        leaving=select_changed_cells("count_before"),
        entering=select_changed_cells("count_after"),
    )
    return report


def merge_daily_count_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily request counts with late-arriving, new and corrected requests.

    ``current/request_cells`` tracks the cell each key is counted in, so only the delivery's keys
    are recounted. Returns a change summary for every cell; ``current/daily_request_counts`` keeps
    only cells with a positive count.
    """
    output = resolve_output_folder(spark, output_dir)
    readings = cleaned(spark, source_dir, REQUESTS, "fetched_at").select(
        KEY, *CELL_KEYS, "fetched_at"
    )
    requests = open_requests_table(
        f"{output}/current/request_cells", get_latest_readings(readings, KEY)
    )
    counts = PartitionedTable(
        f"{output}/current/daily_request_counts",
        CELL_KEYS,
        BY_YEAR,
        count_requests_by_cell(requests.read()),
    )
    previous_delivery_id = requests.last_change()
    if previous_delivery_id and not counts.has_applied(previous_delivery_id):
        _update_counts(counts, requests, previous_delivery_id)

    delivery_id, incoming = read_delivery(spark, source_dir)
    merge_delivery(requests, delivery_id, incoming)
    return _update_counts(counts, requests, delivery_id)
