"""Streaming jobs. Each processes the available data in at least ``batches`` micro-batches and returns its output table.

A job stores its table and checkpoint under ``streams/`` in ``output_dir``. When rerun with the same
folder, it processes only new files and recovers from interruptions without losing or duplicating rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicpanel.domain import ARRESTS, CELL_KEYS, DATASETS, REQUESTS, Dataset
from civicpanel.models.linear import ArrestModel
from civicpanel.operators.cells import count_by_cell
from civicpanel.operators.cleaning import clean_records, clean_files
from civicpanel.plans.deliveries import open_requests_table
from civicpanel.plans.inputs import current_requests
from civicpanel.plans.training import fit_standard_model
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import exists, resolve_output_folder
from civicpanel.sources.keyed import KeyedTable
from civicpanel.sources.tables import (
    REQUEST_UPDATES,
    is_finished,
    mark_finished,
    create_small_dataframe,
    table_path,
)
from civicpanel.streaming import sinks
from civicpanel.streaming.arrivals import (
    BATCHES,
    run_available_now,
    run_aggregation_available_now,
    stream_in_fetch_order,
    stream_store,
    stream_table,
)

__all__ = [
    "stream_clean_request_files",
    "stream_yearly_profile",
    "stream_daily_panel",
    "stream_distinct_arrests",
    "stream_request_upserts",
    "stream_sealed_daily_counts",
    "stream_score_cells",
]

_COUNTED_CELLS = (
    "created_date string, borough string, complaint_counts bigint, arrest_counts bigint"
)


def _resolve_job_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the job's directory, which holds its output ``table`` and the state it needs to resume."""
    return f"{resolve_output_folder(spark, output_dir)}/streams/{name}"


def _read_job_table(
    spark: SparkSession, home: str, schema: StructType | str
) -> DataFrame:
    """Read the output table in the job directory ``home``, or return an empty DataFrame if it does not exist yet."""
    paths = [f"{home}/table"] if exists(spark, f"{home}/table") else []
    return spark.read.schema(schema).parquet(*paths)


def _cleaning_input_schema(dataset: Dataset) -> StructType:
    """Return the subset of the raw schema needed for cleaning."""
    return StructType(
        [dataset.reading[name] for name in (*dataset.required, "fetched_at")]
    )


def _stream_readings(
    spark: SparkSession,
    source_dir: str,
    home: str,
    batches: int,
    dataset: Dataset,
    table: str | None = None,
) -> DataFrame:
    """Stream raw records from the dataset's table, or from another ``table`` with the same schema."""
    table = table or dataset.table
    return stream_table(
        spark,
        table_path(source_dir, table),
        _cleaning_input_schema(dataset),
        f"{home}/inbox/{table}",
        batches,
    )


def _stream_running_counts(
    spark: SparkSession, source_dir: str, home: str, batches: int
) -> DataFrame:
    def stream_cleaned_records(dataset: Dataset) -> DataFrame:
        return clean_records(
            _stream_readings(spark, source_dir, home, batches, dataset), dataset
        )

    return count_by_cell(
        *run_concurrently(
            spark, *(partial(stream_cleaned_records, dataset) for dataset in DATASETS)
        )
    )


def stream_clean_request_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean request files as they land, appending each file's records exactly once, however late it arrives.

    Once all files have arrived, the table matches the output of ``clean_request_files``.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "cleaned_requests")
    requests = clean_files(
        stream_store(spark, source_dir, REQUESTS, f"{job_dir}/inbox", batches), REQUESTS
    )
    run_available_now(sinks.append_to_table(requests, f"{job_dir}/table"))
    return _read_job_table(spark, job_dir, requests.schema)


def stream_yearly_profile(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain a profile of arrests by event year as records arrive.

    The table has one row per year (null for undated records) with the row count, date range and null
    counts for the columns used in cleaning. It is overwritten after each micro-batch.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "arrest_profile")
    profile = sinks.running_profile(
        _stream_readings(spark, source_dir, job_dir, batches, ARRESTS)
    )
    run_aggregation_available_now(
        spark, sinks.overwrite_table(profile, f"{job_dir}/table")
    )
    return _read_job_table(spark, job_dir, profile.schema)


def stream_daily_panel(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain request and arrest counts per day and borough from two streams. Late data is never dropped.

    The table has one row per cell with a record in either source. The streams are aggregated together
    rather than joined, so neither waits for the other. Each micro-batch upserts only the changed cells.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "daily_panel")
    table = KeyedTable(
        f"{job_dir}/table", CELL_KEYS, create_small_dataframe(spark, [], _COUNTED_CELLS)
    )
    run_aggregation_available_now(
        spark,
        sinks.upsert_cells(
            _stream_running_counts(spark, source_dir, job_dir, batches), table
        ),
    )
    return table.read()


def stream_distinct_arrests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Append incoming arrests to a cleaned table, dropping duplicates caused by overlapping pages.

    Rows are deduplicated on all four cleaned columns, with no time limit. An arrest whose fetched
    versions differ keeps one row per distinct version.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "distinct_arrests")
    arrests = clean_records(
        _stream_readings(spark, source_dir, job_dir, batches, ARRESTS), ARRESTS
    )
    run_available_now(
        sinks.append_deduplicated(arrests, f"{job_dir}/table", ARRESTS.key)
    )
    return _read_job_table(spark, job_dir, arrests.schema).select(arrests.columns)


def stream_request_upserts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert a stream of out-of-order updates into a table holding each request's current state.

    The table is initialised with the latest extracted record per key. An update replaces the whole row
    unless it was fetched earlier than the stored one, so arrival order does not matter.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "current_requests")
    table = open_requests_table(f"{job_dir}/table", current_requests(spark, source_dir))
    updates = _stream_readings(
        spark, source_dir, job_dir, batches, REQUESTS, REQUEST_UPDATES
    )
    run_available_now(
        sinks.upsert_requests(clean_records(updates, REQUESTS, "fetched_at"), table)
    )
    return table.read()


def stream_sealed_daily_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
    wait_days: int = 7,
) -> DataFrame:
    """Emit each day's final arrest counts once, after allowing ``wait_days`` for late data, then evict its state.

    The stored arrests are replayed in fetch order.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "sealed_daily_counts")
    arrests_path = table_path(source_dir, ARRESTS.table)
    for raw_arrests in stream_in_fetch_order(
        spark,
        arrests_path,
        _cleaning_input_schema(ARRESTS),
        f"{job_dir}/inbox",
        batches,
    ):
        final_counts = sinks.finalised_counts(
            clean_records(raw_arrests, ARRESTS), wait_days
        )
        run_aggregation_available_now(
            spark, sinks.append_to_table(final_counts, f"{job_dir}/table")
        )
    return _read_job_table(
        spark, job_dir, "created_date string, borough string, arrest_counts bigint"
    )


def stream_score_cells(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain actual and predicted arrest counts per day and borough as both sources stream in.

    The standard model is fitted and saved on the first run, then reused without retraining.
    """
    job_dir = _resolve_job_dir(spark, output_dir, "scored_cells")
    model_path = f"{job_dir}/model"
    if not is_finished(spark, model_path):
        fit_standard_model(spark, source_dir).save(model_path)
        mark_finished(spark, model_path)
    score = partial(sinks.scored_cells, ArrestModel.load(model_path))
    table = KeyedTable(
        f"{job_dir}/table",
        CELL_KEYS,
        score(create_small_dataframe(spark, [], _COUNTED_CELLS)),
    )
    run_aggregation_available_now(
        spark,
        sinks.upsert_cells(
            _stream_running_counts(spark, source_dir, job_dir, batches), table, score
        ),
    )
    return table.read()
