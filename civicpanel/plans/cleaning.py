"""Write the cleaned tables used by downstream jobs.

Unparseable dates become null, null strings become ``Unknown``, and borough codes are mapped to names.
All other strings are left unchanged, and duplicate rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import ARRESTS, REQUESTS, Dataset
from civicpanel.operators.cleaning import clean_records, clean_files
from civicpanel.operators.readings import get_latest_readings
from civicpanel.plans.inputs import cleaned, cleaned_path
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.stores import read_store, store_path
from civicpanel.sources.tables import (
    fingerprint_files,
    read_raw_table,
    table_path,
    write_table,
)

__all__ = [
    "clean_requests",
    "clean_arrests",
    "clean_request_files",
    "clean_arrest_files",
    "dedupe_arrests",
]


def _write_cleaned_from_table(
    spark: SparkSession, source_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    rows = clean_records(read_raw_table(spark, source_dir, dataset), dataset)
    return _write_cleaned(
        rows, dataset, table_path(source_dir, dataset.table), output_dir
    )


def _write_cleaned_from_files(
    spark: SparkSession, source_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    rows = clean_files(read_store(spark, source_dir, dataset), dataset)
    return _write_cleaned(
        rows, dataset, store_path(spark, source_dir, dataset), output_dir
    )


def _write_cleaned(
    rows: DataFrame, dataset: Dataset, source_path: str, output_dir: str | None
) -> DataFrame:
    spark = rows.sparkSession
    output_path = cleaned_path(resolve_output_folder(spark, output_dir), dataset)
    return write_table(rows, output_path, version=fingerprint_files(spark, source_path))


def clean_requests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the extracted requests into the typed five-column table ``raw/cleaned_service_data``."""
    return _write_cleaned_from_table(spark, source_dir, output_dir, REQUESTS)


def clean_arrests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the extracted arrests into ``raw/cleaned_arrest_data``, using the requests' date and borough formats."""
    return _write_cleaned_from_table(spark, source_dir, output_dir, ARRESTS)


def clean_request_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all landed request CSV files, each by its own header, into ``raw/cleaned_service_data``.

    One row per record of any file whose path contains ``landing``. A garbled key becomes null, and
    fields that a record lacks are treated as null. The table replaces an earlier one.
    """
    return _write_cleaned_from_files(spark, source_dir, output_dir, REQUESTS)


def clean_arrest_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all arrest CSV files into ``raw/cleaned_arrest_data``, parsing each with its own header.

    Produces one row per record from every ``.csv`` file in the store. The date becomes ``created_date`` and
    the borough code is mapped to a ``borough`` name, so that arrests can be joined to requests. Overwrites
    any existing table.
    """
    return _write_cleaned_from_files(spark, source_dir, output_dir, ARRESTS)


def dedupe_arrests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate arrests by key, so that overlapping pages do not inflate counts.

    The latest reading is kept in full, including nulls, and ``dropped_rows`` counts the duplicates removed
    for each key. Overwrites ``raw/latest_arrests``.
    """
    readings = cleaned(spark, source_dir, ARRESTS, "fetched_at")
    latest = get_latest_readings(
        readings, ARRESTS.key, (F.count("*") - 1).alias("dropped_rows")
    )
    return write_table(
        latest, f"{resolve_output_folder(spark, output_dir)}/raw/latest_arrests"
    )
