"""Views of the input tables shared by most jobs. Only :func:`landed_study` writes to storage."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from civicpanel.domain import DATASETS, REQUESTS, Dataset
from civicpanel.functions.dates import parse_day
from civicpanel.operators.cells import (
    count_by_cell,
    fill_missing_cells,
    build_cell_panel,
    with_split,
)
from civicpanel.operators.cleaning import clean_records, clean_borough, clean_files
from civicpanel.operators.readings import get_latest_readings
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import exists
from civicpanel.sources.stores import read_store, store_path
from civicpanel.sources.tables import (
    fingerprint_files,
    is_finished,
    read_raw_table,
    read_table_version,
    table_path,
    get_or_create_table,
)


class Study(NamedTuple):
    """Both cleaned tables and a ``version`` that changes whenever their source files change."""

    requests: DataFrame
    arrests: DataFrame
    version: str


def cleaned_path(output: str, dataset: Dataset) -> str:
    """Return the path of a dataset's cleaned table."""
    return f"{output.rstrip('/')}/raw/{'cleaned_service_data' if dataset is REQUESTS else 'cleaned_arrest_data'}"


def _find_cleaned_fallback(
    spark: SparkSession,
    dataset: Dataset,
    source_dir: str,
    output_dir: str | None = None,
) -> str | None:
    """Return the path of an existing cleaned table in either folder if the raw table is missing, else None."""
    if exists(spark, table_path(source_dir, dataset.table)):
        return None
    paths = (
        cleaned_path(folder, dataset) for folder in (source_dir, output_dir) if folder
    )
    return next((path for path in paths if is_finished(spark, path)), None)


def cleaned(
    spark: SparkSession,
    source_dir: str,
    dataset: Dataset,
    *keep: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a source's cleaned rows, including duplicates, with the raw columns listed in ``keep``.

    Falls back to a stored cleaned table if the raw table is missing and no raw columns are requested.
    """
    fallback_path = (
        None if keep else _find_cleaned_fallback(spark, dataset, source_dir, output_dir)
    )
    return (
        spark.read.parquet(fallback_path)
        if fallback_path
        else clean_records(read_raw_table(spark, source_dir, dataset), dataset, *keep)
    )


def load_cleaned_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> tuple[DataFrame, ...]:
    """Load the cleaned requests and cleaned arrests."""
    return tuple(
        cleaned(spark, source_dir, dataset, output_dir=output_dir)
        for dataset in DATASETS
    )


def origin(
    spark: SparkSession,
    source_dir: str,
    dataset: Dataset,
    output_dir: str | None = None,
) -> str:
    """Return the source file fingerprint for :func:`cleaned`. A stored cleaned table records it as its version."""
    fallback_path = _find_cleaned_fallback(spark, dataset, source_dir, output_dir)
    return (
        read_table_version(spark, fallback_path)
        if fallback_path
        else fingerprint_files(spark, table_path(source_dir, dataset.table))
    )


def read_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> Study:
    """Load both cleaned tables with their combined version."""
    versions = run_concurrently(
        spark,
        *(
            partial(origin, spark, source_dir, dataset, output_dir)
            for dataset in DATASETS
        ),
    )
    return Study(
        *load_cleaned_tables(spark, source_dir, output_dir), " ".join(versions)
    )


def read_stored_study(spark: SparkSession, output: str) -> Study | None:
    """Read the cleaned tables in an output folder regardless of their source. Return None if either is missing."""
    paths = [cleaned_path(output, dataset) for dataset in DATASETS]
    versions = [read_table_version(spark, path) for path in paths]
    return (
        None
        if None in versions
        else Study(*map(spark.read.parquet, paths), " ".join(versions))
    )


def landed_study(spark: SparkSession, source_dir: str, output: str) -> Study:
    """Load the cleaned tables built from the landed files, writing them first if missing or stale."""

    def get_or_create_cleaned_table(dataset: Dataset) -> tuple[DataFrame, str]:
        version = fingerprint_files(spark, store_path(spark, source_dir, dataset))
        build = partial(clean_files, read_store(spark, source_dir, dataset), dataset)
        return (
            get_or_create_table(spark, cleaned_path(output, dataset), build, version),
            version,
        )

    tables, versions = zip(
        *run_concurrently(
            spark,
            *(partial(get_or_create_cleaned_table, dataset) for dataset in DATASETS),
        )
    )
    return Study(*tables, " ".join(versions))


def read_keys_with_day_and_borough(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a source's key, day and cleaned borough. The day is a ``date``, cheaper to shuffle than a string."""
    day = parse_day(dataset.date).alias("created_date")
    return read_raw_table(spark, source_dir, dataset).select(
        dataset.key, day, clean_borough(dataset)
    )


def current_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each request, including ``fetched_at``."""
    return get_latest_readings(
        cleaned(spark, source_dir, REQUESTS, "fetched_at"), REQUESTS.key
    )


def build_cell_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count requests and arrests for every cell present in either dataset."""
    return count_by_cell(*load_cleaned_tables(spark, source_dir))


def split_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the modelling panel with each cell's split and fold."""
    return with_split(build_cell_panel(build_cell_counts(spark, source_dir)))


def build_calendar_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count requests and arrests for every day of the study period in each of the five boroughs."""
    return fill_missing_cells(build_cell_counts(spark, source_dir))
