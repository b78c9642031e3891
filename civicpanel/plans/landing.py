"""Inventory, completeness and data quality jobs for the file stores."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import (
    ARRESTS,
    DATASETS,
    REQUESTS,
    UNUSED_ARREST_COLUMNS,
    Dataset,
)
from civicpanel.frames import union_datasets, union_by_name
from civicpanel.functions.dates import parse_day
from civicpanel.functions.text import parse_key
from civicpanel.operators.cells import study_months
from civicpanel.operators.paging import page_coverage
from civicpanel.operators.profiling import arrest_profile, request_profile
from civicpanel.session import run_concurrently, overridden
from civicpanel.sources.csv_records import all_header_names, read_records
from civicpanel.sources.filesystem import (
    list_child_names,
    delete_allocated_folder,
    move,
    allocate_folder,
    resolve_output_folder,
)
from civicpanel.sources.stores import (
    file_year,
    select_study_year_files,
    select_data_files,
    in_landing,
    is_csv,
    read_store,
)
from civicpanel.sources.tables import clustered, mark_finished, materialise, write_table

__all__ = [
    "landing_inventory",
    "landing_page_gaps",
    "landing_header_drift",
    "profile_request_files",
    "profile_arrest_files",
    "quarantine_landed_records",
    "consolidate_arrest_years",
]

# Some files in either store have this column in addition to the source's standard columns.
OPTIONAL_COLUMNS = ["intake_channel"]


def landing_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise file counts and sizes by store and year, inside and outside the landing folder.

    ``file_year`` is parsed from the file name and is null if absent. ``blank_files`` counts files that
    are empty or contain only line feeds. Directory markers are excluded.
    """

    def list_files(dataset: Dataset) -> DataFrame:
        files = read_store(spark, source_dir, dataset).filter(
            ~F.col("file_path").endswith("/")
        )
        return files.withColumns(
            {"file_year": file_year(dataset), "in_landing": in_landing()}
        )

    size_bytes = F.octet_length("body").cast("bigint")
    is_blank = F.substring("body", 1, 1).isin("", "\n") & F.col("body").rlike(
        r"\A\n*+\z"
    )
    return (
        union_datasets(list_files)
        .groupBy("dataset", "file_year", "in_landing")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_blank).alias("blank_files"),
            F.sum(size_bytes).alias("total_bytes"),
            F.max(size_bytes).alias("largest_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def landing_page_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each month's missing pages in the landing folders and find the page to resume downloading from.

    Returns one row per store and month of the study period. ``missing_pages`` counts the gaps below
    ``last_page``, and ``resume_page`` is the first page without a file. Only file names are read.
    """

    def list_pages(dataset: Dataset) -> DataFrame:
        number_pattern = r"([1-9]\d{0,8})"
        path_pattern = rf"\Alanding/{dataset.file_stem}_{number_pattern}_{number_pattern}_p{number_pattern}\.csv\z"
        parts = [
            F.regexp_extract("file_path", path_pattern, group).try_cast("int")
            for group in (1, 2, 3)
        ]
        files = read_store(spark, source_dir, dataset).filter(
            F.col("file_path").rlike(path_pattern)
        )
        return files.select(parts).toDF("file_year", "file_month", "page_no")

    month_keys = ["dataset", "file_year", "file_month"]
    months = union_datasets(lambda _: study_months(spark, "file_year", "file_month"))
    coverage = months.join(
        page_coverage(union_datasets(list_pages), month_keys), month_keys, "left"
    )
    return coverage.fillna({"page_count": 0, "last_page": 0, "first_gap": 1}).select(
        *month_keys,
        F.col("page_count").alias("page_files"),
        "last_page",
        (F.col("last_page") - F.col("page_count")).alias("missing_pages"),
        F.col("first_gap").alias("resume_page"),
    )


def landing_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect schema drift by listing each store's distinct CSV headers and their missing required columns.

    Returns one row per store and header (the first line of a CSV file), with its file count and an
    example file, ``first_path``. ``is_usual`` flags the store's most common header.
    """

    def summarise_headers(dataset: Dataset) -> DataFrame:
        files = read_store(spark, source_dir, dataset).filter(is_csv())
        header_counts = files.groupBy(
            F.substring_index("body", "\n", 1).alias("header")
        ).agg(F.count("*").alias("file_count"), F.min("file_path").alias("first_path"))
        column_names = F.split("header", ",")
        return header_counts.withColumns(
            {
                "column_count": F.when(F.col("header") == "", 0).otherwise(
                    F.size(column_names)
                ),
                "missing_required": F.array_join(
                    F.array_except(F.lit(list(dataset.required)), column_names), ","
                ),
            }
        )

    headers = materialise(union_datasets(summarise_headers))
    most_common = headers.groupBy("dataset").agg(
        F.min_by("header", F.struct(-F.col("file_count"), "header")).alias("usual")
    )
    return (
        headers.join(most_common, "dataset")
        .withColumn("is_usual", F.col("header") == F.col("usual"))
        .drop("usual")
    )


def profile_request_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the request files by year: row and key counts, date range and missing values in six columns.

    Returns one row per year and column. The year comes from the file name, regardless of record dates.
    A field is missing if it is empty, lost to truncation or absent from the header. ``key_count`` is the
    number of records with a key.
    """
    return request_profile(read_store(spark, source_dir, REQUESTS))


def profile_arrest_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the arrest files by year, covering all their columns except the unused ones.

    Returns one row per year and column, as in :func:`profile_request_files`. A column present in only
    some of a year's files counts as missing for records in the other files.
    """
    return arrest_profile(read_store(spark, source_dir, ARRESTS))


def _rejection_reason(dataset: Dataset) -> Column:
    """Return the first validation rule a record fails, or null. Requires the parsed ``day`` column."""
    page_pattern = r"_(\d+)_(\d+)_p\d+\.csv\z"
    year, month = (
        F.regexp_extract("file_path", page_pattern, group).try_cast("double")
        for group in (1, 2)
    )
    return (
        F.when(~F.col("fits_header"), "field_count")
        .when(parse_key(F.col(dataset.key)).isNull(), "bad_key")
        .when(F.col("day").isNull(), "bad_date")
        .when((F.year("day") != year) | (F.month("day") != month), "wrong_month")
    )


def _validate_records(
    spark: SparkSession, source_dir: str, output: str, dataset: Dataset, aside: str
) -> DataFrame:
    """Write a store's valid records and return the rejected ones, staged under ``aside`` from the same scan."""
    files = select_data_files(read_store(spark, source_dir, dataset), dataset)
    records = read_records(
        files, dataset.columns + OPTIONAL_COLUMNS, keep=["file_path"], others=True
    )
    is_rejected = F.col("reason").isNotNull()
    path = f"{output}/validated/{dataset.name}"
    validated = (
        records.withColumn("day", parse_day(dataset.date))
        .withColumn("reason", _rejection_reason(dataset))
        .withColumn("content", F.when(is_rejected, F.col("content")))
        .drop("day", "fits_header")
    )
    writer = validated.withColumn(
        "verdict", F.when(is_rejected, "rejected").otherwise("accepted")
    ).write
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="verdict"
    )
    partitions = list_child_names(spark, path)
    rejected_paths = []
    if "verdict=rejected" in partitions:
        rejected_paths.append(f"{aside}/{dataset.name}")
        move(spark, f"{path}/verdict=rejected", *rejected_paths)
    if "verdict=accepted" not in partitions:
        validated.limit(0).write.parquet(f"{path}/verdict=accepted")
    mark_finished(spark, path)
    rejected = spark.read.schema(validated.schema).parquet(*rejected_paths)
    return rejected.select(
        F.lit(dataset.name).alias("dataset"),
        "file_path",
        "record_no",
        "reason",
        "content",
    )


def quarantine_landed_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all landed records and quarantine invalid ones with their file, position and rejection reason.

    The reason is the first that applies of ``field_count`` (differs from the header's), ``bad_key``,
    ``bad_date`` and ``wrong_month`` (differs from the file name's). Invalid records are written to
    ``quarantine`` with their raw content. Valid records are written to ``validated/<dataset>`` with all
    fields: the standard columns by name and any extra ones in ``other_fields``.
    """
    output = resolve_output_folder(spark, output_dir)
    staging_dir = allocate_folder(spark, "_rejected", parent=output)
    validations = [
        partial(_validate_records, spark, source_dir, output, dataset, staging_dir)
        for dataset in DATASETS
    ]
    # Concurrent writers keep a file open per verdict partition, so tasks can skip the sort before writing.
    with overridden(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        rejected = run_concurrently(spark, *validations)
    quarantined = write_table(union_by_name(*rejected), f"{output}/quarantine")
    delete_allocated_folder(spark, staging_dir)
    return quarantined.drop("content")


def _sanitise_column_names(
    names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map header names to unique column names, suffixing any that are empty or collide case-insensitively."""
    used = {"", *taken}
    column_mapping = {}
    for name in names:
        column = name
        while column.lower() in used:
            column += "_"
        used.add(column.lower())
        column_mapping[name] = column
    return column_mapping


def consolidate_arrest_years(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small arrest files into one table partitioned by year, matching columns by name.

    ``raw/arrests_by_year`` stores every column found in any header, except the unused ones, as raw strings.
    The result contains only the known arrest columns, plus ``file_year`` and ``file_path``.
    """
    files = select_study_year_files(read_store(spark, source_dir, ARRESTS), ARRESTS)
    lineage_columns = ["file_year", "file_path"]
    parser_columns = ["record_no", "content", "fits_header"]
    known_columns = [
        name
        for name in ARRESTS.columns + OPTIONAL_COLUMNS
        if name not in UNUSED_ARREST_COLUMNS
    ]
    header_names = [
        name for name in all_header_names(files) if name not in UNUSED_ARREST_COLUMNS
    ]
    aliases = _sanitise_column_names(
        (name for name in header_names if name not in known_columns),
        taken=lineage_columns + parser_columns + known_columns,
    )

    records = read_records(
        files,
        {name: aliases.get(name, name) for name in header_names},
        keep=lineage_columns,
    ).drop(*parser_columns)
    path = f"{resolve_output_folder(spark, output_dir)}/raw/arrests_by_year"
    compacted = write_table(
        clustered(records, "file_year"), path, partition_by="file_year"
    )
    null_string = F.lit(None).cast("string")
    return compacted.select(
        *lineage_columns,
        *(
            name if name in header_names else null_string.alias(name)
            for name in known_columns
        ),
    )
