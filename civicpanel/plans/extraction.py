"""Paginated monthly extraction of the sources into the landing folder."""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from civicpanel.domain import (
    ARRESTS,
    DATASETS,
    FIRST_YEAR,
    PAGE_SIZE,
    REQUESTS,
    Dataset,
)
from civicpanel.frames import union_datasets, union_by_name
from civicpanel.functions.dates import is_in_month
from civicpanel.operators.bundling import pack_text_columns, unpack_text_columns
from civicpanel.operators.cells import study_months
from civicpanel.operators.joins import join_lookup
from civicpanel.operators.paging import (
    MONTH,
    paginate,
    page_coverage,
    offset_to_page,
    with_pull_month,
    with_row_offset,
)
from civicpanel.session import run_concurrently
from civicpanel.sources.csv_pages import read_csv, write_csv
from civicpanel.sources.filesystem import exists, resolve_output_folder
from civicpanel.sources.responses import (
    read_responses,
    read_runs,
    get_latest_usable_pages,
)
from civicpanel.sources.tables import (
    clustered,
    materialise,
    read_raw_table,
    create_small_dataframe,
)

__all__ = [
    "month_counts",
    "monthly_volume_check",
    "month_extract",
    "month_page_positions",
    "month_page",
    "land_month_pages",
    "land_source_responses",
    "extract_completeness",
]

EXTRACTED_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "incident_zip",
    "city",
    "borough",
]
_PAGE = ["file_year", "file_month", "page_no"]
_PAGE_SUMMARY = "file_year int, file_month int, page_no int, row_count bigint, min_key bigint, max_key bigint"


class _ContentSummary(NamedTuple):
    """Row count and order-independent digest of one month's records."""

    rows: int = 0
    digest: int = 0


def _read_with_pull_month(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    return with_pull_month(read_raw_table(spark, source_dir, dataset), dataset)


def month_counts(
    spark: SparkSession, source_dir: str, *, page_rows: int = PAGE_SIZE
) -> DataFrame:
    """Count each source's rows and pages per month to plan the extraction.

    Returns one row per month of the study period, including empty months. Undated rows and other years
    are excluded. The page count is the row count divided by ``page_rows``, rounded up (0 for an empty month).
    """
    rows = union_datasets(
        lambda dataset: _read_with_pull_month(spark, source_dir, dataset).select(MONTH)
    )
    request_count, arrest_count = (
        F.count_if(F.col("dataset") == dataset.name) for dataset in (REQUESTS, ARRESTS)
    )
    by_month = union_by_name(rows, study_months(spark, *MONTH)).groupBy(MONTH)
    return by_month.agg(
        request_count.alias("request_count"),
        arrest_count.alias("arrest_count"),
        F.ceil(request_count / page_rows).alias("request_pages"),
        F.ceil(arrest_count / page_rows).alias("arrest_pages"),
    )


def monthly_volume_check(
    spark: SparkSession, source_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Detect anomalies in each source's monthly row counts.

    The model cannot distinguish a month missed by the extraction from one without arrests. ``usual_rows``
    is the rolling median over the month and the six on either side. The ``verdict`` is ``hole`` or ``surge``
    if the count is below or above that median by a ratio greater than ``factor``, otherwise ``usual``.
    """
    counts = month_counts(spark, source_dir).select(
        *MONTH, "request_count", "arrest_count"
    )
    volumes = counts.toDF(*MONTH, REQUESTS.name, ARRESTS.name).unpivot(
        MONTH, None, "dataset", "row_count"
    )
    # Each window partition has exactly one row per month of the study period.
    window = Window.partitionBy("dataset").orderBy(*MONTH).rowsBetween(-6, 6)
    count = F.col("row_count")
    median = F.col("usual_rows")
    verdict = (
        F.when(count * factor < median, "hole")
        .when(count > median * factor, "surge")
        .otherwise("usual")
    )
    return volumes.withColumn(
        "usual_rows", F.percentile(count, 0.5).over(window)
    ).withColumn("verdict", verdict)


def _read_month_requests(
    spark: SparkSession, source_dir: str, year: int, month: int
) -> DataFrame:
    return read_raw_table(spark, source_dir, REQUESTS).filter(
        is_in_month(REQUESTS.date, year, month)
    )


def month_extract(
    spark: SparkSession, source_dir: str, year: int = FIRST_YEAR, month: int = 1
) -> DataFrame:
    """Return all raw requests created in one month, unmodified and including duplicates."""
    return _read_month_requests(spark, source_dir, year, month).select(
        EXTRACTED_COLUMNS
    )


def month_page_positions(
    spark: SparkSession, source_dir: str, *, page_rows: int = PAGE_SIZE
) -> DataFrame:
    """Assign each request a stable offset and page within its month, so pages have no overlaps or gaps.

    Requests in the study period are ordered by key, then by ``fetched_at``. ``row_offset`` is 0-based
    and ``page_no`` is 1-based. Duplicate rows get consecutive offsets.
    """
    sort_keys = [REQUESTS.key, "fetched_at"]
    indexed = with_row_offset(
        _read_with_pull_month(spark, source_dir, REQUESTS).select(*MONTH, *sort_keys),
        sort_keys,
    )
    return indexed.select(
        *MONTH,
        "row_offset",
        offset_to_page(F.col("row_offset"), page_rows).alias("page_no"),
        *sort_keys,
    )


def month_page(
    spark: SparkSession,
    source_dir: str,
    year: int = FIRST_YEAR,
    month: int = 1,
    page_no: int = 1,
    *,
    page_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Return one offset/limit page of a month's raw requests, for refetching a missing page.

    Page boundaries match those of :func:`month_page_positions`.
    """
    requests = _read_month_requests(spark, source_dir, year, month).select(
        *EXTRACTED_COLUMNS, "fetched_at"
    )
    indexed = with_row_offset(
        with_pull_month(requests, REQUESTS), [REQUESTS.key, "fetched_at"]
    )
    return indexed.filter(
        offset_to_page(F.col("row_offset"), page_rows) == page_no
    ).select("row_offset", *EXTRACTED_COLUMNS)


def land_month_pages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    page_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Land both sources as CSV pages by month and ascending key, then read back and summarise each page.

    Pages are written to ``request_files/landing`` and ``arrest_files/landing``, so ``output_dir`` can be
    the source for jobs that read file stores. A month is written in full, and only if its landed row
    count or content differs from the source. This makes the job idempotent: a restart creates no duplicates,
    and a rerun picks up source changes. Raises ``RuntimeError`` if the row counts differ afterwards.
    """
    output = resolve_output_folder(spark, output_dir)
    landing_jobs = (
        partial(_land_dataset, spark, source_dir, output, dataset, page_rows)
        for dataset in DATASETS
    )
    return union_by_name(*run_concurrently(spark, *landing_jobs))


def _land_dataset(
    spark: SparkSession, source_dir: str, output: str, dataset: Dataset, page_rows: int
) -> DataFrame:
    folder = f"{output}/{dataset.store}/landing"
    source = _read_with_pull_month(spark, source_dir, dataset)
    is_rerun = exists(spark, folder)
    # The initial load has nothing to compare against, so skip the digest and scan only the date column.
    digest = (_content_digest(dataset) if is_rerun else F.lit(0)).alias("digest")
    expected = _collect_by_month(source.groupBy(MONTH).agg(F.count("*"), digest))
    pages, landed = _summarise_landed_pages(spark, folder, dataset, digest)
    if changed := {
        month: expected[month].rows
        for month in [*expected, *landed]
        if landed[month] != expected[month]
    }:
        text_columns = [
            field.name for field in dataset.record if field.dataType == StringType()
        ]
        paged = unpack_text_columns(
            paginate(
                pack_text_columns(source, text_columns),
                [dataset.key, "fetched_at"],
                changed,
                page_rows,
            ),
            text_columns,
        )
        records = paged.select(*dataset.columns, *MONTH, "page_no").toDF(
            *dataset.columns, *_PAGE
        )
        # The overwrite only replaces the page partitions it writes, so first clear any month with surplus pages.
        for year, month, last_page in (
            pages.groupBy(_PAGE[:2]).max("page_no").collect() if is_rerun else []
        ):
            if last_page > ceil(
                changed.get(year * 100 + month, last_page * page_rows) / page_rows
            ):
                empty_df = records.drop(*_PAGE[:2]).limit(0)
                write_csv(
                    empty_df,
                    f"{folder}/file_year={year}/file_month={month}",
                    ["page_no"],
                    keep_others=False,
                )
        write_csv(records, folder, _PAGE, keep_others=is_rerun)
        pages, landed = _summarise_landed_pages(
            spark, folder, dataset, F.lit(0).alias("digest")
        )
    if mismatched := sorted(
        month
        for month in {*expected, *landed}
        if landed[month].rows != expected[month].rows
    ):
        raise RuntimeError(
            f"the {dataset.name} landed in {folder} differ from the source in the months {mismatched}"
        )
    return pages.select(F.lit(dataset.name).alias("dataset"), "*").drop("digest")


def _content_digest(dataset: Dataset) -> Column:
    """Build an order-independent checksum aggregate that treats nulls and empty strings as equal, like CSV."""
    string_values = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in dataset.columns
    )
    return F.sum(F.xxhash64(*string_values).cast("decimal(20, 0)"))


def _collect_by_month(summaries: DataFrame) -> defaultdict[int, _ContentSummary]:
    """Collect summaries keyed by YYYYMM (e.g. 201507), with at most one entry per month of the study period."""
    return defaultdict(
        _ContentSummary,
        {
            year * 100 + month: _ContentSummary(*rest)
            for year, month, *rest in summaries.collect()
        },
    )


def _summarise_landed_pages(
    spark: SparkSession, folder: str, dataset: Dataset, digest: Column
) -> tuple[DataFrame, defaultdict[int, _ContentSummary]]:
    """Return per-page and per-month summaries of the landed files."""
    if not exists(spark, folder):
        return create_small_dataframe(spark, [], _PAGE_SUMMARY), defaultdict(
            _ContentSummary
        )
    schema = StructType(
        [*dataset.record, *(StructField(name, IntegerType()) for name in _PAGE)]
    )
    key = F.col(dataset.key)
    aggregates = [
        F.count("*").alias("row_count"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    ]
    pages = materialise(
        read_csv(spark, folder, schema).groupBy(_PAGE).agg(digest, *aggregates)
    )
    return pages, _collect_by_month(pages.groupBy(_PAGE[:2]).sum("row_count", "digest"))


def land_source_responses(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the source's JSON responses by page, land their records as CSV and read them back.

    The latest usable response for each page is kept. Failed or truncated responses and those from unknown
    runs are dropped. Files are written to ``request_files/responses/landing``, partitioned by year and
    month, for the jobs that read file stores. A rerun overwrites them.
    """
    folder = (
        f"{resolve_output_folder(spark, output_dir)}/{REQUESTS.store}/responses/landing"
    )
    pages = get_latest_usable_pages(read_responses(spark, source_dir, REQUESTS.columns))
    runs = read_runs(spark, source_dir).select("run_id", *MONTH, "announced_rows")
    dated_pages = join_lookup(pages, runs, ["run_id"], frequency="announced_rows")
    records = dated_pages.select(
        "*", F.posexplode("records").alias("index", "record")
    ).select(
        "run_id", "page_no", (F.col("index") + 1).alias("record_no"), "record.*", *MONTH
    )
    write_csv(
        clustered(records, *MONTH),
        folder,
        MONTH,
        keep_others=False,
        max_records=PAGE_SIZE,
    )
    return read_csv(spark, folder, records.schema).select(
        "run_id", *MONTH, "page_no", "record_no", *EXTRACTED_COLUMNS
    )


def extract_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each extraction run with the row count reported by the source and find its resume page.

    ``verdict`` compares the distinct key count with ``announced_rows``. ``next_page`` is the first page
    without a usable response.
    """
    responses = materialise(read_responses(spark, source_dir, [REQUESTS.key]))
    is_usable = F.col("records").isNotNull()
    response_counts = responses.groupBy("run_id").agg(
        F.count("*").alias("response_count"),
        F.count_if(~is_usable).alias("failed_responses"),
    )
    keys = get_latest_usable_pages(responses).select("run_id", F.inline("records"))
    record_counts = keys.groupBy("run_id").agg(
        F.count("*").alias("delivered_rows"),
        F.count_distinct(REQUESTS.key).alias("distinct_keys"),
    )
    runs = read_runs(spark, source_dir)
    for run_metrics in (
        response_counts,
        record_counts,
        page_coverage(responses.filter(is_usable), ["run_id"]),
    ):
        runs = runs.join(run_metrics, "run_id", "left")

    count_columns = [
        "response_count",
        "failed_responses",
        "delivered_rows",
        "distinct_keys",
    ]
    expected_count = F.col("announced_rows")
    distinct_count = F.col("distinct_keys")
    verdict = (
        F.when(expected_count.isNull(), "no_count")
        .when(distinct_count < expected_count, "short")
        .when(distinct_count == expected_count, "complete")
        .otherwise("over")
    )
    next_page = F.coalesce("first_gap", F.lit(1)).cast("int")
    return runs.fillna(0, count_columns).select(
        "run_id",
        "announced_rows",
        *count_columns,
        next_page.alias("next_page"),
        verdict.alias("verdict"),
    )
