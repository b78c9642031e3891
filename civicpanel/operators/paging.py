"""Assign extracted rows to months, row offsets and pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.domain import Dataset
from civicpanel.frames import with_pushdown_barrier
from civicpanel.functions.dates import is_study_year, parse_day
from civicpanel.operators.ranking import with_row_index
from civicpanel.session import get_shuffle_partitions
from civicpanel.sources.tables import materialise

MONTH = ["pull_year", "pull_month"]

# Months are sorted in page-aligned slices. This caps the number of slice boundaries to broadcast.
_MOST_SLICES = 1 << 17
# Slice boundaries are located using smaller key ranges (spans). Span boundaries are also broadcast, so spans
# grow once there are too many.
_SPANS_PER_SLICE = 64
_MOST_SPANS = 1 << 19
# Approximate number of rows a task can sort without spilling. Larger tables get more tasks, not larger ones.
_TASK_ROWS = 1_000_000


def with_pull_month(readings: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``pull_year`` and ``pull_month``, keeping only readings dated within the study period."""
    rows = with_pushdown_barrier(readings, "day", parse_day(dataset.date))
    rows = rows.withColumns(
        {"pull_year": F.year("day"), "pull_month": F.month("day")}
    ).drop("day")
    return rows.filter(is_study_year(F.col("pull_year")))


def with_row_offset(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_offset`` within each month to the output of :func:`with_pull_month`."""
    return with_row_index(rows, "row_offset", order_by, MONTH)


def offset_to_page(row_offset: Column, page_rows: int) -> Column:
    """Convert a row offset to a one-based page number."""
    return (F.floor(row_offset / page_rows) + 1).cast("int")


def year_month_key() -> Column:
    """Return the pull year and month as a YYYYMM integer, such as 201507."""
    return F.col("pull_year") * 100 + F.col("pull_month")


def paginate(
    rows: DataFrame,
    order_by: Sequence[str],
    month_counts: Mapping[int, int],
    page_rows: int,
) -> DataFrame:
    """Add ``page_no`` to the scanned rows of the given months, keeping each page sorted in a single partition.

    ``month_counts`` maps each :func:`year_month_key` to its row count. Multi-page months are split into
    page-aligned slices, with boundaries computed from the ``order_by`` columns alone. Full rows are therefore
    shuffled once, with only the slice index added. Scan position breaks ties, so a boundary can fall between
    duplicate rows. The order of tied rows within a slice is undefined.
    """
    total_rows = sum(month_counts.values())
    pages_per_slice = total_rows // (page_rows * _MOST_SLICES) + 1
    rows_per_slice = pages_per_slice * page_rows
    sort_key = F.struct(*order_by, F.monotonically_increasing_id().alias("place"))
    keyed = rows.withColumn("sort_key", sort_key).filter(
        year_month_key().isin(list(month_counts))
    )
    sliced = keyed.withColumn("slice", F.lit(0))
    if large_months := {
        month: count for month, count in month_counts.items() if count > rows_per_slice
    }:
        bounds = _collect_monthly_bounds(
            _find_slice_boundaries(keyed, large_months, rows_per_slice)
        )
        sliced = _with_bucket_index(
            keyed, "slice", bounds, max(large_months.values()) // rows_per_slice
        )
    if (num_partitions := total_rows // _TASK_ROWS) > get_shuffle_partitions(
        rows.sparkSession
    ):
        sliced = sliced.repartition(num_partitions, *MONTH, "slice")

    row_number = F.row_number().over(
        Window.partitionBy(*MONTH, "slice").orderBy(*order_by)
    )
    pages = sliced.withColumn(
        "page_no",
        F.col("slice") * pages_per_slice + offset_to_page(row_number - 1, page_rows),
    )
    return pages.sortWithinPartitions(*MONTH, "page_no", *order_by).select(
        *rows.columns, "page_no"
    )


def _find_slice_boundaries(
    keyed: DataFrame, month_counts: Mapping[int, int], rows_per_slice: int
) -> DataFrame:
    """Find the exact ``sort_key`` at every positive multiple of ``rows_per_slice`` within the given months.

    Sampled keys split each month into short spans. Row counts per span identify the spans in which a slice
    starts, and only their keys are shuffled and sorted. Sampling affects performance but never the result.
    """
    keys = keyed.filter(year_month_key().isin(list(month_counts))).select(
        *MONTH, "sort_key"
    )
    rows_per_span = (
        max(
            rows_per_slice // _SPANS_PER_SLICE,
            sum(month_counts.values()) // _MOST_SPANS,
        )
        + 1
    )
    span_bounds = materialise(
        _collect_monthly_bounds(
            keys.filter(F.xxhash64("sort_key") % rows_per_span == 0)
        )
    )
    bucketed = _with_bucket_index(
        keys, "span", span_bounds, 2 * max(month_counts.values()) // rows_per_span
    )

    size = F.col("count")
    start = F.col("first_offset")
    spans = bucketed.groupBy(*MONTH, "span").count()
    spans = spans.withColumn(
        "first_offset",
        F.sum(size).over(Window.partitionBy(*MONTH).orderBy("span")) - size,
    )
    candidates = bucketed.join(
        F.broadcast(spans.filter(F.pmod(-start, rows_per_slice) < size)),
        [*MONTH, "span"],
    )
    row_number = F.row_number().over(
        Window.partitionBy(*MONTH, "span").orderBy("sort_key")
    )
    offsets = candidates.withColumn("row_offset", start + row_number - 1)
    return offsets.filter(
        (F.col("row_offset") > 0) & (F.col("row_offset") % rows_per_slice == 0)
    )


def _collect_monthly_bounds(keys: DataFrame) -> DataFrame:
    """Aggregate each month's ``sort_key`` values into a sorted ``bounds`` array."""
    return keys.groupBy(MONTH).agg(
        F.sort_array(F.collect_list("sort_key")).alias("bounds")
    )


def _with_bucket_index(
    keyed: DataFrame, name: str, bounds: DataFrame, max_bounds: int
) -> DataFrame:
    """Add a bucket index: the number of the month's bounds that are at or below the row's ``sort_key``.

    Uses binary search, assuming at most ``max_bounds`` bounds per month. Each step is a plain column
    expression, since a higher-order function would copy the bounds into every row. The pushdown barrier
    stops the optimiser from inlining the steps into an exponentially large expression when joining on the index.
    """
    indexed = keyed.join(F.broadcast(bounds), MONTH, "left").withColumn(name, F.lit(0))
    index = F.col(name)
    for step in (1 << power for power in reversed(range(max_bounds.bit_length()))):
        at_or_above_bound = F.get("bounds", index + (step - 1)) <= F.col("sort_key")
        indexed = indexed.withColumn(
            name, F.when(at_or_above_bound, index + step).otherwise(index)
        )
    return with_pushdown_barrier(indexed.drop("bounds"), name)


def page_coverage(pages: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``page_count`` (distinct positive ``page_no`` values), ``last_page`` and ``first_gap`` per group.

    The first missing page is either 1 or the successor of an existing page, so two aggregations over those
    candidates find it. No group is sorted or collected, regardless of its size.
    """
    page = F.col("page_no").cast("bigint")
    candidate_page = F.explode(F.array(F.lit(1), page, page + 1))
    candidates = pages.filter(page > 0).select(
        *group, "page_no", candidate_page.alias("n")
    )
    page_presence = candidates.groupBy(*group, "n").agg(
        F.bool_or(F.col("n") == page).alias("present")
    )
    return page_presence.groupBy(*group).agg(
        F.count_if("present").alias("page_count"),
        F.max(F.when(F.col("present"), F.col("n"))).alias("last_page"),
        F.min(F.when(~F.col("present"), F.col("n"))).alias("first_gap"),
    )
