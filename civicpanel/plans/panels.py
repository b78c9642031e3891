"""Request and arrest counts per cell (day and borough), and the features derived from them.

Unless a job states otherwise, boroughs are matched exactly and rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import BOROUGHS, CELL_KEYS, Dataset
from civicpanel.frames import union_datasets
from civicpanel.functions.dates import year_of
from civicpanel.functions.text import normalise_borough
from civicpanel.operators.cells import (
    COUNT_COLUMNS,
    count_by_cell,
    build_cell_panel,
    dataset_count_aggs,
    sum_count_aggs,
)
from civicpanel.operators.distinct import count_distinct_keys
from civicpanel.operators.joins import join_lookup
from civicpanel.plans.inputs import (
    load_cleaned_tables,
    build_calendar_cells,
    cleaned,
    build_cell_counts,
    read_keys_with_day_and_borough,
)
from civicpanel.sources.tables import materialise

__all__ = [
    "daily_counts",
    "daily_panel",
    "full_calendar_panel",
    "model_table",
    "normalise_boroughs",
    "recover_boroughs",
    "join_coverage",
]


def daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and distinct keys per dataset, day and borough; null dates form their own group.

    Returns one row per ``dataset`` and cell. A ``row_count`` greater than ``key_count`` indicates
    duplicate records.
    """
    counts = union_datasets(
        lambda dataset: count_distinct_keys(
            read_keys_with_day_and_borough(spark, source_dir, dataset),
            CELL_KEYS,
            dataset.key,
        )
    )
    return counts.withColumn("created_date", F.col("created_date").cast("string"))


def daily_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the modelling panel: counts and calendar features for each day and borough with requests.

    ``complaint_counts`` is the cell's request count and ``arrest_counts`` its arrest count (0 if none).
    Rows with a null date and arrest-only cells are excluded.
    """
    return build_cell_panel(build_cell_counts(spark, source_dir))


def full_calendar_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a dense, zero-filled daily series of request and arrest counts for the five boroughs.

    Returns one row per borough and day of the study period. Rows outside that period or with any other
    borough value are excluded.
    """
    return build_calendar_cells(spark, source_dir)


def model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each request with calendar features and the request and arrest counts for its day and borough.

    ``arrest_counts`` is null where there were no arrests. Requests with a null date are kept, without features.
    """
    requests, arrests = load_cleaned_tables(spark, source_dir)
    cells = build_cell_panel(count_by_cell(requests, arrests)).withColumn(
        "arrest_counts", F.nullifzero("arrest_counts")
    )
    joined = join_lookup(
        requests, cells, CELL_KEYS, frequency="complaint_counts", how="left"
    )
    return joined.fillna({"complaint_weekend": 0.0}).select(
        *requests.columns, *cells.drop(*CELL_KEYS).columns
    )


def normalise_boroughs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count requests and arrests per day and borough, normalising borough case, whitespace and codes.

    Normalisation runs after aggregation, so it is evaluated once per cell rather than once per row.
    """
    cells = build_cell_counts(spark, source_dir).withColumn(
        "borough", normalise_borough(F.col("borough"))
    )
    return cells.groupBy(CELL_KEYS).agg(*sum_count_aggs())


def recover_boroughs(
    spark: SparkSession, source_dir: str, *, min_share: float = 0.9
) -> DataFrame:
    """Like :func:`normalise_boroughs`, but impute unspecified and misspelt boroughs from each row's area.

    The area is the postal code (requests) or precinct (arrests). A row without a valid borough is assigned
    the one that accounts for at least ``min_share`` of its area's valid rows, or left unchanged if none does.
    ``recovered_rows`` counts the imputed rows in each cell, across both datasets.
    """

    def count_by_area(dataset: Dataset) -> DataFrame:
        counts = (
            cleaned(spark, source_dir, dataset, dataset.area)
            .groupBy(*CELL_KEYS, dataset.area)
            .count()
        )
        borough = normalise_borough(F.col("borough"))
        area = F.col(dataset.area).cast("string")
        return counts.select(
            "created_date", borough.alias("borough"), area.alias("area"), "count"
        )

    counts = materialise(union_datasets(count_by_area))
    area_keys = ["dataset", "area"]
    has_valid_borough = F.col("borough").isin(*BOROUGHS)
    borough_lookup = (
        counts.filter(has_valid_borough)
        .groupBy(*area_keys, "borough")
        .agg(F.sum("count").alias("rows"))
        .groupBy(area_keys)
        .agg(
            F.max(F.struct("rows", "borough")).alias("home"),
            F.sum("rows").alias("placed_rows"),
        )
        .filter(F.col("home.rows") / F.col("placed_rows") >= min_share)
    )
    imputed_borough = F.when(~has_valid_borough, F.col("home.borough"))
    return (
        join_lookup(
            counts.filter(F.col("created_date").isNotNull()),
            borough_lookup,
            area_keys,
            frequency="placed_rows",
            how="left",
        )
        .groupBy(
            "created_date", F.coalesce(imputed_borough, "borough").alias("borough")
        )
        .agg(
            *dataset_count_aggs("count"),
            _sum_if(F.col("count"), imputed_borough.isNotNull()).alias(
                "recovered_rows"
            ),
        )
    )


def _sum_if(count: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, count).otherwise(0))


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report matched and unmatched counts for the request-to-arrest join, by year and borough.

    Cells are classified as matched, request-only or arrest-only. ``unlabelled_requests`` counts requests in
    request-only cells; ``lost_arrests`` counts arrests in arrest-only cells, which the model input excludes.
    """
    request_count, arrest_count = (F.col(name) for name in COUNT_COLUMNS)
    grouped = build_cell_counts(spark, source_dir).groupBy(
        year_of("created_date").alias("event_year"), "borough"
    )
    return grouped.agg(
        F.count_if((request_count > 0) & (arrest_count > 0)).alias("matched_cells"),
        F.count_if(arrest_count == 0).alias("request_only_cells"),
        F.count_if(request_count == 0).alias("arrest_only_cells"),
        _sum_if(request_count, arrest_count > 0).alias("matched_requests"),
        _sum_if(request_count, arrest_count == 0).alias("unlabelled_requests"),
        _sum_if(arrest_count, request_count == 0).alias("lost_arrests"),
    )
