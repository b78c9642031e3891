"""Request and arrest volume reports: rollups, top categories and hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.domain import REQUESTS, Dataset
from civicpanel.frames import union_datasets, union_by_name
from civicpanel.functions.dates import year_of
from civicpanel.functions.statistics import distinct_sketch
from civicpanel.operators.cells import drop_null_dates, events, dataset_count_aggs
from civicpanel.operators.distinct import roll_up_keys
from civicpanel.plans.inputs import (
    load_cleaned_tables,
    cleaned,
    read_keys_with_day_and_borough,
)
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.tables import materialise, write_table

__all__ = [
    "calendar_rollup",
    "top_categories",
    "approx_borough_counts",
    "frequent_zip_complaints",
]

ROLLUP_LEVELS = {
    "borough_month": ("borough", "event_year", "event_month"),
    "borough_year": ("borough", "event_year"),
    "borough": ("borough",),
    "year": ("event_year",),
    "all": (),
}


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact distinct request and arrest counts by borough, year and month, with subtotals and their ratio.

    A key that appears in two groups is counted in both, but only once in their total.
    """

    def roll_up_dataset(dataset: Dataset) -> DataFrame:
        calendar_columns = {
            "event_year": F.year("created_date"),
            "event_month": F.month("created_date"),
        }
        records = drop_null_dates(
            read_keys_with_day_and_borough(spark, source_dir, dataset)
        ).withColumns(calendar_columns)
        return roll_up_keys(records, ROLLUP_LEVELS, dataset.key)

    totals = (
        union_datasets(roll_up_dataset)
        .groupBy("level", *ROLLUP_LEVELS["borough_month"])
        .agg(*dataset_count_aggs("key_count"))
    )
    return totals.withColumn(
        "arrests_per_request", F.try_divide("arrest_counts", "complaint_counts")
    )


def top_categories(spark: SparkSession, source_dir: str, *, top: int = 10) -> DataFrame:
    """Return the most common complaint types and offences for each borough and year, with their shares.

    ``place`` is a 1-based rank, with ties broken by name. ``share`` is relative to all rows in the group,
    not just the top categories.
    """
    group_keys = ["dataset", "borough", "event_year"]
    records = drop_null_dates(
        events(*load_cleaned_tables(spark, source_dir))
    ).withColumn("event_year", year_of("created_date"))
    counts = materialise(
        records.groupBy(*group_keys, "category").agg(F.count("*").alias("row_count"))
    )
    totals = counts.groupBy(group_keys).agg(F.sum("row_count").alias("total"))
    # With row_number as the only window function, each task shuffles only its local top N rows per group.
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(F.desc("row_count"), "category")
    )
    top_counts = counts.withColumn("place", rank).filter(F.col("place") <= top)
    share = (F.col("row_count") / F.col("total")).alias("share")
    return top_counts.join(totals, group_keys).select(
        *group_keys, "place", "category", "row_count", share
    )


def approx_borough_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct requests and arrests per borough, by year and overall, without shuffling record keys.

    One HyperLogLog sketch per dataset, borough and year is written to ``summaries/borough_keys``. The
    ``all`` period is computed by merging the stored sketches.
    """
    period = F.coalesce(year_of("created_date").cast("string"), F.lit("undated")).alias(
        "period"
    )
    grouped_events = events(*load_cleaned_tables(spark, source_dir)).groupBy(
        "dataset", "borough", period
    )
    yearly_sketches = write_table(
        grouped_events.agg(
            F.count("*").alias("row_count"),
            distinct_sketch(F.col("record_key")).alias("sketch"),
        ),
        f"{resolve_output_folder(spark, output_dir)}/summaries/borough_keys",
    )
    overall_sketches = yearly_sketches.groupBy(
        "dataset", "borough", F.lit("all").alias("period")
    ).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        union_by_name(yearly_sketches, overall_sketches)
        .withColumn("approx_keys", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def frequent_zip_complaints(
    spark: SparkSession, source_dir: str, *, one_in: int = 2_000
) -> DataFrame:
    """Find (ZIP code, complaint type) pairs that make up at least ``1 / one_in`` of requests with a ZIP code.

    There are far fewer pairs than requests and they are partially aggregated before the shuffle, so they
    are counted exactly: ``approx_count`` has no error.
    """
    requests_with_zip = cleaned(spark, source_dir, REQUESTS, "incident_zip").filter(
        F.col("incident_zip").isNotNull()
    )
    pair_counts = materialise(
        requests_with_zip.groupBy("incident_zip", "complaint_type").agg(
            F.count("*").alias("approx_count")
        )
    )
    return pair_counts.filter(
        F.col("approx_count") * one_in
        >= pair_counts.agg(F.sum("approx_count")).scalar()
    )
