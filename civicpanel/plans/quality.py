"""Data quality audits of the raw tables: nulls, date formats, borough spellings, duplicate keys and late arrivals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from civicpanel.domain import (
    BOROUGHS,
    CELL_KEYS,
    DATASETS,
    PROFILED_REQUEST_COLUMNS,
    REQUESTS,
    Dataset,
)
from civicpanel.frames import union_datasets, union_by_name
from civicpanel.functions.dates import is_study_year, parse_day, parse_time
from civicpanel.functions.statistics import distinct_sketch
from civicpanel.functions.text import normalise_borough
from civicpanel.operators.cleaning import clean_records, clean_borough
from civicpanel.operators.joins import join_lookup
from civicpanel.operators.profiling import yearly_profile
from civicpanel.session import run_concurrently
from civicpanel.sources.tables import read_raw_table

__all__ = [
    "null_profile",
    "yearly_table_profile",
    "date_text_audit",
    "borough_spellings",
    "repeated_key_report",
    "arrival_delay_profile",
    "approx_column_cardinality",
]


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and blank values in every column of both datasets, and flag columns that need filling.

    Uses a single aggregation per table. Only string columns are filled, excluding date columns.
    """

    def build_column_stats(dataset: Dataset, field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        null_count = F.count("*") - F.count(field.name)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            (
                F.count_if(F.trim(field.name) == "")
                if is_string
                else F.lit(0).cast("bigint")
            ).alias("blank_count"),
            (
                (null_count > 0)
                & F.lit(is_string and field.name not in dataset.date_columns)
            ).alias("needs_fill"),
        )

    def profile_dataset(dataset: Dataset) -> DataFrame:
        column_stats = F.array(
            *(build_column_stats(dataset, field) for field in dataset.record)
        )
        return (
            read_raw_table(spark, source_dir, dataset)
            .agg(column_stats.alias("columns"))
            .select(F.inline("columns"))
        )

    return union_datasets(profile_dataset)


def yearly_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile row counts, date ranges and per-column missing values for both datasets, by event year.

    The file profiles group by the year in the file name, so comparing the two reveals records that were
    landed under the wrong year or not at all. Rows without a valid date are grouped under a null year.
    """

    def profile_dataset(dataset: Dataset) -> DataFrame:
        parsed = read_raw_table(spark, source_dir, dataset).withColumn(
            "time", parse_time(dataset.date)
        )
        return yearly_profile(
            parsed.withColumn("event_year", F.year("time")),
            dataset,
            dataset.columns,
            "event_year",
        )

    return union_datasets(profile_dataset)


def date_text_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the formats, parse failures and parsed value range of each date column.

    Returns one row per column and ``form``: ``iso``, ``slashed``, ``unreadable`` or ``missing`` (null).
    ``outside_span`` counts parsed values that fall outside the study period.
    """

    def unpivot_date_columns(dataset: Dataset) -> DataFrame:
        return read_raw_table(spark, source_dir, dataset).unpivot(
            [], dataset.date_columns, "column_name", "text"
        )

    raw_text = F.col("text")
    parsed_time = F.col("time")
    format_label = (
        F.when(raw_text.isNull(), "missing")
        .when(parsed_time.isNull(), "unreadable")
        .when(raw_text.contains("/"), "slashed")
        .otherwise("iso")
    )
    return (
        union_datasets(unpivot_date_columns)
        .withColumn("time", parse_time("text"))
        .groupBy("column_name", format_label.alias("form"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(parsed_time).alias("earliest"),
            F.max(parsed_time).alias("latest"),
            F.count_if(~is_study_year(F.year(parsed_time))).alias("outside_span"),
        )
    )


def borough_spellings(
    spark: SparkSession, source_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """List the distinct raw borough values in each dataset with their cleaned and normalised forms.

    Each distinct ``cleaned`` value becomes a separate borough in the panel and a separate model feature.
    ``likely_borough`` is the valid borough closest to the ``normalised`` value, provided the Levenshtein
    distance is at most ``max_edits``.
    """

    def count_spellings(dataset: Dataset) -> DataFrame:
        raw_counts = (
            read_raw_table(spark, source_dir, dataset).groupBy(dataset.borough).count()
        )
        return raw_counts.select(dataset.borough, "count", clean_borough(dataset)).toDF(
            "written", "row_count", "cleaned"
        )

    distances = (
        F.struct(F.levenshtein("normalised", F.lit(name)), F.lit(name))
        for name in BOROUGHS
    )
    closest_match = F.least(*distances).cast("struct<edits int, borough string>")
    return (
        union_datasets(count_spellings)
        .withColumn("normalised", normalise_borough(F.col("cleaned")))
        .withColumn(
            "likely_borough",
            F.when(closest_match["edits"] <= max_edits, closest_match["borough"]),
        )
    )


def _find_duplicate_keys(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    raw_records = read_raw_table(spark, source_dir, dataset)
    duplicate_keys = (
        raw_records.groupBy(dataset.key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*dataset.columns)), 256)).alias(
        "version"
    )
    duplicates = join_lookup(
        clean_records(raw_records, dataset, "fetched_at", row_hash),
        duplicate_keys,
        [dataset.key],
        frequency="row_count",
    )
    return duplicates.groupBy(
        F.lit(dataset.name).alias("dataset"),
        F.col(dataset.key).alias("record_key"),
        "row_count",
    ).agg(
        F.count_distinct("fetched_at").alias("readings"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_distinct("version").alias("versions"),
        F.count_distinct(F.struct(*CELL_KEYS)).alias("cell_count"),
    )


def repeated_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys and how much their rows differ.

    ``versions`` counts a key's distinct raw rows and ``cell_count`` its distinct (day, borough) pairs.
    Duplicates are detected from the key column alone. Only their rows are then compared, by
    SHA-256 hash, to avoid shuffling long descriptions.
    """
    return union_by_name(
        *run_concurrently(
            spark,
            *(
                partial(_find_duplicate_keys, spark, source_dir, dataset)
                for dataset in DATASETS
            ),
        )
    )


def arrival_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the delay in days from event date to first fetch, to show when daily counts become reliable.

    Uses the first fetched record per key, skipping the key if that record has no valid date. Returns one row
    per dataset and delay; ``arrived_share`` is the cumulative share of keys that arrived within that delay.
    """

    def get_first_arrival_delays(dataset: Dataset) -> DataFrame:
        delay = F.datediff(F.col("fetched_at").cast("date"), parse_day(dataset.date))
        by_key = (
            read_raw_table(spark, source_dir, dataset)
            .withColumn("delay_days", delay)
            .groupBy(dataset.key)
        )
        return by_key.agg(
            F.min_by("delay_days", "fetched_at").alias("delay_days")
        ).drop(dataset.key)

    delay_counts = (
        union_datasets(get_first_arrival_delays)
        .dropna()
        .groupBy("dataset", "delay_days")
        .agg(F.count("*").alias("key_count"))
    )
    # There is one row per distinct delay, so window partition size is bounded by the date range.
    dataset_window = Window.partitionBy("dataset")
    cumulative_share = F.sum("key_count").over(
        dataset_window.orderBy("delay_days")
    ) / F.sum("key_count").over(dataset_window)
    return delay_counts.withColumn("arrived_share", cumulative_share)


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of the profiled request columns per year, shuffling only HyperLogLog sketches.

    Returns one row per column and event year; requests without a valid date have a null year.
    ``value_count`` is exact and ``approx_distinct`` has a standard error of about 0.6%. Both exclude
    nulls.
    """
    requests = read_raw_table(spark, source_dir, REQUESTS)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "approx_distinct"
            ),
        )
        for name in PROFILED_REQUEST_COLUMNS
    ]
    by_year = requests.groupBy(F.year(parse_day(REQUESTS.date)).alias("event_year"))
    return by_year.agg(F.array(*column_stats).alias("columns")).select(
        "event_year", F.inline("columns")
    )
