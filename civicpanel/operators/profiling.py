"""Single-pass yearly profiles of raw records: size, date range and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.domain import (
    ARRESTS,
    PROFILED_REQUEST_COLUMNS,
    REQUESTS,
    UNUSED_ARREST_COLUMNS,
    Dataset,
)
from civicpanel.functions.dates import parse_time
from civicpanel.sources.csv_records import (
    field_index,
    has_value,
    read_records,
    split_records,
)
from civicpanel.sources.stores import select_study_year_files

PROFILE_COLUMNS = [
    "column_name",
    "missing_count",
    "row_count",
    "key_count",
    "column_count",
    "earliest",
    "latest",
]


def yearly_profile(
    records: DataFrame, dataset: Dataset, columns: Sequence[str], year_col: str
) -> DataFrame:
    """Profile the given columns, one row per year and column. ``records`` must have a parsed ``time`` column."""
    null_count_entries = (
        expr for name in columns for expr in (F.lit(name), F.count("*") - F.count(name))
    )
    stats = records.groupBy(year_col).agg(
        F.create_map(*null_count_entries).alias("missing"),
        F.count("*").alias("row_count"),
        F.count(dataset.key).alias("key_count"),
        F.lit(len(columns)).alias("column_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    return stats.select(
        "*", F.explode("missing").alias("column_name", "missing_count")
    ).select(year_col, *PROFILE_COLUMNS)


def request_profile(objects: DataFrame) -> DataFrame:
    """Profile the request store, one row per year and profiled column. The year comes from the file name."""
    records = read_records(
        select_study_year_files(objects, REQUESTS),
        PROFILED_REQUEST_COLUMNS,
        keep=["file_year"],
    )
    timestamped = records.withColumn("time", parse_time(REQUESTS.date))
    return yearly_profile(timestamped, REQUESTS, PROFILED_REQUEST_COLUMNS, "file_year")


def arrest_profile(objects: DataFrame) -> DataFrame:
    """Profile the arrest store, one row per year and column found in that year's headers.

    Fields are unpivoted and counted by header name, so the schema need not be known in advance.
    The missing count is the year's row count minus the populated count, which also covers files
    that lack the column. The row count itself is aggregated under a null column name.
    """

    def name_with_index(name: Column) -> Column:
        return F.struct(name.alias("column_name"), field_index(name).alias("index"))

    names = F.array_append(
        F.array_except("header", F.lit(list(UNUSED_ARREST_COLUMNS))),
        F.lit(None).cast("string"),
    )
    records = split_records(
        select_study_year_files(objects, ARRESTS),
        "file_year",
        F.transform(names, name_with_index).alias("columns"),
    )
    fields = records.select("*", F.inline("columns")).withColumn(
        "field", F.get("fields", "index")
    )

    name = F.col("column_name")
    is_record = F.col("record_no") > 0
    field = F.col("field")
    timestamp = F.when(is_record & (name == ARRESTS.date), parse_time("field"))
    column_stats = (
        fields.withColumn("time", timestamp)
        .groupBy("file_year", "column_name")
        .agg(
            F.count_if(is_record & (name.isNull() | has_value(field))).alias("filled"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    year_window = Window.partitionBy("file_year")
    row_count = F.max("filled").over(year_window)
    profile = column_stats.withColumns(
        {
            "missing_count": row_count - F.col("filled"),
            "row_count": row_count,
            "key_count": F.max(
                F.when(name == ARRESTS.key, F.col("filled")).otherwise(0)
            ).over(year_window),
            "column_count": F.count(name).over(year_window).cast("int"),
            "earliest": F.min("earliest").over(year_window),
            "latest": F.max("latest").over(year_window),
        }
    )
    return profile.filter(name.isNotNull() & (F.col("row_count") > 0)).select(
        "file_year", *PROFILE_COLUMNS
    )
