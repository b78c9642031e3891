"""Parse dates, decode borough codes and fill null strings, without dropping rows or shuffling.

The same functions clean tables, CSV records and streams. Dates are never imputed and null strings
are always filled, so the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.domain import REQUESTS, Dataset
from civicpanel.functions.dates import day_text, parse_time
from civicpanel.functions.text import decode_borough, fill_unknown, parse_key
from civicpanel.sources.csv_records import read_records
from civicpanel.sources.stores import select_data_files


def clean_borough(dataset: Dataset) -> Column:
    """Return a non-null ``borough`` column. Only arrests use borough codes, so only they are decoded."""
    raw_borough = F.col(dataset.borough)
    return fill_unknown(
        raw_borough if dataset is REQUESTS else decode_borough(raw_borough)
    ).alias("borough")


def clean_records(
    raw_df: DataFrame, dataset: Dataset, *passthrough_cols: Column | str
) -> DataFrame:
    """Select the cleaned columns of a dataset, followed by ``passthrough_cols``.

    For both datasets, the output has ``created_date`` as a ``yyyy-MM-dd`` string and a ``borough`` name.
    """
    created_date = day_text(dataset.date).alias("created_date")
    if dataset is REQUESTS:
        closed_date = parse_time("closed_date").alias("closed_date")
        dataset_cols = [
            closed_date,
            fill_unknown("complaint_type").alias("complaint_type"),
            clean_borough(dataset),
        ]
    else:
        dataset_cols = [
            clean_borough(dataset),
            fill_unknown("pd_desc").alias("pd_desc"),
        ]
    return raw_df.select(dataset.key, created_date, *dataset_cols, *passthrough_cols)


def clean_files(objects: DataFrame, dataset: Dataset) -> DataFrame:
    """Read and clean the records in a dataset's file store. Malformed keys become null."""
    raw_df = read_records(select_data_files(objects, dataset), dataset.required)
    return clean_records(
        raw_df.withColumn(dataset.key, parse_key(F.col(dataset.key))), dataset
    )
