"""Readers for file stores: one row per stored object, with ``file_path``, ``modified_at`` and ``body``.

A store is either a Parquet table with that schema or a folder of files. Loading a whole object into
one row is safe because a landed page holds at most 50,000 records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import REQUESTS, Dataset
from civicpanel.functions.dates import is_study_year
from civicpanel.sources.filesystem import exists, qualify_path
from civicpanel.sources.tables import table_path

STORE_SCHEMA = "file_path string, modified_at timestamp_ntz, body string"
FOLDER_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark writes files into partition folders. These patterns normalise such paths to the naming convention
# of other landed files: the stem, followed by the year and the month.
_PATH_REWRITES = {
    r"file_year=(\d+)/file_month=(\d+)/page_no=(\d+)/[^/]+\.csv\z": "_$1_$2_p$3.csv",
    r"pull_year=(\d+)/pull_month=(\d+)/": "_$1_$2_",
}


def store_path(spark: SparkSession, source_dir: str, dataset: Dataset) -> str:
    """Return the path of a dataset's store: its folder if one exists, otherwise its Parquet table."""
    folder = f"{source_dir.rstrip('/')}/{dataset.store}"
    return folder if exists(spark, folder) else table_path(source_dir, dataset.store)


def is_table(path: str) -> bool:
    """Return whether the store at the path is a Parquet table rather than a folder of files."""
    return path.endswith(".parquet")


def read_store(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    """Read all objects in a dataset's store."""
    path = store_path(spark, source_dir, dataset)
    if is_table(path):
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    return to_store_objects(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path),
        path,
        dataset,
    )


def to_store_objects(files: DataFrame, folder: str, dataset: Dataset) -> DataFrame:
    """Convert a ``binaryFile`` scan or stream to the store schema, with normalised paths relative to ``folder``."""
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(files.sparkSession, folder)) + 2)
    )
    for pattern, suffix in _PATH_REWRITES.items():
        relative_path = F.regexp_replace(
            relative_path, pattern, dataset.file_stem + suffix
        )
    return files.select(
        relative_path.alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def file_year(dataset: Dataset) -> Column:
    """Extract the year from a file name: the ``_``-separated token after the stem, or null if it is not four digits."""
    token = F.get(F.split("file_path", "_"), len(dataset.file_stem.split("_")))
    return F.when(token.rlike(r"\A\d{4}\z"), token).cast("int")


def in_landing() -> Column:
    """Return a predicate matching objects in the landing folder."""
    return F.col("file_path").contains("landing")


def is_csv() -> Column:
    """Return a predicate matching objects with a ``.csv`` extension."""
    return F.col("file_path").endswith(".csv")


def select_data_files(objects: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter to the objects that contain a dataset's records.

    The request store is shared with archives and job output, so only its landing folder is selected. In
    the arrest store, every CSV file is selected. Folder markers have no body and yield no records.
    """
    return objects.filter(in_landing() if dataset is REQUESTS else is_csv())


def select_study_year_files(objects: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``file_year`` from the file name and filter to objects from a study year, in any folder."""
    return objects.withColumn("file_year", file_year(dataset)).filter(
        is_study_year(F.col("file_year"))
    )
