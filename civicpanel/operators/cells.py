"""Aggregate cleaned rows into cells (one day in one borough), the common grain of the two sources.

The number of cells does not grow with the number of records, so everything downstream of
:func:`count_by_cell` works on a small table. Map-side partial aggregation handles skew: a hot key,
such as a storm day with a third of all rows, still shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import (
    ARRESTS,
    BOROUGHS,
    CELL_KEYS,
    FIRST_DAY,
    FIRST_YEAR,
    LAST_DAY,
    REQUESTS,
    STUDY_DAYS,
    STUDY_MONTHS,
)
from civicpanel.frames import with_pushdown_barrier, union_by_name
from civicpanel.functions.dates import calendar_features
from civicpanel.functions.draws import PORTABLE_HASH_BUCKETS, portable_hash_bucket

COUNT_COLUMNS = ["complaint_counts", "arrest_counts"]

# Settings for the 70/30 train/test split and the cross-validation folds.
TRAIN_FRACTION = 0.7
SPLIT_SEED = 43
NUM_FOLDS = 3
FOLD_SEED = 42

# A cell without arrest records is either a true zero or missing data in the extract.
MISSING_LABEL_STRATEGIES = ("zero", "drop")


def events(requests: DataFrame, arrests: DataFrame) -> DataFrame:
    """Union both cleaned tables as ``dataset``, ``record_key``, ``created_date``, ``borough``, ``category``."""
    output_cols = ["dataset", "record_key", *CELL_KEYS, "category"]
    return union_by_name(
        requests.select(
            F.lit(REQUESTS.name), REQUESTS.key, *CELL_KEYS, "complaint_type"
        ).toDF(*output_cols),
        arrests.select(F.lit(ARRESTS.name), ARRESTS.key, *CELL_KEYS, "pd_desc").toDF(
            *output_cols
        ),
    )


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``created_date``."""
    return with_pushdown_barrier(df, "created_date").filter(
        F.col("created_date").isNotNull()
    )


def dataset_count_aggs(count_col: Column | str) -> list[Column]:
    """Return aggregates that sum ``count_col`` by ``dataset`` into ``complaint_counts`` and ``arrest_counts``."""
    count_col = F.col(count_col) if isinstance(count_col, str) else count_col
    return [
        F.sum(F.when(F.col("dataset") == dataset.name, count_col).otherwise(0)).alias(
            name
        )
        for dataset, name in zip((REQUESTS, ARRESTS), COUNT_COLUMNS)
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregates that sum both count columns, preserving their names."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def count_requests_by_cell(requests: DataFrame) -> DataFrame:
    """Count requests per cell as ``complaint_counts``. Cells without requests are omitted."""
    return drop_null_dates(
        requests.groupBy(CELL_KEYS).agg(F.count("*").alias("complaint_counts"))
    )


def count_by_cell(
    requests: DataFrame, arrests: DataFrame, request_rows: Column | int = 1
) -> DataFrame:
    """Count requests and arrests for each cell present in either dataset, using one shuffle and no join.

    If the requests are pre-aggregated at a finer grain, pass their count column as ``request_rows``.
    """
    combined_df = union_by_name(
        requests.select(*CELL_KEYS, F.lit(request_rows), F.lit(0)).toDF(
            *CELL_KEYS, *COUNT_COLUMNS
        ),
        arrests.select(*CELL_KEYS, F.lit(0), F.lit(1)).toDF(*CELL_KEYS, *COUNT_COLUMNS),
    )
    return drop_null_dates(combined_df.groupBy(CELL_KEYS).agg(*sum_count_aggs()))


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add weekday, weekend flag, year and month."""
    return df.withColumns(calendar_features(F.col("created_date")))


def build_cell_panel(counts_df: DataFrame) -> DataFrame:
    """Return the cells that have requests, with calendar features and counts."""
    features = calendar_features(F.col("created_date"))
    return (
        counts_df.filter(F.col("complaint_counts") > 0)
        .withColumns(features)
        .select(*CELL_KEYS, *features, *COUNT_COLUMNS)
    )


def with_split(cells: DataFrame) -> DataFrame:
    """Add ``split`` and, for training cells, ``fold``.

    All requests in a cell share the same label and features, so the split is by cell. Splitting
    individual requests would leak the same observation into both the training and test sets.
    """
    is_train = portable_hash_bucket(SPLIT_SEED, *CELL_KEYS) < int(
        TRAIN_FRACTION * PORTABLE_HASH_BUCKETS
    )
    return cells.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(
                is_train, portable_hash_bucket(FOLD_SEED, *CELL_KEYS) % NUM_FOLDS
            ),
        }
    )


def training_cells(cells: DataFrame) -> DataFrame:
    """Return the cells in the training split."""
    return cells.filter(F.col("split") == "train")


def held_out_cells(cells: DataFrame) -> DataFrame:
    """Return the cells in the test split."""
    return cells.filter(F.col("split") == "test")


def has_label(missing_label: str) -> Column:
    """Return a filter for the cells to model. Cells without arrests are kept (``zero``) or excluded (``drop``)."""
    if missing_label not in MISSING_LABEL_STRATEGIES:
        raise ValueError(
            f"missing_label must be one of {MISSING_LABEL_STRATEGIES}, not {missing_label!r}"
        )
    return F.lit(missing_label == "zero") | (F.col("arrest_counts") > 0)


def is_study_cell() -> Column:
    """Return a filter for rows within the study period and in one of the five boroughs."""
    return F.col("created_date").between(str(FIRST_DAY), str(LAST_DAY)) & F.col(
        "borough"
    ).isin(*BOROUGHS)


def study_cells(spark: SparkSession) -> DataFrame:
    """Generate one row per day of the study period for each of the five boroughs."""
    day = F.date_add(F.lit(str(FIRST_DAY)).cast("date"), F.col("id").cast("int")).cast(
        "string"
    )
    return (
        spark.range(STUDY_DAYS, numPartitions=1)
        .select(day, F.explode(F.lit(list(BOROUGHS))))
        .toDF(*CELL_KEYS)
    )


def study_months(spark: SparkSession, year_col: str, month_col: str) -> DataFrame:
    """Generate one row per month of the study period, using the given column names."""
    return spark.range(STUDY_MONTHS, numPartitions=1).select(
        (FIRST_YEAR + F.floor(F.col("id") / 12)).cast("int").alias(year_col),
        (F.col("id") % 12 + 1).cast("int").alias(month_col),
    )


def fill_missing_cells(counts_df: DataFrame) -> DataFrame:
    """Return exactly the study cells, filling missing counts with zero. Each borough has 4,748 rows."""
    return (
        study_cells(counts_df.sparkSession)
        .join(F.broadcast(counts_df.filter(is_study_cell())), CELL_KEYS, "left")
        .fillna(0, COUNT_COLUMNS)
    )
