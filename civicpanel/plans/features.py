"""Train/test splitting and feature encoding of the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS, REQUESTS
from civicpanel.models.encoding import (
    category_order,
    count_requests_by_category,
    feature_names,
    fit_encoder,
)
from civicpanel.operators.cells import (
    SPLIT_SEED,
    TRAIN_FRACTION,
    count_requests_by_cell,
    training_cells,
    with_calendar_features,
    with_split,
)
from civicpanel.operators.joins import join_lookup
from civicpanel.operators.ranking import with_row_index
from civicpanel.operators.sampling import random_split
from civicpanel.plans.inputs import cleaned
from civicpanel.sources.tables import materialise, create_small_dataframe

__all__ = [
    "train_test_split",
    "random_request_split",
    "category_index",
    "feature_vectors",
]


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a deterministic 70/30 split and three cross-validation folds, grouped by day and borough.

    Returns one row per cell with requests. ``split`` is ``train`` or ``test``; ``fold`` is 0, 1 or 2 for
    training cells and null otherwise. Both depend only on the cell's day and borough.
    """
    return with_split(count_requests_by_cell(cleaned(spark, source_dir, REQUESTS)))


def random_request_split(
    spark: SparkSession,
    source_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Randomly split individual requests; ``cell_leaks`` flags cells that appear in both train and test.

    Returns one row per request. Requests in a cell share their label and features, so splitting a cell
    leaks test data into training. The models use :func:`train_test_split` for that reason.
    """
    requests = cleaned(spark, source_dir, REQUESTS).select(REQUESTS.key, *CELL_KEYS)
    split_requests = materialise(random_split(requests, train_share, seed))
    cell_counts = split_requests.groupBy(CELL_KEYS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("split") == "train").alias("training"),
    )
    joined = join_lookup(
        split_requests, cell_counts, CELL_KEYS, frequency="rows", how="left"
    )
    has_leakage = F.coalesce(F.expr("0 < training and training < rows"), F.lit(False))
    return joined.select(*split_requests.columns, has_leakage.alias("cell_leaks"))


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index boroughs and weekdays as the model does: by descending training request count, then by name.

    Returns one row per column and value present in the training cells. The most frequent value has index 0.
    """
    training = with_calendar_features(
        training_cells(train_test_split(spark, source_dir))
    )
    category_counts = count_requests_by_category(training, ("borough", "dayofweek"))
    ranked = with_row_index(
        category_counts, "category_index", category_order(), ["column_name"]
    )
    return ranked.withColumn("category_index", F.col("category_index").cast("int"))


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cell's one-hot feature vector in long format, with one row per non-zero entry.

    The features are the request count, the weekend flag and an indicator (e.g. ``borough=QUEENS`` or
    ``month=7``) for each borough, weekday, year and month in the training cells. Unseen categories set
    no indicator.
    """
    cells = materialise(with_calendar_features(train_test_split(spark, source_dir)))
    encoder = fit_encoder(training_cells(cells))
    # Spark ML only uses a dense vector when most entries are non-zero, so the cost is linear in the output size.
    vector = F.unwrap_udt("features")
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    entries = F.arrays_zip(indices.alias("slot"), vector["values"].alias("value"))
    exploded = (
        encoder.transform(cells)
        .select(*CELL_KEYS, "split", F.inline(entries))
        .filter(F.col("value") != 0)
    )
    name_lookup = create_small_dataframe(
        spark, enumerate(feature_names(encoder)), "slot int, feature string"
    )
    return exploded.join(name_lookup, "slot").select(
        *CELL_KEYS, "feature", "split", "value", "slot"
    )
