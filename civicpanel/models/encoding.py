"""Encode panel cells as feature vectors with Spark ML's string indexer, one-hot encoder and vector assembler."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps each categorical predictor to its source column.
CATEGORICAL_PREDICTORS = {
    "borough": "borough",
    "dayofweek": "complaint_dayofweek",
    "year": "complaint_year",
    "month": "complaint_month",
}
NUMERIC_PREDICTORS = ("complaint_weekend", "complaint_counts")
PREDICTORS = (*CATEGORICAL_PREDICTORS, *NUMERIC_PREDICTORS)

# Weighting each cell by its request count gives the same fit as one row per request.
WEIGHT_COLUMN = "complaint_counts"


def indicator_name_sql(predictor: str) -> str:
    """Return a SQL expression for the name of a cell's active indicator, such as ``borough=QUEENS``."""
    return (
        f"concat('{predictor}=', cast({CATEGORICAL_PREDICTORS[predictor]} as string))"
    )


def get_predictor_name(feature: str) -> str:
    """Return the name of the predictor that a feature belongs to."""
    return feature.partition("=")[0]


def count_requests_by_category(
    cells: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Count requests as ``row_count`` per ``column_name`` and ``category`` for the given categorical predictors."""
    wide_df = cells.select(
        WEIGHT_COLUMN,
        *(F.col(CATEGORICAL_PREDICTORS[name]).cast("string") for name in predictors),
    )
    long_df = wide_df.unpivot(WEIGHT_COLUMN, None, "column_name", "category")
    return long_df.groupBy("column_name", "category").agg(
        F.sum(WEIGHT_COLUMN).alias("row_count")
    )


def category_order() -> list[Column]:
    """Return the category sort order: descending request count, with ties broken by name.

    This matches the ordering of ``StringIndexer``, which does not itself support weights.
    """
    return [F.desc("row_count"), F.asc("category")]


def fit_encoder(
    train_df: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> PipelineModel:
    """Fit a pipeline that adds ``features``, plus a ``<predictor>_index`` column for each categorical predictor.

    Predictors not in ``CATEGORICAL_PREDICTORS`` refer to numeric or vector columns. The one-hot encoder
    drops only the indexer's bucket for unseen values, so every training value has an indicator and unseen
    values encode as all zeros. If the training data is empty, no indicators are created.
    """
    categorical = [name for name in predictors if name in CATEGORICAL_PREDICTORS]
    passthrough_cols = [
        name for name in predictors if name not in CATEGORICAL_PREDICTORS
    ]
    ranked_categories = (
        count_requests_by_category(train_df, categorical)
        .orderBy(category_order())
        .collect()
    )
    if not ranked_categories:
        return PipelineModel(
            [VectorAssembler(inputCols=passthrough_cols, outputCol="features")]
        )

    # Index values by indicator name because OneHotEncoder rejects empty labels.
    label_sql = ", ".join(
        f"{indicator_name_sql(name)} AS {name}_label" for name in categorical
    )
    stages = [SQLTransformer(statement=f"SELECT *, {label_sql} FROM __THIS__")]
    for name in categorical:
        labels = [
            f"{name}={row.category}"
            for row in ranked_categories
            if row.column_name == CATEGORICAL_PREDICTORS[name]
        ]
        stages.append(
            StringIndexerModel.from_labels(
                labels, f"{name}_label", f"{name}_index", handleInvalid="keep"
            )
        )
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical] for suffix in ("index", "vector")
    )
    stages.append(OneHotEncoder(inputCols=index_cols, outputCols=vector_cols))
    stages.append(
        VectorAssembler(inputCols=vector_cols + passthrough_cols, outputCol="features")
    )
    return Pipeline(stages=stages).fit(train_df)


def vocabulary(pipeline: PipelineModel) -> dict[str, list[str]]:
    """Map each index column to its indicator names, given a pipeline containing the encoder stages."""
    indexers = (
        stage for stage in pipeline.stages if isinstance(stage, StringIndexerModel)
    )
    return {
        indexer.getOutputCol(): list(indexer.labelsArray[0]) for indexer in indexers
    }


def feature_names(pipeline: PipelineModel) -> list[str]:
    """Return the feature names in ``features`` vector order: indicators first, then the other predictors."""
    indicators = vocabulary(pipeline)
    assembler = next(
        stage for stage in pipeline.stages if isinstance(stage, VectorAssembler)
    )
    return [
        name for names in indicators.values() for name in names
    ] + assembler.getInputCols()[len(indicators) :]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from ascending indices and their values.

    Spark has no built-in function for this, but can parse a sparse vector from JSON without leaving the JVM.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
