"""Regularised linear regression of arrests per cell, as a Spark ML pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.domain import CELL_KEYS
from civicpanel.functions import statistics
from civicpanel.models.encoding import (
    CATEGORICAL_PREDICTORS,
    PREDICTORS,
    WEIGHT_COLUMN,
    feature_names,
    fit_encoder,
    sparse_vector,
    vocabulary,
)

LABEL_COLUMN = "arrest_counts"
INTERCEPT = "intercept"


class Hyperparameters(NamedTuple):
    """Intercept and regularisation settings. The defaults give the standard ridge model."""

    fit_intercept: bool = True
    reg_param: float = 0.1
    elastic_net_param: float = 0.0


DEFAULT_HYPERPARAMETERS = Hyperparameters()

# Search grid: regularisation strengths and L1 ratios from ridge (0) to lasso (1), with and without intercept.
REG_PARAMS = (0.001, 0.01, 0.1, 1.0, 10.0)
L1_RATIOS = (0.0, 0.25, 0.5, 0.75, 1.0)
PARAM_GRID = tuple(
    Hyperparameters(*values) for values in product((True, False), REG_PARAMS, L1_RATIOS)
)


@dataclass(frozen=True)
class ArrestModel:
    """A fitted pipeline of categorical encoders and a linear regression."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
        predictors: Sequence[str] = PREDICTORS,
    ) -> ArrestModel:
        """Fit the model on panel cells. The input is scanned three times and should be persisted."""
        encoder = fit_encoder(train_df, predictors)
        if not vocabulary(encoder):
            return cls.untrained()
        regression = LinearRegression(
            labelCol=LABEL_COLUMN,
            weightCol=WEIGHT_COLUMN,
            fitIntercept=params.fit_intercept,
            regParam=params.reg_param,
            elasticNetParam=params.elastic_net_param,
            # The indicators are collinear, so iterative solvers need far more iterations than the default.
            maxIter=5_000,
            tol=1e-12,
        )
        return cls(
            PipelineModel(
                [*encoder.stages, regression.fit(encoder.transform(train_df))]
            )
        )

    @classmethod
    def untrained(cls) -> ArrestModel:
        """Return the model for an empty training set, which has no coefficients and scores no rows."""
        return cls(PipelineModel([]))

    @classmethod
    def load(cls, path: str) -> ArrestModel:
        """Load a saved model. No training data is required."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.pipeline.write().overwrite().save(path)

    def score(self, cells: DataFrame) -> DataFrame:
        """Add the category indexes, ``prediction`` and ``unseen_values`` to panel cells."""
        if not self.pipeline.stages:
            placeholder_cols = {
                name: F.lit(0.0)
                for name in (
                    *(f"{name}_index" for name in CATEGORICAL_PREDICTORS),
                    "prediction",
                )
            }
            return cells.limit(0).withColumns(
                {**placeholder_cols, "unseen_values": F.lit(0)}
            )
        vocab = vocabulary(self.pipeline)
        unseen_count = sum(
            (F.col(index_col) == len(labels)).cast("int")
            for index_col, labels in vocab.items()
        )
        output_cols = [
            F.col(name).alias(name, metadata={}) for name in (*vocab, "prediction")
        ]
        return self.pipeline.transform(cells).select(
            *cells.columns, *output_cols, unseen_count.alias("unseen_values")
        )

    def setting(self) -> Hyperparameters:
        """Return the model's hyperparameters, or the defaults if it is untrained."""
        if not self.pipeline.stages:
            return DEFAULT_HYPERPARAMETERS
        regression = self.pipeline.stages[-1]
        return Hyperparameters(
            regression.getFitIntercept(),
            regression.getRegParam(),
            regression.getElasticNetParam(),
        )

    def coefficients(self, names: Sequence[str] | None = None) -> dict[str, float]:
        """Return the intercept and coefficients in original units. Pass ``names`` if a predictor is a vector."""
        if not self.pipeline.stages:
            return {}
        regression = self.pipeline.stages[-1]
        named_coefs = zip(
            names or feature_names(self.pipeline),
            regression.coefficients.toArray().tolist(),
            strict=True,
        )
        return {INTERCEPT: regression.intercept, **dict(named_coefs)}


def residual() -> Column:
    """Return actual minus predicted arrests, which is positive where the model underpredicts."""
    return F.col(LABEL_COLUMN) - F.col("prediction")


def with_residual(scored: DataFrame) -> DataFrame:
    """Add the :func:`residual` column to scored rows."""
    return scored.withColumn("residual", residual())


def regression_metric_aggs() -> list[Column]:
    """Return request-weighted ``row_count``, ``rmse`` and ``r2`` aggregates for scored cells."""
    weight = F.col(WEIGHT_COLUMN)
    return [
        F.coalesce(F.sum(weight), F.lit(0)).alias("row_count"),
        statistics.root_mean_square(residual(), weight).alias("rmse"),
        statistics.r_squared(F.col(LABEL_COLUMN), residual(), weight).alias("r2"),
    ]


def build_complaint_type_vectors(type_counts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return each cell's ``count`` per ``complaint_type`` as a sparse vector ``types``, plus the feature names.

    The list collected for each cell has at most one entry per feature.
    """
    complaint_types = sorted(
        row[0] for row in type_counts.select("complaint_type").distinct().collect()
    )
    indexed_df = StringIndexerModel.from_labels(
        complaint_types, "complaint_type", "slot", "keep"
    ).transform(type_counts)
    entry = F.struct(
        F.col("slot").cast("int").alias("slot"),
        F.col("count").cast("double").alias("count"),
    )
    entries_df = indexed_df.groupBy(CELL_KEYS).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    vector = sparse_vector(
        len(complaint_types), F.col("entries.slot"), F.col("entries.count")
    )
    return entries_df.select(*CELL_KEYS, vector.alias("types")), [
        f"type={name}" for name in complaint_types
    ]
