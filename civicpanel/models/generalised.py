"""Poisson and logistic regression on the gap-filled daily panel."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.models.encoding import CATEGORICAL_PREDICTORS, fit_encoder
from civicpanel.operators.cells import training_cells, with_calendar_features

# Negligible regularisation, for numerical stability only. It keeps the system solvable despite
# collinear indicators, and keeps a coefficient finite when its year or month has no arrests.
_DAMPING = 1e-9


def with_linear_predictor(cells: DataFrame, label_col: str, family: str) -> DataFrame:
    """Fit a GLM on the training cells and add the ``link`` prediction (log mean or log odds) to every cell.

    The predictors are ``ln(1 + complaint_counts)`` and indicators for borough, weekday, year and month.
    """
    prepared_df = with_calendar_features(cells).withColumns(
        {
            "log_requests": F.log1p("complaint_counts"),
            "label": F.col(label_col).cast("double"),
        }
    )
    encoded_df = fit_encoder(
        training_cells(prepared_df), (*CATEGORICAL_PREDICTORS, "log_requests")
    ).transform(prepared_df)
    regression = GeneralizedLinearRegression(
        family=family,
        regParam=_DAMPING,
        maxIter=100,
        tol=1e-3,
        linkPredictionCol="link",
    )
    train_df = training_cells(encoded_df).select("features", "label").persist()
    try:
        model = regression.fit(train_df)
    finally:
        train_df.unpersist()
    return model.transform(encoded_df).select(*cells.columns, "link")
