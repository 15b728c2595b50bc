"""Regression on small feature sets. Fitted models are returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from martforge.sources.scratch import materialize_with_metrics

# Minimal L2 regularization to stabilize the fit when features are collinear.
_L2_REG_PARAM = 1e-4


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label``.

    Fitting takes a few Newton iterations, each one pass over the examples. Light regularization keeps the
    coefficients finite on separable data. If either class is missing, the smoothed base rate is returned.
    """
    train_df = examples.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    train_df, metrics = materialize_with_metrics(
        train_df, "examples", positives=count_if(col("label") == 1)
    )
    num_rows = metrics["rows"]
    num_positives = metrics["positives"]
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_rows, tol=1e-4
    )
    return 1 / (1 + exp(-_fit(estimator, train_df, features)))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit weighted least squares and return the prediction for ``label``, or null if there are no examples."""
    train_df = examples.select(
        _assemble_features(features), label.alias("label"), weight.alias("weight")
    )
    train_df, metrics = materialize_with_metrics(train_df, "examples")
    if not metrics["rows"]:
        return lit(None).cast("double")
    return _fit(
        GeneralizedLinearRegression(weightCol="weight", regParam=_L2_REG_PARAM),
        train_df,
        features,
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _fit(
    estimator: GeneralizedLinearRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    model = estimator.fit(train_df)
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, lit(model.intercept))
