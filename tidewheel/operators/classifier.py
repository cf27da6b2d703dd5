"""Fit, save and apply a logistic regression on named, finite feature columns."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, when

from tidewheel.functions.columns import ColumnLike
from tidewheel.session import materialize

Classifier = GeneralizedLinearRegressionModel


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Train on the rows with a non-null boolean `label_col` and save the model to a new path.

    If either class is absent from the training data, the model predicts the smoothed base rate for
    every row.
    """
    training_df = materialize(
        df.filter(col(label_col).isNotNull()).select(
            _to_feature_vector(feature_cols).alias("features"),
            col(label_col).cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
    )
    total, positives = training_df.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        class_size = when(col("id") == 1, positives).otherwise(total - positives)
        training_df = df.sparkSession.range(2).select(
            _to_feature_vector([lit(0.0)] * len(feature_cols)).alias("features"),
            col("id").cast("double").alias("label"),
            (class_size + 1.0).alias("weight"),
        )
    # With few features, reweighted least squares needs far fewer passes than gradient methods.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=10, tol=0.01, weightCol="weight"
    )
    estimator.fit(training_df).save(path)


def load_classifier(path: str) -> Classifier:
    """Load a model saved by `fit_classifier`."""
    return Classifier.load(path)


def with_probability(
    df: DataFrame, model: Classifier, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    scored_df = model.transform(
        df.withColumn("features", _to_feature_vector(feature_cols))
    )
    return scored_df.select(*df.columns, col("prediction").alias(output_col))


def _to_feature_vector(feature_cols: Sequence[ColumnLike]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>"))
