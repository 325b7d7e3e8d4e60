"""Spark ML regression on pre-aggregated rows instead of individual trips.

Features are coarse enough that many trips have identical values. Each such group becomes one weighted
row, so the trips are scanned once regardless of the number of training iterations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flagfall.sources.workspace import materialize


def log_scale_sql(expr: str, low: float, high: float, steps: int = 10) -> str:
    """Return SQL for the quantized log of a clamped value. It is always finite: null is treated as ``low``."""
    return f"(rint({steps} * ln(least(greatest(CAST({expr} AS DOUBLE), {low}D), {high}D))) / {steps})"


@dataclass(frozen=True)
class FeatureSpec:
    """Features as named SQL expressions. Numeric ones must be finite. Categories may be null or unseen in training."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    slots: int = 512

    @property
    def names(self) -> list[str]:
        return [f"_{name}" for name in (*self.numbers, *self.categories)]

    def added_to(self, df: DataFrame) -> DataFrame:
        numeric_exprs = (
            f"CAST({expr} AS DOUBLE) AS _{name}" for name, expr in self.numbers.items()
        )
        categorical_exprs = (
            f"CAST({expr} AS STRING) AS _{name}"
            for name, expr in self.categories.items()
        )
        return df.selectExpr("*", *numeric_exprs, *categorical_exprs)

    def as_vectors(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with one vector. Feature hashing avoids a pass to index the categories."""
        hasher = FeatureHasher(
            inputCols=self.names, outputCol="features", numFeatures=self.slots
        )
        return hasher.transform(df).drop(*self.names)


def predict_value(
    train_df: DataFrame, score_df: DataFrame, features: FeatureSpec, label_sql: str
) -> DataFrame:
    """Fit a ridge regression and add its ``prediction`` to ``score_df``. Predicts 0 if ``train_df`` is empty."""
    weighted_df = materialize(
        features.added_to(train_df)
        .groupBy(*features.names)
        .agg(F.expr(f"avg({label_sql}) AS label"), _count_as_weight())
    )
    n_samples, label_mean, has_variance = _summarise_labels(weighted_df)
    if not has_variance:
        return score_df.withColumn("prediction", lit(label_mean or 0.0))
    estimator = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=1 / n_samples,
        standardization=False,
    )
    model = estimator.fit(features.as_vectors(weighted_df))
    return model.transform(features.as_vectors(features.added_to(score_df))).drop(
        "features"
    )


def predict_probability(
    train_df: DataFrame, score_df: DataFrame, features: FeatureSpec, label_sql: str
) -> DataFrame:
    """Add a logistic regression's probability to ``score_df`` as ``chance``. Predicts 0.5 if ``train_df`` is empty."""
    label = F.expr(f"CAST({label_sql} AS DOUBLE) AS label")
    weighted_df = materialize(
        features.added_to(train_df)
        .groupBy(*features.names, label)
        .agg(_count_as_weight())
    )
    n_samples, label_mean, has_variance = _summarise_labels(weighted_df)
    if not has_variance:
        return score_df.withColumn("chance", lit(label_mean if n_samples else 0.5))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_samples,
        standardization=False,
        tol=1e-4,
        rawPredictionCol="",
        predictionCol="",
    )
    scored = estimator.fit(features.as_vectors(weighted_df)).transform(
        features.as_vectors(features.added_to(score_df))
    )
    return scored.withColumn("chance", vector_to_array(col("probability"))[1]).drop(
        "features", "probability"
    )


def _count_as_weight() -> Column:
    return F.expr("CAST(count(*) AS DOUBLE) AS weight")


def _summarise_labels(weighted_df: DataFrame) -> Row:
    """Return the trip count, the weighted mean label and whether the labels vary."""
    mean_sql = "sum(weight * label) / sum(weight)"
    has_variance_sql = "max(label) - min(label) > 1e-9"
    return weighted_df.selectExpr("sum(weight)", mean_sql, has_variance_sql).first()
