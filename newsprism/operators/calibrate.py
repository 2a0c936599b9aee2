"""Corrects a classifier's probabilities by how often it was right."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, probability: str = "probability", truth: str = "target", predicted: str = "predicted") -> IsotonicRegressionModel:
    """The non-decreasing function of the probability that is nearest, by least squares, to 1 for right and 0 for wrong predictions."""
    rows = scored.select(F.col(probability).alias("probability"), (F.col(truth) == F.col(predicted)).cast("double").alias("right"))
    return IsotonicRegression(featuresCol="probability", labelCol="right").fit(rows)


def calibrated(model: IsotonicRegressionModel, scored: DataFrame, probability: str = "probability", name: str = "calibrated") -> DataFrame:
    """Adds the calibrated probability: on a straight line between known ones, and beyond the outermost like those."""
    return model.copy().setFeaturesCol(probability).setPredictionCol(name).transform(scored)
