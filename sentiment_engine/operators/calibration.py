"""Turns a model's scores into probabilities that match how often its rows are positive.

A model's curve is the non-decreasing function of the score that fits the
labels best (isotonic regression), straight between neighbouring scores.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curves(labelled: DataFrame, path: str) -> dict[str, str]:
    """Fit and save one curve per ``model`` of ``labelled`` (``model``, ``label``, ``score``); return their places.

    Rows without a label or score don't count. Equal scores are counted first,
    so what a fit handles grows with the number of different scores.
    """
    points = (labelled.filter("label is not null and score is not null").groupBy("model", "score")
              .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")).cache())
    places = {}
    for (model,) in points.select("model").distinct().collect():
        places[model] = f"{path}/{quote(model, safe='')}"
        fit = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(points.filter(F.col("model") == model))
        fit.write().overwrite().save(places[model])
    points.unpersist()
    return places


def apply_curves(scored: DataFrame, places: dict[str, str]) -> DataFrame:
    """``scored`` with ``calibrated``, null without a score or a curve for the row's ``model``."""
    known = F.col("score").isNotNull() & F.col("model").isin(list(places))
    rest = scored.filter(~F.coalesce(known, F.lit(False))).withColumn("calibrated", F.lit(None).cast("double"))
    parts = [IsotonicRegressionModel.load(place).setFeaturesCol("score").setPredictionCol("calibrated").transform(
        scored.filter(known & (F.col("model") == model))) for model, place in places.items()]
    return reduce(DataFrame.unionByName, parts, rest)
