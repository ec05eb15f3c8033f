"""Queries that evaluate the logged predictions of the two models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as m
from ..operators.calibration import apply_curves, fit_curves
from ..operators.comparison import compare_models
from ..session import folder_key, fresh_path, work_path
from ..sources.tables import prediction_log

GROUP = ["model"]
CUTOFFS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return m.evaluable(prediction_log(spark, folder))


def threshold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class and sentiment name of every logged score at the 0.5 cut-off."""
    return m.threshold_scores(prediction_log(spark, folder), "prediction_id")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, counts of every (label, prediction) pair of its classes."""
    return m.confusion_matrix(_scored(spark, folder), GROUP)


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and class: precision, recall, F1 and support."""
    return m.class_report(_scored(spark, folder), GROUP)


def report_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: macro and support-weighted averages of the class report."""
    return m.report_averages(m.class_report(_scored(spark, folder), GROUP), GROUP)


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: rows, correct predictions and accuracy."""
    return m.accuracy(_scored(spark, folder), GROUP)


def prediction_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: mean binary cross-entropy of clipped scores."""
    return m.log_loss(_scored(spark, folder), GROUP)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and cut-off 0.1..0.9: class-1 counts, precision and recall."""
    labelled = prediction_log(spark, folder).filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    return m.threshold_sweep(labelled, GROUP, CUTOFFS)


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and score band: mean score against observed positive rate."""
    labelled = prediction_log(spark, folder).filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    return m.calibration(labelled, GROUP)


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the dense and sequence models agree on one example."""
    return m.model_agreement(prediction_log(spark, folder), "tfidf_dense", "sequence")


def evaluation_report(log: DataFrame, group: list[str]) -> DataFrame:
    """One summary row per group: confusion counts, accuracy, F1 averages, log loss, skipped rows."""
    scored = m.evaluable(log)
    pred, lab = F.col("prediction"), F.col("label")

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast("long")

    base = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if((lab == 0) & (pred == 0)).alias("tn"), count_if((lab == 0) & (pred == 1)).alias("fp"),
        count_if((lab == 1) & (pred == 0)).alias("fn"), count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.avg((lab == pred).cast("double")).alias("accuracy"),
        F.avg(m.row_log_loss()).alias("log_loss"))
    averages = m.report_averages(m.class_report(scored, group), group)
    f1 = averages.groupBy(*group).agg(
        F.max(F.when(F.col("average") == "macro", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("average") == "weighted", F.col("f1"))).alias("weighted_f1"))
    skipped = (log.groupBy(*group)
               .agg(F.count(F.when(F.col("label").isNull() | F.col("score").isNull(), 1)).alias("skipped")))
    return (skipped.join(base, group, "left").join(f1, group, "left")
            .fillna(0, ["rows", "tn", "fp", "fn", "tp"])
            .select(*group, "rows", "tn", "fp", "fn", "tp", "accuracy", "macro_f1", "weighted_f1",
                    "log_loss", F.col("skipped").cast("long")))


def model_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One evaluation summary row per model, written as a table."""
    path = work_path(spark, folder_key(folder), "model_evaluation_report")
    evaluation_report(prediction_log(spark, folder), GROUP).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged score as a probability, by curves fitted to the labelled ones; the curves are saved."""
    log = prediction_log(spark, folder)
    curves = fit_curves(log, fresh_path(spark, folder_key(folder), "calibration_curves"))
    return apply_curves(log, curves).select("prediction_id", "calibrated")


def compare_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro F1 and ROC area of both models on the same examples, and how sure the difference is."""
    rows = compare_models(prediction_log(spark, folder), "tfidf_dense", "sequence")
    return spark.createDataFrame(rows, "metric string, dense double, sequence double, difference double, low double, high double")
