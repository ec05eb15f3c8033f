"""Evaluation of scored predictions: confusion matrix, class report, averages,
accuracy, log loss, threshold sweep, calibration and model agreement.

Everything is a grouped aggregate over (group, label, prediction) counts,
which combine map-side; only a handful of numbers per model leave the
executors. ``group`` is usually the model name, but any columns work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import sentiment_name, threshold_score

CUTOFF = 0.5
EPS = 1e-7


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def with_prediction(df: DataFrame, score_col: str = "score", cutoff: float = CUTOFF,
                    out_col: str = "prediction") -> DataFrame:
    return df.withColumn(out_col, threshold_score(score_col, cutoff))


def threshold_scores(df: DataFrame, id_col: str, score_col: str = "score",
                     cutoff: float = CUTOFF) -> DataFrame:
    """Class and sentiment name of each score; null score gives nulls."""
    pred = threshold_score(score_col, cutoff)
    return df.select(id_col, pred.alias("prediction"), sentiment_name(pred).alias("sentiment"))


def evaluable(df: DataFrame, label_col: str = "label", score_col: str = "score",
              cutoff: float = CUTOFF) -> DataFrame:
    """Rows with both a label and a score, with their prediction."""
    return with_prediction(df.filter(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()),
                           score_col, cutoff)


def pair_counts(scored: DataFrame, group: list[str], label_col: str = "label") -> DataFrame:
    return (scored.groupBy(*group, F.col(label_col).alias("label"), "prediction")
            .agg(F.count(F.lit(1)).alias("rows")))


def confusion_matrix(scored: DataFrame, group: list[str], label_col: str = "label") -> DataFrame:
    """Counts per (label, prediction) over each group's classes, zeros included.

    A group's classes are those among its labels or predictions; the grid of
    class pairs is built from the small table of observed counts.
    """
    counts = pair_counts(scored, group, label_col)
    classes = (counts.select(*group, F.col("label").alias("c"))
               .unionByName(counts.select(*group, F.col("prediction").alias("c"))).distinct())
    grid = (classes.withColumnRenamed("c", "label")
            .join(classes.withColumnRenamed("c", "prediction"), group))
    return (grid.join(counts, [*group, "label", "prediction"], "left")
            .select(*group, "label", "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def class_report(scored: DataFrame, group: list[str], label_col: str = "label") -> DataFrame:
    """Precision, recall, F1 and support per group and class; 0 on zero denominators."""
    counts = pair_counts(scored, group, label_col)
    per_label = counts.groupBy(*group, F.col("label").alias("class")).agg(F.sum("rows").alias("support"))
    per_pred = counts.groupBy(*group, F.col("prediction").alias("class")).agg(F.sum("rows").alias("predicted"))
    hits = (counts.filter(F.col("label") == F.col("prediction"))
            .select(*group, F.col("label").alias("class"), F.col("rows").alias("hits")))
    base = (per_label.join(per_pred, [*group, "class"], "full")
            .join(hits, [*group, "class"], "left")
            .fillna(0, ["support", "predicted", "hits"]))
    precision = _ratio(F.col("hits"), F.col("predicted"))
    recall = _ratio(F.col("hits"), F.col("support"))
    return (base.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
                        .otherwise(2 * F.col("precision") * F.col("recall")
                                   / (F.col("precision") + F.col("recall"))))
            .select(*group, F.col("class").cast("int").alias("class"), "precision", "recall", "f1",
                    F.col("support").cast("long").alias("support")))


def report_averages(report: DataFrame, group: list[str]) -> DataFrame:
    """Macro and support-weighted means of the per-class rows."""
    total = F.sum("support")

    def weighted(c):
        return F.when(total == 0, F.lit(0.0)).otherwise(F.sum(F.col(c) * F.col("support")) / total)

    macro = report.groupBy(*group).agg(
        F.lit("macro").alias("average"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted_rows = report.groupBy(*group).agg(
        F.lit("weighted").alias("average"), weighted("precision").alias("precision"),
        weighted("recall").alias("recall"), weighted("f1").alias("f1"), total.alias("support"))
    return macro.unionByName(weighted_rows).withColumn("support", F.col("support").cast("long"))


def summary_rows(report: DataFrame, group: list[str]) -> DataFrame:
    """Rows '0', '1', 'macro', 'weighted' as a printed classification report."""
    per_class = report.select(*group, F.col("class").cast("string").alias("row"),
                              "precision", "recall", "f1", "support")
    averages = report_averages(report, group).withColumnRenamed("average", "row")
    return per_class.unionByName(averages.select(*per_class.columns))


def accuracy(scored: DataFrame, group: list[str], label_col: str = "label") -> DataFrame:
    correct = F.sum((F.col(label_col) == F.col("prediction")).cast("long"))
    return (scored.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct"))
            .withColumn("accuracy", _ratio(F.col("correct"), F.col("rows"))))


def row_log_loss(label_col: str = "label", score_col: str = "score", eps: float = EPS):
    p = F.least(F.greatest(F.col(score_col), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label_col).cast("double")
    return -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))


def log_loss(scored: DataFrame, group: list[str], label_col: str = "label", score_col: str = "score",
             eps: float = EPS) -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [eps, 1 - eps]."""
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(row_log_loss(label_col, score_col, eps)).alias("log_loss"))


def threshold_sweep(labelled: DataFrame, group: list[str], cutoffs: list[float],
                    label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Class-1 counts, precision and recall at each cut-off.

    The cut-offs are a small literal array exploded against the per-score
    counts, so the table itself is read once.
    """
    per_score = (labelled.groupBy(*group, F.col(label_col).alias("label"), F.col(score_col).alias("score"))
                 .agg(F.count(F.lit(1)).alias("n")))
    cut = F.explode(F.array(*[F.lit(c).cast("decimal(10,2)") for c in cutoffs])).alias("cutoff")
    swept = per_score.select("*", cut)
    pred = F.col("score") > F.col("cutoff").cast("double")
    pos = F.col("label") == 1

    def count_if(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    out = (swept.groupBy(*group, "cutoff")
           .agg(count_if(pred & pos).alias("tp"), count_if(pred & ~pos).alias("fp"),
                count_if(~pred & pos).alias("fn"), count_if(~pred & ~pos).alias("tn")))
    return (out.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
            .withColumn("recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn")))
            .withColumn("cutoff", F.col("cutoff").cast("double")))


def calibration(labelled: DataFrame, group: list[str], label_col: str = "label",
                score_col: str = "score", bands: int = 10) -> DataFrame:
    """Mean score and observed positive rate per score band; 1.0 joins the top band."""
    band = F.least(F.floor(F.col(score_col) * bands), F.lit(bands - 1)).cast("int")
    return (labelled.withColumn("band", band).groupBy(*group, "band")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(score_col).alias("mean_score"),
                 F.avg((F.col(label_col) == 1).cast("double")).alias("positive_rate")))


def model_agreement(log: DataFrame, first_model: str, second_model: str, example_col: str = "example_id",
                    model_col: str = "model", label_col: str = "label", score_col: str = "score",
                    cutoff: float = CUTOFF) -> DataFrame:
    """Prediction pairs of two models on the same examples.

    Examples count when each model has exactly one scored row for them. One
    grouping by example gathers both models' rows, then a small grouping by
    the prediction pair counts examples.
    """
    scored = log.filter(F.col(score_col).isNotNull() & F.col(model_col).isin(first_model, second_model))
    is_first = F.col(model_col) == first_model
    per_example = scored.groupBy(example_col).agg(
        F.sum(is_first.cast("int")).alias("n1"), F.sum((~is_first).cast("int")).alias("n2"),
        F.max(F.when(is_first, threshold_score(score_col, cutoff))).alias("p1"),
        F.max(F.when(~is_first, threshold_score(score_col, cutoff))).alias("p2"),
        F.min(F.col(label_col).isNotNull().cast("int")).alias("both_labelled"))
    pairs = per_example.filter((F.col("n1") == 1) & (F.col("n2") == 1))
    return (pairs.groupBy(F.col("p1").alias("dense_prediction"), F.col("p2").alias("sequence_prediction"))
            .agg(F.count(F.lit(1)).alias("examples"), F.sum("both_labelled").cast("long").alias("labelled")))
