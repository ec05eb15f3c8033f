"""Evaluation metrics on a hand-built scored table."""

import pytest

from sentiment_engine.operators import metrics as m
from sentiment_engine.plans.evaluation import evaluation_report

SCORES = [(1, 0.9), (1, 0.8), (1, 0.6), (1, 0.5), (1, 0.2), (0, 0.7), (0, 0.4), (0, 0.1)]


def scored(spark, rows=SCORES):
    df = spark.createDataFrame([("m", y, s) for y, s in rows] + [("m", None, 0.3), ("m", 1, None)],
                               "model string, label int, score double")
    return df


def test_confusion_and_accuracy(spark):
    s = m.evaluable(scored(spark))
    cm = {(r["label"], r["prediction"]): r["rows"] for r in m.confusion_matrix(s, ["model"]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    acc = m.accuracy(s, ["model"]).first()
    assert acc["rows"] == 8 and acc["correct"] == 5 and acc["accuracy"] == pytest.approx(0.625)
    assert m.log_loss(s, ["model"]).first()["log_loss"] == pytest.approx(0.620259, abs=1e-6)


def test_class_report_and_averages(spark):
    s = m.evaluable(scored(spark))
    report = m.class_report(s, ["model"])
    rows = {r["class"]: r for r in report.collect()}
    assert rows[0]["precision"] == pytest.approx(0.5) and rows[0]["recall"] == pytest.approx(2 / 3)
    assert rows[1]["f1"] == pytest.approx(0.666667, abs=1e-6) and rows[1]["support"] == 5
    avg = {r["average"]: r for r in m.report_averages(report, ["model"]).collect()}
    assert avg["macro"]["precision"] == pytest.approx(0.625)
    assert avg["weighted"]["precision"] == pytest.approx(0.65625)
    assert avg["weighted"]["f1"] == pytest.approx(0.630952, abs=1e-6)
    assert avg["macro"]["support"] == 8


def test_zero_denominators_keep_all_cells(spark):
    s = m.evaluable(scored(spark, [(y, 0.9) for y, _ in SCORES]))
    cm = m.confusion_matrix(s, ["model"]).collect()
    assert len(cm) == 4
    rows = {r["class"]: r for r in m.class_report(s, ["model"]).collect()}
    assert rows[0]["precision"] == 0.0 and rows[0]["f1"] == 0.0


def test_evaluation_report_counts_skipped(spark):
    r = evaluation_report(scored(spark), ["model"]).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"], r["skipped"]) == (2, 1, 2, 3, 2)
    assert r["macro_f1"] == pytest.approx(0.619048, abs=1e-6)


def test_threshold_sweep_matches_confusion_at_half(spark):
    labelled = scored(spark).dropna()
    sweep = {r["cutoff"]: r for r in m.threshold_sweep(labelled, ["model"], [0.1, 0.5, 0.9]).collect()}
    assert (sweep[0.5]["tp"], sweep[0.5]["fp"], sweep[0.5]["fn"], sweep[0.5]["tn"]) == (3, 1, 2, 2)
