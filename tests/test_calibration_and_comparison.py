"""Calibration curves and model comparison against plain versions on small made-up logs."""

import random

import numpy as np
from pyspark.sql import functions as F

from sentiment_engine.operators.calibration import apply_curves, fit_curves
from sentiment_engine.operators.comparison import compare_models
from sentiment_engine.operators.ranges import with_totals_before

SCHEMA = "prediction_id long, example_id long, model string, label int, score double"


def best_rising_curve(points):
    """Scores and values of the non-decreasing curve nearest to (score, label) points, by merging neighbours."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return [s for b in blocks for s in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def test_calibration(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        score = rng.choice([None, 0.5, 1.0, 0.0, *[round(rng.random(), 2)] * 8])
        label = rng.choice([None, *[int(rng.random() < (score or 0.3) ** 2)] * 6])
        rows.append((i, i, rng.choice(["a/b", "c"]), label, score))
    rows += [(900, 1, "unlabelled", None, 0.4), (901, 1, None, 1, 0.4)]
    log = spark.createDataFrame(rows, SCHEMA)
    got = dict(apply_curves(log, fit_curves(log.filter("model is not null"), str(tmp_path))).select("prediction_id", "calibrated").collect())
    assert len(got) == len(rows) and got[900] is None and got[901] is None
    for model in ("a/b", "c"):
        own = [(i, y, s) for i, _, m, y, s in rows if m == model]
        scores, values = best_rising_curve([(s, y) for _, y, s in own if s is not None and y is not None])
        for i, _, score in own:
            assert got[i] is None if score is None else abs(got[i] - np.interp(score, scores, values)) < 1e-9


def test_totals_before(spark):
    rng = random.Random(4)
    rows = [(g, o, rng.randrange(5)) for g in ("a", "b") for o in rng.sample(range(1000), 150)]
    got = with_totals_before(spark.createDataFrame(rows, "g string, o int, n long").repartition(6), "g", "o", ["n"]).collect()
    assert len(got) == len(rows)
    assert all(r["n_before"] == sum(n for g, o, n in rows if g == r["g"] and o < r["o"]) for r in got)


def made_up_log(n):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(n):
        label = int(rng.random() < 0.8)
        for model, noise in (("dense", 0.5), ("sequence", 0.3)):
            rows.append((len(rows), i, model, label, float(np.clip(np.round(label * 0.5 + 0.25 + rng.normal() * noise, 1), 0, 1))))
    return rows


def area(labels, scores):
    """The chance that a positive example scores above a negative one, ties counting half."""
    gaps = scores[labels == 1][:, None] - scores[labels == 0]
    return (gaps > 0).mean() + (gaps == 0).mean() / 2


def f1(labels, scores):
    found = scores > 0.5
    return np.mean([2 * ((labels == k) & (found == k)).sum() / max(1, (labels == k).sum() + (found == k).sum()) for k in (0, 1)])


def test_comparison(spark):
    rows = made_up_log(240)
    # Made-up examples that don't count: only one model, a repeated row, and labels that differ.
    extra = [(9000, 900, "dense", 1, 0.9), (9001, 901, "dense", 1, 0.9), (9002, 901, "dense", 1, 0.9), (9003, 901, "sequence", 1, 0.9),
             (9004, 902, "dense", 1, 0.9), (9005, 902, "sequence", 0, 0.9), (9006, 903, "dense", 1, None), (9007, 903, "sequence", 1, 0.2)]
    log = spark.createDataFrame(rows + extra, SCHEMA)
    got = {r[0]: r[1:] for r in compare_models(log, "dense", "sequence")}
    labels = np.array([r[3] for r in rows[::2]])
    scores = [np.array([r[4] for r in rows[k::2]]) for k in (0, 1)]
    measures = {"accuracy": lambda y, s: ((s > 0.5) == y).mean(), "macro_f1": f1, "roc_auc": area}
    draws = np.random.default_rng(1).integers(0, len(labels), (3000, len(labels)))
    for name, measure in measures.items():
        a, b, difference, low, high = got[name]
        assert np.allclose([a, b, difference], [measure(labels, scores[0]), measure(labels, scores[1]), b - a])
        resampled = np.array([measure(labels[d], scores[1][d]) - measure(labels[d], scores[0][d]) for d in draws])
        assert (resampled < low - 1e-12).mean() <= 0.04 and (resampled <= low + 1e-12).mean() >= 0.01
        assert (resampled > high + 1e-12).mean() <= 0.04 and (resampled >= high - 1e-12).mean() >= 0.01
    assert compare_models(log.repartition(7), "dense", "sequence")[0] == ("accuracy", *got["accuracy"])
    one = {r[0]: r[1:] for r in compare_models(log.filter(F.col("label") == 1), "dense", "sequence")}
    assert one["accuracy"][3:] == (None, None) and one["accuracy"][0] is not None and one["roc_auc"] == (None,) * 5
    assert compare_models(log.limit(0), "dense", "sequence")[1] == ("macro_f1", *[None] * 5)
