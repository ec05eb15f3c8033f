"""The networks learn, and saved pipelines score exactly as before saving."""

import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel

from sentiment_engine.ml import nets
from sentiment_engine.ml.stages import NeuralClassifier, ReviewTextFeatures, VocabularyEncoder
from sentiment_engine.ml.training import NetSpec


def _finite_difference(layout, flat, grad_fn, x, y, rng):
    flat = flat.astype(np.float64)
    _, g = grad_fn(layout, flat, x, y)
    worst = 0.0
    for k in rng.choice(flat.size, 30, replace=False):
        e = np.zeros_like(flat)
        e[k] = 1e-6
        num = (grad_fn(layout, flat + e, x, y)[0] - grad_fn(layout, flat - e, x, y)[0]) / 2e-6
        worst = max(worst, abs(num - g[k]) / max(1e-6, abs(num) + abs(g[k])))
    return worst


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lay = nets.dense_layout(7, (5, 3))
    assert _finite_difference(lay, nets.dense_init(lay, 1), nets.dense_grad, rng.normal(size=(6, 7)),
                              rng.integers(0, 2, 6).astype(float), rng) < 1e-4
    lay = nets.lstm_layout(11, 4, 3)
    assert _finite_difference(lay, nets.lstm_init(lay, 1), nets.lstm_grad, rng.integers(0, 11, (5, 6)),
                              rng.integers(0, 2, 5).astype(float), rng) < 1e-3


def test_sequence_model_learns_word_order_and_round_trips(spark):
    # Made-up texts: the label depends only on the order of the last words.
    rows = []
    for i in range(300):
        prefix = f"w{i % 17} w{i % 5} lamp"
        rows.append((i, 0, f"{prefix} good not bad", 1))
        rows.append((i, 1, f"{prefix} bad not good", 0))
    df = spark.createDataFrame(rows, "g long, e int, text string, label int")
    words = ReviewTextFeatures("text", "sequence")
    vocab = VocabularyEncoder("words", "ids", orderCols=["g", "e"], maxWords=50, length=10).fit(words.transform(df))
    net = NeuralClassifier(NetSpec("lstm", vocab=50, embed=8, units=8), featuresCol="ids", keyCols=["g", "e"],
                           passes=3, batchSize=16, learningRate=0.02)
    net.eval_sets = {"train": vocab.transform(words.transform(df))}
    model = PipelineModel(stages=[words, vocab, net.fit(vocab.transform(words.transform(df)))])
    hist = net.result.history
    assert hist[-1]["train_loss"] < hist[0]["train_loss"]
    scored = model.transform(df).select("g", "e", "label", "score").orderBy("g", "e")
    acc = np.mean([(r["score"] > 0.5) == (r["label"] == 1) for r in scored.collect()])
    assert acc >= 0.95
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df).select("g", "e", "label", "score").orderBy("g", "e")
    assert [r["score"] for r in again.collect()] == [r["score"] for r in scored.collect()]


def test_an_unfinished_retrain_leaves_the_last_model_in_use(spark, tmp_path):
    from sentiment_engine.plans import models

    folder = str(tmp_path)
    assert models._newest_run(spark, folder, "net") is None
    finished = models._new_run(spark, folder, "net")
    models._commit(spark, finished)
    spark.range(1).write.parquet(models._new_run(spark, folder, "net"))
    assert models._newest_run(spark, folder, "net") == finished


def test_shards_train_apart_and_scores_ignore_batches(spark):
    from pyspark.sql import functions as F

    from sentiment_engine.ml.training import NetSpec, _prepare, fit_by_averaging, score_column

    rows = spark.range(400).select("id", F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.sin(F.col("id") * i)).alias("x"), (F.col("id") % 2).alias("y"))
    parts = _prepare(rows, "x", "y", [F.col("id")], 8, 1).groupBy(F.spark_partition_id()).agg(F.count_distinct("shard").alias("n")).collect()
    assert [r["n"] for r in parts] == [1] * 8
    spec = NetSpec("dense", 10, (4, 3))
    result = fit_by_averaging(rows, spec, "x", "y", ["id"], passes=2, shards=8, eval_sets={"train": rows})
    assert result.shards == 8 and len(result.history) == 2
    size, scores = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), []
    try:
        for batch in (1, 500):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            scores.append(rows.select("id", score_column(spec, result.weights, F.col("x"), spark.sparkContext).alias("s")).orderBy("id").collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert scores[0] == scores[1]


def test_shared_padding_gives_the_gradient_of_single_rows():
    ids = np.array([[0, 0, 0, 0], [0, 0, 3, 1], [2, 0, 1, 4], [0, 0, 0, 5]])
    y = np.array([1, 0, 1, 0], np.float32)
    layout = nets.lstm_layout(6, 3, 4)
    w = nets.lstm_init(layout, 1).astype(np.float64)
    rows = [nets.lstm_grad(layout, w, ids[i:i + 1], y[i:i + 1]) for i in range(4)]
    loss, grad = nets.lstm_grad(layout, w, ids, y)
    assert abs(loss - np.mean([r[0] for r in rows])) < 1e-9
    np.testing.assert_allclose(grad, np.mean([r[1] for r in rows], axis=0), atol=1e-7)


def test_scoring_many_long_texts_needs_little_memory():
    spec = NetSpec("lstm")
    ids = np.full((3000, 100), 7)
    tracemalloc.start()
    scores = spec.forward(spec.init(1).astype(np.float64), ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 3000 and peak < 200e6


def test_packed_rows_keep_every_input():
    for spec, rows in ((NetSpec("dense", inputs=4), [[0, 1.5, 0, -2], [0, 0, 0, 0]]), (NetSpec("lstm"), [[0, 0, 7], [0, 0, 0]])):
        packed = spec.pack(pa.array(rows))
        assert spec.unpack(packed).tolist() == rows
        assert sum(len(c) for c in packed.field("cells").to_pylist()) == 8 * np.count_nonzero(rows)
