"""Training, evaluation and scoring jobs for the two classifiers.

Trained pipelines are saved under the shared working folder with a
``_COMMITTED`` marker written last; scoring jobs load the newest committed
pipeline and never refit it, training it first only when none exists.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..functions.labels import sentiment_name, threshold_score
from ..ml.stages import NeuralClassifier, ReviewTextFeatures, VocabularyModel
from ..ml.training import NetSpec
from ..operators import lines as ln
from ..operators import metrics as m
from ..operators import reviews as rv
from ..operators import sampling
from ..session import folder_key, stored, work_path
from ..sources.tables import feature_lines, reviews, score_requests, text_lines
from .lines import prepared_dense_rows, prepared_sequence_rows

log = logging.getLogger(__name__)

SEED = 42
BUCKETS = 1000
TEST_SHARE = 0.2
# Passes over the data. The export-trained dense net runs 60; the
# review-trained one, with far more rows per pass, runs 4.
DENSE_PASSES_LINES = 60
DENSE_PASSES_REVIEWS = 4
SEQUENCE_PASSES = 3
BATCH = 64
DENSE_LR = 0.001
# Model averaging and small tables give the recurrent net few sequential
# steps per pass, so it learns at a higher rate than Adam's default.
SEQUENCE_LR = 0.01
MARKER = "_COMMITTED"
REVIEW_KEYS = ["review_id", "ingested_at", "copy_no"]


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return work_path(spark, folder_key(folder), f"v{__version__}", *parts)


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, MARKER)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _commit(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, MARKER)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def _new_run(spark: SparkSession, folder: str, name: str) -> str:
    """A new place for one training run; it counts once ``_commit`` has marked it."""
    return _out(spark, folder, name, f"run-{time.time_ns():020d}")


def _newest_run(spark: SparkSession, folder: str, name: str) -> str | None:
    """The last finished training run, whatever later runs have left behind."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_out(spark, folder, name))
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((s.getPath().getName() for s in files.listStatus(root)), reverse=True) if files.exists(root) else []
    return next((path for run in runs if _committed(spark, path := _out(spark, folder, name, run))), None)


def report_rows(scored: DataFrame) -> DataFrame:
    """Rows '0', '1', 'macro', 'weighted' of a scored table with label and score."""
    with_pred = m.with_prediction(scored.filter(F.col("score").isNotNull()))
    report = m.class_report(with_pred.withColumn("__g", F.lit(1)), ["__g"])
    return m.summary_rows(report, ["__g"]).drop("__g")


def log_confusion(scored: DataFrame, name: str) -> DataFrame:
    cm = m.confusion_matrix(m.with_prediction(scored.filter(F.col("score").isNotNull()))
                            .withColumn("__g", F.lit(1)), ["__g"]).drop("__g")
    for r in cm.orderBy("label", "prediction").collect():
        log.info("%s confusion label=%s prediction=%s rows=%s", name, r["label"], r["prediction"], r["rows"])
    return cm


def usable_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.number_copies(rv.label_reviews(reviews(spark, folder)), ["review_id", "ingested_at"])


# ------------------------------------------------------------ dense on reviews

def dense_feature_stages(buckets: int = BUCKETS):
    return [ReviewTextFeatures("text", "tfidf"), HashingTF(inputCol="filtered", outputCol="tf", numFeatures=buckets)]


def fit_dense(train: DataFrame, keys: list[str], passes: int = DENSE_PASSES_REVIEWS, rate: float = DENSE_LR) -> PipelineModel:
    """TF-IDF features and network fitted on labelled texts with unique ``keys``; classes are balanced for the network only.

    Texts are counted once and the counts stored, as fitting and balancing read them several times.
    """
    text_stages = dense_feature_stages()
    counted = stored(PipelineModel(stages=text_stages).transform(train).select(*keys, "label", "tf"), "term-counts")
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0).fit(counted)
    balanced = sampling.balance_classes(idf.transform(counted).select(*keys, "label", "tfidf"), keys, "label", 1, SEED)
    net = NeuralClassifier(NetSpec("dense", BUCKETS, (32, 16)), featuresCol="tfidf", keyCols=["draw_id"],
                           passes=passes, batchSize=BATCH, learningRate=rate, seed=SEED)
    return PipelineModel(stages=[*text_stages, idf, net.fit(balanced)])


def train_dense_reviews_model(spark: SparkSession, folder: str, passes: int = DENSE_PASSES_REVIEWS):
    """Train and save the review TF-IDF network; returns its path."""
    path = _new_run(spark, folder, "dense_reviews")
    rows = sampling.split_by_key(usable_review_rows(spark, folder), "review_id", TEST_SHARE, SEED)
    model = fit_dense(rows.filter("split = 'train'"), REVIEW_KEYS, passes)
    model.write().overwrite().save(f"{path}/model")
    scored = model.transform(rows.filter("split = 'test'")).select(*REVIEW_KEYS, "label", "score")
    scored.write.mode("overwrite").parquet(f"{path}/test_scores")
    log_confusion(spark.read.parquet(f"{path}/test_scores"), "train_dense_on_reviews")
    report = report_rows(spark.read.parquet(f"{path}/test_scores"))
    report.write.mode("overwrite").parquet(f"{path}/report")
    _commit(spark, path)
    return path


def dense_reviews_model_path(spark: SparkSession, folder: str) -> str:
    path = _newest_run(spark, folder, "dense_reviews")
    if not path:
        path = train_dense_reviews_model(spark, folder)
    return path


def train_dense_on_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train the TF-IDF network on usable reviews; report quality on held-out reviews."""
    path = train_dense_reviews_model(spark, folder)
    return spark.read.parquet(f"{path}/report")


def score_texts_dense(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Score a text column with a saved dense pipeline; null text gives null score."""
    staged = df.withColumn("__null_text", F.col(text_col).isNull()) \
        .withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    scored = model.transform(staged)
    return scored.withColumn("score", F.when(F.col("__null_text"), F.lit(None)).otherwise(F.col("score"))) \
        .drop("__null_text", "clean_text", "tokens", "filtered", "tf", "tfidf")


def _with_sentiment(df: DataFrame) -> DataFrame:
    pred = threshold_score("score")
    return df.withColumn("prediction", pred).withColumn("sentiment", sentiment_name(pred))


def score_requests_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with the saved dense pipeline; scored table written."""
    path = dense_reviews_model_path(spark, folder)
    model = PipelineModel.load(f"{path}/model")
    req = score_requests(spark, folder).select("request_id", "text")
    scored = _with_sentiment(score_texts_dense(model, req)).select("request_id", "score", "prediction", "sentiment")
    out = _out(spark, folder, "scored_requests_dense")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _scored_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    path = dense_reviews_model_path(spark, folder)
    model = PipelineModel.load(f"{path}/model")
    latest = rv.usable_latest(reviews(spark, folder), ["product_id", "text"]) \
        .select("review_id", "product_id", "rating", "label", "text")
    scored = score_texts_dense(model, latest).drop("text")
    out = _out(spark, folder, "scored_latest_reviews")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def product_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: reviews, mean predicted score, predicted and rated positives."""
    scored = _scored_latest_reviews(spark, folder)
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("score") > 0.5, 1)).alias("predicted_positive"),
        F.count(F.when(F.col("rating") >= 3, 1)).alias("rated_positive"))


def rating_prediction_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Current usable reviews whose predicted class contradicts the star label."""
    scored = _scored_latest_reviews(spark, folder)
    return (scored.withColumn("__p", threshold_score("score")).filter(F.col("__p") != F.col("label"))
            .select("review_id", "product_id", "rating", "label", "score"))


# ---------------------------------------------------------- dense on the export

def train_dense_lines_model(spark: SparkSession, folder: str) -> str:
    """Train on all valid lines of the feature export (balanced and split); save model and history."""
    path = _new_run(spark, folder, "dense_lines")
    raw = feature_lines(spark, folder)
    rejects = ln.feature_line_rejects(raw)
    rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    for r in spark.read.parquet(f"{path}/rejects").groupBy("reason").count().collect():
        log.info("train_dense_classifier set aside %d lines: %s", r["count"], r["reason"])
    rows = prepared_dense_rows(raw)
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    net = NeuralClassifier(NetSpec("dense", BUCKETS, (32, 16)), featuresCol="features", keyCols=["draw_id"],
                           passes=DENSE_PASSES_LINES, batchSize=BATCH, learningRate=DENSE_LR, seed=SEED)
    net.eval_sets = {"train": train}
    model = net.fit(train)
    model.write().overwrite().save(f"{path}/model")
    hist = [(h["pass"], h["train_loss"], h["train_accuracy"]) for h in net.result.history]
    spark.createDataFrame(hist, "pass int, loss double, accuracy double") \
        .write.mode("overwrite").parquet(f"{path}/history")
    model.transform(test).select("draw_id", "label", "score").write.mode("overwrite").parquet(f"{path}/test_scores")
    log_confusion(spark.read.parquet(f"{path}/test_scores"), "train_dense_classifier")
    report_rows(spark.read.parquet(f"{path}/test_scores")).write.mode("overwrite").parquet(f"{path}/report")
    _commit(spark, path)
    return path


def train_dense_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the dense network on the feature export; report held-out quality."""
    return spark.read.parquet(f"{train_dense_lines_model(spark, folder)}/report")


def training_history_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss and accuracy after each of the dense network's passes."""
    path = _newest_run(spark, folder, "dense_lines")
    if not path:
        path = train_dense_lines_model(spark, folder)
    return spark.read.parquet(f"{path}/history").orderBy("pass")


# ------------------------------------------------------- sequence on the export

def train_sequence_lines_model(spark: SparkSession, folder: str) -> str:
    """Train the LSTM on the text export; save pipeline, vocabulary and history."""
    path = _new_run(spark, folder, "sequence_lines")
    raw = text_lines(spark, folder)
    rejects = ln.text_line_rejects(raw)
    rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    for r in spark.read.parquet(f"{path}/rejects").groupBy("reason").count().collect():
        log.info("train_sequence_classifier set aside %d lines: %s", r["count"], r["reason"])
    rows, vocab = prepared_sequence_rows(raw, n=None)
    vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    vocab_rows = [tuple(r) for r in spark.read.parquet(f"{path}/vocabulary")
                  .select("word", "token_id", "occurrences").collect()]
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    net = NeuralClassifier(NetSpec("lstm", vocab=10_000, embed=64, units=64), featuresCol="ids",
                           keyCols=["line_no"], passes=SEQUENCE_PASSES, batchSize=BATCH,
                           learningRate=SEQUENCE_LR, seed=SEED)
    net.eval_sets = {"train": train, "test": test}
    net_model = net.fit(train)
    vocab_model = VocabularyModel(vocab_rows)
    vocab_model._set(inputCol="words", outputCol="ids", maxWords=10_000, length=100, orderCols=["line_no"])
    pipeline = PipelineModel(stages=[ReviewTextFeatures("text", "sequence"), vocab_model, net_model])
    pipeline.write().overwrite().save(f"{path}/model")
    hist = [(h["pass"], h["train_loss"], h["train_accuracy"], h["test_loss"], h["test_accuracy"])
            for h in net.result.history]
    spark.createDataFrame(hist, "pass int, train_loss double, train_accuracy double, test_loss double, "
                                "test_accuracy double").write.mode("overwrite").parquet(f"{path}/history")
    net_model.transform(test).select("line_no", "label", "score") \
        .write.mode("overwrite").parquet(f"{path}/test_scores")
    log_confusion(spark.read.parquet(f"{path}/test_scores"), "train_sequence_classifier")
    report_rows(spark.read.parquet(f"{path}/test_scores")).write.mode("overwrite").parquet(f"{path}/report")
    _commit(spark, path)
    return path


def sequence_model_path(spark: SparkSession, folder: str) -> str:
    path = _newest_run(spark, folder, "sequence_lines")
    if not path:
        path = train_sequence_lines_model(spark, folder)
    return path


def train_sequence_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the LSTM on the text export; report held-out quality."""
    return spark.read.parquet(f"{train_sequence_lines_model(spark, folder)}/report")


def training_history_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy on training and test lines after each LSTM pass."""
    return spark.read.parquet(f"{sequence_model_path(spark, folder)}/history").orderBy("pass")


def score_texts_sequence(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    scored = model.transform(df.withColumnRenamed(text_col, "text") if text_col != "text" else df)
    return scored.withColumn("score", F.when(F.col("text").isNull(), F.lit(None)).otherwise(F.col("score"))) \
        .drop("clean_text", "words", "ids")


def score_requests_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with the saved LSTM pipeline; scored table written."""
    model = PipelineModel.load(f"{sequence_model_path(spark, folder)}/model")
    req = score_requests(spark, folder).select("request_id", "text")
    scored = _with_sentiment(score_texts_sequence(model, req)).select("request_id", "score", "prediction",
                                                                       "sentiment")
    out = _out(spark, folder, "scored_requests_sequence")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------- sequence on reviews

def train_sequence_on_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train the LSTM on usable reviews split by review id; report held-out quality."""
    from ..ml.stages import VocabularyEncoder

    path = _new_run(spark, folder, "sequence_reviews")
    rows = sampling.split_by_key(usable_review_rows(spark, folder), "review_id", TEST_SHARE, SEED)
    rows = ReviewTextFeatures("text", "sequence").transform(rows)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    encoder = VocabularyEncoder("words", "ids", orderCols=["created_at", "review_id"])
    vocab_model = encoder.fit(train)
    vocab_model.write().overwrite().save(f"{path}/vocabulary")
    train_ids = vocab_model.transform(train).select(*REVIEW_KEYS, "label", "ids")
    test_ids = vocab_model.transform(test).select(*REVIEW_KEYS, "label", "ids")
    net = NeuralClassifier(NetSpec("lstm", vocab=10_000, embed=64, units=64), featuresCol="ids",
                           keyCols=REVIEW_KEYS, passes=SEQUENCE_PASSES, batchSize=BATCH,
                           learningRate=SEQUENCE_LR, seed=SEED)
    net.eval_sets = {"train": train_ids, "test": test_ids}
    net_model = net.fit(train_ids)
    net_model.write().overwrite().save(f"{path}/model")
    for h in net.result.history:
        log.info("train_sequence_on_reviews pass %s: %s", h["pass"], h)
    net_model.transform(test_ids).select(*REVIEW_KEYS, "label", "score") \
        .write.mode("overwrite").parquet(f"{path}/test_scores")
    log_confusion(spark.read.parquet(f"{path}/test_scores"), "train_sequence_on_reviews")
    report = report_rows(spark.read.parquet(f"{path}/test_scores"))
    report.write.mode("overwrite").parquet(f"{path}/report")
    _commit(spark, path)
    return spark.read.parquet(f"{path}/report")

