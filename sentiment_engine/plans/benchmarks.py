"""Benchmarks comparing the bag-of-words and the recurrent classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..ml.stages import NeuralClassifier, ReviewTextFeatures, VocabularyEncoder
from ..ml.training import NetSpec
from ..operators import sampling
from .models import BATCH, DENSE_LR, DENSE_PASSES_REVIEWS, SEED, SEQUENCE_LR, SEQUENCE_PASSES, dense_feature_stages

KEYS = ["group_id", "example_id"]


def _accuracy(scored: DataFrame, model: str) -> DataFrame:
    correct = ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")
    return scored.agg(F.lit(model).alias("model"), F.count(F.lit(1)).alias("test_examples"),
                      F.avg(correct).alias("accuracy"))


def word_order_benchmark(examples: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of both classifiers on examples that differ only in word order.

    ``examples`` has group_id, example_id, text and label; both examples of a
    group fall on the same side of a random split by group. The sequence
    model reads ids in order; the TF-IDF model sees only the bag of words, so
    on pairs with one bag of words it cannot beat one right answer per pair.
    """
    rows = sampling.split_by_key(examples, "group_id", test_share, seed, salt="word-order-split")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")

    words = ReviewTextFeatures("text", "sequence")
    encoder = VocabularyEncoder("words", "ids", orderCols=KEYS)
    vocab = encoder.fit(words.transform(train))
    seq_train = vocab.transform(words.transform(train)).select(*KEYS, "label", "ids")
    seq_test = vocab.transform(words.transform(test)).select(*KEYS, "label", "ids")
    lstm = NeuralClassifier(NetSpec("lstm", vocab=10_000, embed=64, units=64), featuresCol="ids", keyCols=KEYS,
                            passes=SEQUENCE_PASSES, batchSize=BATCH, learningRate=SEQUENCE_LR, seed=seed)
    seq_scored = lstm.fit(seq_train).transform(seq_test)

    stages = dense_feature_stages()
    staged = train
    for st in stages:
        staged = st.transform(staged)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0).fit(staged)
    features = PipelineModel(stages=[*stages, idf])
    balanced = sampling.balance_classes(features.transform(train).select(*KEYS, "label", "tfidf"), KEYS,
                                        "label", 1, seed)
    dense = NeuralClassifier(NetSpec("dense", 1000, (32, 16)), featuresCol="tfidf", keyCols=["draw_id"],
                             passes=DENSE_PASSES_REVIEWS, batchSize=BATCH, learningRate=DENSE_LR, seed=seed)
    dense_scored = PipelineModel(stages=[*stages, idf, dense.fit(balanced)]).transform(test)

    return _accuracy(seq_scored, "sequence").unionByName(_accuracy(dense_scored, "tfidf_dense"))
