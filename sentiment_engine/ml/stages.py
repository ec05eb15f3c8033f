"""Spark ML pipeline stages for the two classifiers.

* ``ReviewTextFeatures``: clean text, tokens and filtered tokens (TF-IDF path)
  or cleaned words (sequence path), all as built-in column expressions.
* ``VocabularyEncoder`` / ``VocabularyModel``: fit the bounded word-to-id
  vocabulary and encode words as fixed-length id sequences.
* ``NeuralClassifier`` / ``NeuralClassifierModel``: the feed-forward or LSTM
  network trained by model averaging, scored by a pandas UDF.

All are persistable inside a ``PipelineModel`` next to Spark's own stages, so
one saved pipeline carries every fitted step from raw text to score. Fitted
tables (vocabulary, weights) are written as Parquet on the same file system.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.text import clean_text, remove_stop_words, split_words, tokenize
from ..operators import vocabulary as vc
from .training import NetSpec, TrainResult, fit_by_averaging, score_column


class ReviewTextFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``clean_text`` and either ``tokens``/``filtered`` or ``words``."""

    inputCol = Param(Params._dummy(), "inputCol", "raw text column", TypeConverters.toString)
    path = Param(Params._dummy(), "path", "'tfidf' or 'sequence'", TypeConverters.toString)

    def __init__(self, inputCol: str = "text", path: str = "tfidf"):
        super().__init__()
        self._setDefault(inputCol="text", path="tfidf")
        self._set(inputCol=inputCol, path=path)

    def _transform(self, df: DataFrame) -> DataFrame:
        text = self.getOrDefault(self.inputCol)
        out = df.withColumn("clean_text", clean_text(text))
        if self.getOrDefault(self.path) == "tfidf":
            return (out.withColumn("tokens", tokenize("clean_text"))
                    .withColumn("filtered", remove_stop_words("tokens")))
        return out.withColumn("words", split_words("clean_text"))


class _HasIO(Params):
    inputCol = Param(Params._dummy(), "inputCol", "input column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)
    maxWords = Param(Params._dummy(), "maxWords", "vocabulary size incl. padding and unknown",
                     TypeConverters.toInt)
    length = Param(Params._dummy(), "length", "sequence length", TypeConverters.toInt)
    orderCols = Param(Params._dummy(), "orderCols", "columns ordering first appearance",
                      TypeConverters.toListString)


class VocabularyEncoder(Estimator, _HasIO, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the vocabulary of the ``maxWords - 2`` most frequent words."""

    def __init__(self, inputCol: str = "words", outputCol: str = "ids", maxWords: int = vc.DEFAULT_MAX_WORDS,
                 length: int = vc.DEFAULT_LENGTH, orderCols=("line_no",)):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, maxWords=maxWords, length=length, orderCols=list(orderCols))

    def _fit(self, df: DataFrame) -> "VocabularyModel":
        order = self.getOrDefault(self.orderCols)
        counts = vc.word_counts(df, self.getOrDefault(self.inputCol), order)
        flat = counts.select("word", "occurrences",
                             *[F.col("first")[c].alias(f"__first_{i}") for i, c in enumerate(order)],
                             F.col("first.position").alias("__first_pos"))
        first_cols = [f"__first_{i}" for i in range(len(order))] + ["__first_pos"]
        model = VocabularyModel(vc.vocabulary_rows(vc.fit_vocabulary(flat, self.getOrDefault(self.maxWords), first_cols)))
        model._set(**{p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)})
        return model


class VocabularyModel(Model, _HasIO, MLReadable, MLWritable):
    """Encodes word arrays as fixed-length id sequences (0 pad, 1 unknown)."""

    def __init__(self, rows=None):
        super().__init__()
        self.rows = list(rows or [])

    def table(self, spark: SparkSession) -> DataFrame:
        return vc.vocabulary_table(spark, self.rows)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), vc.id_sequence(
            self.getOrDefault(self.inputCol), self.rows, self.getOrDefault(self.length)))

    def write(self) -> MLWriter:
        return _TableWriter(self, "vocabulary", lambda s: self.table(s))

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls, "vocabulary",
                            lambda inst, df: setattr(inst, "rows", [tuple(r) for r in df.collect()]))


class _NetParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "input vector or id array", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    scoreCol = Param(Params._dummy(), "scoreCol", "output probability of class 1", TypeConverters.toString)
    keyCols = Param(Params._dummy(), "keyCols", "columns identifying a row", TypeConverters.toListString)
    spec = Param(Params._dummy(), "spec", "network description (JSON)", TypeConverters.toString)
    passes = Param(Params._dummy(), "passes", "passes over the data", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per Adam step", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam learning rate", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)


class NeuralClassifier(Estimator, _NetParams, DefaultParamsReadable, DefaultParamsWritable):
    """Trains a ``NetSpec`` network; ``evalSets`` add per-pass history."""

    def __init__(self, spec: NetSpec, featuresCol: str = "features", labelCol: str = "label",
                 scoreCol: str = "score", keyCols=("id",), passes: int = 3, batchSize: int = 64,
                 learningRate: float = 0.001, seed: int = 42):
        super().__init__()
        self._set(spec=json.dumps(spec.to_json()), featuresCol=featuresCol, labelCol=labelCol,
                  scoreCol=scoreCol, keyCols=list(keyCols), passes=passes, batchSize=batchSize,
                  learningRate=learningRate, seed=seed)
        self.eval_sets: dict = {}
        self.result: TrainResult | None = None

    def net(self) -> NetSpec:
        return NetSpec.from_json(json.loads(self.getOrDefault(self.spec)))

    def _input(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.featuresCol)
        if isinstance(df.schema[col].dataType, ArrayType):
            return df.withColumn("__x", F.col(col))
        return df.withColumn("__x", vector_to_array(F.col(col), "float32"))

    def _fit(self, df: DataFrame) -> "NeuralClassifierModel":
        label = self.getOrDefault(self.labelCol)
        evals = {name: self._input(t) for name, t in self.eval_sets.items()}
        self.result = fit_by_averaging(
            self._input(df), self.net(), "__x", label, self.getOrDefault(self.keyCols),
            self.getOrDefault(self.passes), self.getOrDefault(self.batchSize),
            self.getOrDefault(self.learningRate), self.getOrDefault(self.seed), eval_sets=evals)
        model = NeuralClassifierModel(self.result.weights)
        model._set(**{p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)})
        return model


class NeuralClassifierModel(Model, _NetParams, MLReadable, MLWritable):
    """Adds the probability of class 1; a null input gives a null score."""

    def __init__(self, weights=None):
        super().__init__()
        self.weights = None if weights is None else np.asarray(weights, dtype=np.float32)

    def net(self) -> NetSpec:
        return NetSpec.from_json(json.loads(self.getOrDefault(self.spec)))

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.featuresCol)
        x = F.col(col) if isinstance(df.schema[col].dataType, ArrayType) else vector_to_array(F.col(col), "float32")
        sc = df.sparkSession.sparkContext
        return df.withColumn(self.getOrDefault(self.scoreCol), score_column(self.net(), self.weights, x, sc))

    def write(self) -> MLWriter:
        return _TableWriter(self, "weights", lambda s: s.createDataFrame(
            [(bytearray(self.weights.tobytes()),)], "w binary"))

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls, "weights", lambda inst, df: setattr(
            inst, "weights", np.frombuffer(bytes(df.collect()[0]["w"]), dtype=np.float32).copy()))


class _TableWriter(MLWriter):
    """Saves params as standard metadata plus one Parquet table."""

    def __init__(self, instance, name, make_table):
        super().__init__()
        self.instance, self.name, self.make_table = instance, name, make_table

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(self.instance, path, spark)
        self.make_table(spark).write.mode("overwrite").parquet(f"{path}/{self.name}")


class _TableReader(MLReader):
    def __init__(self, cls, name, restore):
        super().__init__()
        self.cls, self.name, self.restore = cls, name, restore

    def load(self, path: str):
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        instance = self.cls()
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        self.restore(instance, spark.read.parquet(f"{path}/{self.name}"))
        return instance
