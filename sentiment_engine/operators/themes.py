"""Groups texts into themes: k-means on TF-IDF vectors of length 1.

The themes start at random texts. (Spark ML's ``KMeans`` prefers outliers as
starts, which in texts of few shared words stay alone, and fails if there are
fewer texts than themes.) Each pass places every text with the nearest theme
and moves the themes to the means of their texts, until hardly a text changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.draws import draw_hash
from ..functions.hashing import sparse_parts
from ..functions.text import clean_text, remove_stop_words, split_words
from ..session import stored

BUCKETS = 1000
BLOCK = 2048  # vectors written out in full at once
MOVING = 0.002  # share of texts that may still be nearer to another theme
FAR_AWAY = 1e6  # place of a centre that has no texts


def unit_vectors(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``vector``: TF-IDF over ``texts``, scaled to length 1, and all zeros where nothing weighs."""
    words = texts.withColumn("__words", remove_stop_words(split_words(clean_text("text"))))
    stages = [HashingTF(inputCol="__words", outputCol="__tf", numFeatures=buckets), IDF(inputCol="__tf", outputCol="__tfidf"),
              Normalizer(inputCol="__tfidf", outputCol="vector")]
    return Pipeline(stages=stages).fit(words).transform(words).drop("__words", "__tf", "__tfidf")


def written_out(row: Row) -> np.ndarray:
    vector = np.zeros(BUCKETS)
    vector[row["indices"]] = row["weights"]
    return vector


def place(centres: np.ndarray, means: np.ndarray) -> Column:
    """The nearest of ``centres`` (``theme``), the same among ``means`` (``next``), and the ``distance`` to the theme's mean."""
    @F.arrow_udf("struct<theme:int,next:int,distance:double>")
    def assign(indices: pa.Array, weights: pa.Array) -> pa.Array:
        offsets = indices.offsets.to_numpy()
        buckets, values = indices.values.to_numpy(zero_copy_only=False), weights.values.to_numpy(zero_copy_only=False)
        out = [np.empty(len(indices), kind) for kind in (np.int32, np.int32, np.float64)]
        for at in range(0, len(indices), BLOCK):
            ends = offsets[at:at + BLOCK + 1]
            rows = np.zeros((len(ends) - 1, centres.shape[1]))
            rows[np.repeat(np.arange(len(rows)), np.diff(ends)), buckets[ends[0]:ends[-1]]] = values[ends[0]:ends[-1]]
            squares = [(rows ** 2).sum(1)[:, None] - 2 * rows @ c.T + (c ** 2).sum(1) for c in (centres, means)]
            theme = squares[0].argmin(1)
            own = np.sqrt(((rows - means[theme]) ** 2).sum(1))
            for column, found in zip(out, (theme, squares[1].argmin(1), own)):
                column[at:at + BLOCK] = found
        return pa.StructArray.from_arrays([pa.array(c) for c in out], ["theme", "next", "distance"])

    return assign("indices", "weights")


def find_themes(texts: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """``texts`` with ``theme`` (0 to k-1) and ``distance`` from the theme's mean vector, both null without weights.

    ``texts`` needs ``text``. Every theme has texts unless there are fewer
    different vectors than themes. Only k mean vectors reach the driver.
    """
    no_theme = {"theme": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
    if texts.isEmpty():
        return texts.withColumns(no_theme)
    indices, weights = sparse_parts("vector")
    rows = stored(unit_vectors(texts).select("*", indices.alias("indices"), weights.alias("weights")), "theme-vectors")
    weighty = F.exists("weights", lambda w: w != 0)
    vectors = rows.filter(weighty)
    total = vectors.count()
    if not total:
        return rows.drop("vector", "indices", "weights").withColumns(no_theme)
    centres = np.full((k, BUCKETS), FAR_AWAY)
    different = vectors.groupBy(draw_hash(seed, "themes", F.col("indices"), F.col("weights")).alias("draw"))
    for i, r in enumerate(different.agg(F.first("indices").alias("indices"), F.first("weights").alias("weights")).orderBy("draw").limit(k).collect()):
        centres[i] = written_out(r)
    means, settled = centres, False
    while True:
        placed = vectors.select("indices", "weights", place(centres, means).alias("at"))
        entry = F.posexplode(F.arrays_zip("indices", "weights")).alias("n", "entry")
        sums = (placed.select("at", entry).groupBy(F.col("at.next").alias("theme"), F.col("entry.indices").alias("bucket"))
                .agg(F.sum("entry.weights").alias("sum"), F.count_if(F.col("n") == 0).alias("texts"),
                     F.count_if((F.col("n") == 0) & (F.col("at.theme") != F.col("at.next"))).alias("moved")).collect())
        if settled and sum(r["moved"] for r in sums) <= MOVING * total:
            break
        counts, after = np.zeros(k), np.zeros((k, BUCKETS))
        for r in sums:
            counts[r["theme"]] += r["texts"]
            after[r["theme"], r["bucket"]] = r["sum"]
        centres, settled = means, True
        means = np.where(counts[:, None] > 0, after / np.maximum(counts, 1)[:, None], FAR_AWAY)
        if (counts == 0).any():
            # An empty theme starts again at the text that fits its own theme worst.
            farthest = vectors.select("indices", "weights", place(centres, means).alias("at")).orderBy(F.desc("at.distance")).first()
            if farthest["at"]["distance"] > 1e-6:
                means = means.copy()
                means[np.flatnonzero(counts == 0)[0]] = written_out(farthest)
                settled = False
                centres = means
    at = F.when(weighty, place(centres, means))
    return rows.withColumn("at", at).select(*texts.columns, F.col("at.theme").alias("theme"), F.col("at.distance").alias("distance"))
