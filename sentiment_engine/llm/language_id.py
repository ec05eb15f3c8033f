"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter triples. Each language's examples
are clustered, so a language may have several typical forms, and a text gets
the language of the most similar centroid. Texts unlike every centroid are
flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.words import small_batches

SIZE = 4096  # hashed triples
CENTROIDS = 4  # per language
EXAMPLES = 300  # texts per language, about, that the centroids start from before all texts move them
ROUNDS = 10  # passes over all texts at most
SCALE = 1 << 24  # vectors are added up as whole numbers, so that sums don't depend on their order
UNKNOWN = "und"

# Bytes of words: ASCII letters and everything beyond ASCII; the rest separates words.
LETTERS = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint8)


def triple_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Counts of hashed letter triples of each text, with word ends."""
    for text in texts:
        data = LETTERS[np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)].astype(np.uint32)
        a, b, c = data[:-2], data[1:-1], data[2:]
        grams = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        yield np.bincount(grams[b != 32], minlength=SIZE)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from points far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.array([vectors[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


class LanguageModel:
    """Weights of the triples, centroids and their languages, and the similarity below which a text is rejected."""

    def __init__(self, weights: np.ndarray, languages: list[str], centroids: np.ndarray, limit: float):
        self.weights, self.languages, self.centroids, self.limit = weights, languages, centroids, limit

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.sqrt(counts, dtype=np.float32) * self.weights)

    def nearest_own(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Vectors of the texts, each one's nearest centroid of its own language, and how similar that is."""
        languages = np.array(self.languages, object)
        for start in range(0, batch.num_rows, 500):  # bounds the matrix of vectors
            part = batch.slice(start, 500)
            own = np.array(part["lang"].to_pylist(), object)[:, None] == languages
            vectors = self.vectors(np.array(list(triple_counts(part["text"].to_pylist())), np.float32))[own.any(1)]
            similar = np.where(own[own.any(1)], vectors @ self.centroids.T, -1)
            yield vectors, similar.argmax(1), similar.max(1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, similarity and rejection of each text."""
        counts = np.array(list(triple_counts(texts)), np.float32).reshape(-1, SIZE)
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        similar = self.vectors(counts) @ self.centroids.T
        best = similar.argmax(1)
        out = []
        for text, i, row in zip(texts, best, similar):
            known = any(map(str.isalpha, text or ""))
            score = float(min(1.0, max(0.0, row[i]))) if known else 0.0
            out.append((self.languages[i] if known else UNKNOWN, score, not known or score < self.limit))
        return out


def move_centroids(docs: DataFrame, model: LanguageModel) -> np.ndarray:
    """Each centroid's new place: the mean direction of the texts of its language that are nearest to it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in small_batches(batches):
            for vectors, nearest, _ in shared.value.nearest_own(batch):
                for i in np.unique(nearest).tolist():
                    sums[i] = sums.get(i, 0) + np.rint(vectors[nearest == i] * SCALE).astype(np.int64).sum(0)
        for i, total in sums.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), i)), pa.array(gram), pa.array(total[gram])], ["centroid", "gram", "total"])

    sums = docs.mapInArrow(add_up, "centroid long, gram long, total long").groupBy("centroid", "gram").agg(F.sum("total").alias("total"))
    moved = model.centroids.copy()
    totals = sums.toArrow()  # one number for each of the model's own, fetched at once: an iterator runs a job for each partition
    centroid, gram, total = (totals[c].to_numpy() for c in ("centroid", "gram", "total"))
    added = np.zeros(moved.shape)
    added[centroid, gram] = total
    reached = np.unique(centroid)
    moved[reached] = unit(added[reached])
    shared.unpersist()
    return moved


def rejection_limit(docs: DataFrame, model: LanguageModel) -> float:
    """A quarter of the similarity that all but a thousandth of the texts have.

    Texts of a few words resemble little, so only texts far below all others are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compare(batches):
        for batch in small_batches(batches):
            for _, _, similar in shared.value.nearest_own(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.floor(similar * 10_000).astype(np.int64))], ["similar"])

    counts = sorted(docs.mapInArrow(compare, "similar long").groupBy("similar").count().collect())  # at most 20,001 rows
    reached = np.cumsum([r["count"] for r in counts])
    return counts[int(np.searchsorted(reached, 0.001 * reached[-1]))]["similar"] / 10_000 / 4


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` (``text``, ``lang``) that have a language and a letter in their text.

    The triples' document frequencies, the centroids and the limit of rejection
    cover all these rows. The centroids start from about EXAMPLES different texts
    of each language, chosen by a hash of the text; then all texts move them
    until they rest. Without rows the model knows no language.
    """
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")

    def frequencies(batches):
        total, seen = 0, np.zeros(SIZE, np.int64)
        for batch in batches:
            for counts in triple_counts(batch["text"].to_pylist()):
                seen += counts > 0
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(np.append(seen, total))], ["gram", "n"])

    frequency = np.zeros(SIZE + 1)
    for r in docs.select("text").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        frequency[r["gram"]] = r["n"]  # SIZE + 1 rows
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32) + 0.1

    # A third more are drawn than wanted, so that chance rarely leaves too few.
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    drawn = (docs.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 62)) < 1.3 * EXAMPLES / F.col("n") * (1 << 62))
             .select("lang", "text").distinct())
    model = LanguageModel(weights, [], np.zeros((0, SIZE), np.float32), 1.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(
                [c.astype(np.float32).tobytes() for c in triple_counts(batch["text"].to_pylist())], pa.binary())], ["lang", "counts"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        vectors = shared.value.vectors(np.array([np.frombuffer(c, np.float32) for c in sorted(group["counts"])]))
        own = cluster(vectors, CENTROIDS).astype(np.float32)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "centroids": [own.tobytes()]})

    fitted = drawn.mapInArrow(describe, "lang string, counts binary").groupBy("lang").applyInPandas(fit, "lang string, centroids binary")
    found = sorted(fitted.collect(), key=lambda r: r["lang"])  # the model itself
    if not found:
        return model
    centroids = [np.frombuffer(r["centroids"], np.float32).reshape(-1, SIZE) for r in found]
    model = LanguageModel(weights, [r["lang"] for r, own in zip(found, centroids) for _ in own], np.vstack(centroids), 1.0)
    for _ in range(ROUNDS):
        before, model.centroids = model.centroids, move_centroids(docs, model)
        if (before * model.centroids).sum(1).min() > 1 - 1e-5:
            break
    model.limit = rejection_limit(docs, model)
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_rejected`` added or replaced.

    Texts without a letter, empty and null ones get ``und`` and are rejected.
    Others always get a learned language; far ones are flagged as rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": ("string", pa.string()), "lang_score": ("double", pa.float64()), "lang_rejected": ("boolean", pa.bool_())}
    wide = docs.withColumns({name: F.lit(None).cast(kind) for name, (kind, _) in added.items()})

    def predict(batches):
        for batch in small_batches(batches):
            found = []
            for start in range(0, batch.num_rows, 500):  # bounds the matrix of vectors
                found += shared.value.predict(batch["text"].slice(start, 500).to_pylist())
            new = {name: pa.array(column, kind) for (name, (_, kind)), column in zip(added.items(), zip(*found))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)

    return wide.mapInArrow(predict, wide.schema)


def fold(key: Column, parts: int) -> Column:
    """A stable fold number of a row by its key; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % parts, F.lit(0))
