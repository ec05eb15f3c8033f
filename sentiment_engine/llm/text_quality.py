"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole has a label. A small
network encodes every passage, gated attention learns which passages matter,
and the weighted mean of the encodings gives the document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.words import BETWEEN_SPACES, hash_words, small_batches

PASSAGE_WORDS = 100
EXAMPLES = 4000  # labelled documents, about, that the network is fitted on
HIDDEN, EPOCHS, RATE = 16, 300, 0.02

# Classes of bytes whose shares describe a passage.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"|", b"#$%&*+=<>@\\^_~{}[]", b"\n", b"\"'()-/", bytes(range(128, 256))]
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _i, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _i
FEATURES = len(CLASSES) + 1 + 5


def describe_passages(text: str | None) -> np.ndarray:
    """One row of features for each PASSAGE_WORDS words; an empty text has one row of zeros.

    They are the shares of byte classes, and of words that repeat a recent
    one, the variety of words, their mean length, and the passage's length.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    word = BETWEEN_SPACES[data]
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    hashes, _ = hash_words(pa.array([text]), BETWEEN_SPACES)
    cuts = np.arange(0, len(starts), PASSAGE_WORDS)
    bounds = np.append(starts[cuts], len(data))
    passage = np.repeat(np.arange(len(cuts)), np.diff(bounds))
    kinds = len(CLASSES) + 1
    shares = np.bincount(passage * kinds + CLASS_OF[data[bounds[0]:]], minlength=len(cuts) * kinds).reshape(-1, kinds)
    size, words = np.diff(bounds), np.diff(np.append(cuts, len(starts)))
    repeats = [np.concatenate([np.zeros(lag, bool), hashes[lag:] == hashes[:-lag]])[:len(hashes)] for lag in (1, 2)]
    own = np.arange(len(hashes)) // PASSAGE_WORDS
    order = np.lexsort([hashes, own])
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (own[order][1:] != own[order][:-1])
    return np.column_stack([shares / size[:, None], *[np.add.reduceat(r, cuts) / words for r in repeats],
                            np.add.reduceat(fresh, cuts) / words, np.minimum(size / words, 40) / 10, np.log1p(words) / 5]).astype(np.float32)


class PassageAttention:
    """Encodes passages, weighs them by gated attention and scores the weighted mean."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.center, self.spread = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"encode": draw(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN), "look": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
                        "attend": draw(HIDDEN, 1), "score": draw(HIDDEN, 1), "bias": np.zeros(1)}

    def forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``first`` holds each document's first passage."""
        w, x = self.weights, (passages - self.center) / self.spread
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (look * gate @ w["attend"])[:, 0]
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        attention = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
        attention /= np.add.reduceat(attention, first)[bag]
        mean = np.add.reduceat(attention[:, None] * h, first)
        return {"x": x, "h": h, "look": look, "gate": gate, "bag": bag, "attention": attention, "mean": mean,
                "p": 1 / (1 + np.exp(-(mean @ w["score"] + w["bias"])[:, 0]))}

    def gradients(self, f: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, error = self.weights, ((f["p"] - labels) / len(labels))[:, None]
        mean = (error @ w["score"].T)[f["bag"]]
        a = f["attention"][:, None]
        through = (mean * f["h"]).sum(1, keepdims=True)
        raw = a * (through - np.add.reduceat(a * through, first)[f["bag"]])
        gated = raw @ w["attend"].T
        look, gate = gated * f["gate"] * (1 - f["look"] ** 2), gated * f["look"] * f["gate"] * (1 - f["gate"])
        h = (a * mean + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ h, "shift": h.sum(0), "look": f["h"].T @ look, "gate": f["h"].T @ gate,
                "attend": (f["look"] * f["gate"]).T @ raw, "score": f["mean"].T @ error, "bias": error.sum(0)}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray) -> PassageAttention:
        """Adam over all examples at once."""
        passages, first = np.vstack(documents), np.cumsum([0, *map(len, documents[:-1])])
        self.center, self.spread = passages.mean(0), passages.std(0) + 1e-3
        m, v = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, EPOCHS + 1):
            for k, g in self.gradients(self.forward(passages, first), first, labels).items():
                g = g + 1e-4 * self.weights[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                self.weights[k] -= RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, texts: list[str | None]) -> np.ndarray:
        documents = [describe_passages(t) for t in texts]
        return self.forward(np.vstack(documents), np.cumsum([0, *map(len, documents[:-1])]))["p"]


def fit_quality(docs: DataFrame, labels: DataFrame) -> PassageAttention:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    About EXAMPLES labelled documents are used, chosen by a hash of their id.
    Documents with several labels count by their mean. Without any label every
    text scores 0.5.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").cast("double").alias("quality"))
    share = min(1.0, EXAMPLES / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * EXAMPLES)

    def describe(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(
                [describe_passages(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())], ["quality", "passages"])

    # The drawn labels are at most 2 * EXAMPLES rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text").limit(4 * EXAMPLES)
    found = sorted((r["passages"], r["quality"]) for r in rows.mapInArrow(describe, "quality double, passages binary").toLocalIterator())
    model = PassageAttention()
    if not found:
        model.weights["score"][:] = 0
        return model
    return model.fit([np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p, _ in found], np.array([q for _, q in found]))


def score_quality(docs: DataFrame, model: PassageAttention) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1) added or replaced; empty and null texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wide = docs.withColumn("quality_score", F.lit(None).cast("double"))

    def score(batches):
        for batch in small_batches(batches):
            new = pa.array(shared.value.predict(batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([new if c == "quality_score" else batch[c] for c in batch.schema.names], batch.schema.names)

    return wide.mapInArrow(score, wide.schema)
