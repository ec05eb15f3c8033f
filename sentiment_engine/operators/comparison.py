"""Is one model better than another on the same examples, or may the difference be chance?

Differences come with intervals from resampling the examples with replacement.
Accuracy and F1 depend on counts of eight kinds of example only, so whole
resamples are drawn from these counts. The ROC area depends on every score: an
example's share in it is how many examples of the other label it is ranked
right against. Resamples weigh these shares; weights are drawn from a hash of
the example, so they don't depend on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranges import with_totals_before

RESAMPLES = 4000
TAIL = 0.025
ROWS = 512  # examples weighted at once
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))  # chances of at most 0, 1, 2, ... draws
SHARES = "resample int, negatives double, positives double, lost double, won double"


def paired_examples(log: DataFrame, first: str, second: str) -> DataFrame:
    """Examples with exactly one labelled, scored row of each model and one label: ``example_id``, ``label``, ``first``, ``second``."""
    usable = log.filter(F.col("label").isNotNull() & F.col("score").isNotNull() & F.col("model").isin(first, second))
    score = lambda model: F.max(F.when(F.col("model") == model, F.col("score")))
    count = lambda model: F.count_if(F.col("model") == model)
    return (usable.groupBy("example_id").agg(
        score(first).alias("first"), score(second).alias("second"), F.min("label").alias("label"), F.max("label").alias("other"),
        count(first).alias("n1"), count(second).alias("n2"))
        .filter("n1 = 1 and n2 = 1 and label = other").select("example_id", "label", "first", "second"))


def quality(counts: np.ndarray, model: int) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and macro F1 from counts ``[..., label, first prediction, second prediction]``."""
    table = counts.sum(axis=-1 if model == 0 else -2).astype(float)  # [..., label, prediction]
    right = np.stack([table[..., 0, 0], table[..., 1, 1]], -1)
    both = table.sum(-1) + table.sum(-2)
    f1 = np.divide(2 * right, both, out=np.zeros_like(right), where=both > 0)
    return right.sum(-1) / table.sum((-1, -2)), f1.sum(-1) / (both > 0).sum(-1)


def interval(differences: np.ndarray) -> tuple[float, float]:
    """Values that at most TAIL of the resampled differences lie below, or above."""
    low, high = (float(sign * np.quantile(sign * differences, TAIL, method="inverted_cdf")) for sign in (1, -1))
    return low, high


def ranked_shares(examples: DataFrame) -> DataFrame:
    """For each example and model, the share of the other label's examples that it is ranked right against, ties half."""
    one = lambda name: F.struct(F.lit(name).alias("model"), F.col(name).alias("score"))
    scores = examples.select("label", F.inline(F.array(one("first"), one("second"))))
    counts = scores.groupBy("model", "score").agg(F.count_if(F.col("label") == 0).alias("negatives"), F.count_if(F.col("label") == 1).alias("positives"))
    totals = examples.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    ranked = with_totals_before(counts, "model", "score", ["negatives", "positives"])
    below = (F.col("negatives_before") + F.col("negatives") / 2) / F.lit(totals[0])
    above = F.lit(1.0) - (F.col("positives_before") + F.col("positives") / 2) / F.lit(totals[1])
    for name in ("first", "second"):
        shares = ranked.filter(F.col("model") == name).select(F.col("score").alias(name), below.alias(f"{name}_below"), above.alias(f"{name}_above"))
        examples = examples.join(shares, name)
    share = lambda name: F.when(F.col("label") == 1, F.col(f"{name}_below")).otherwise(F.col(f"{name}_above"))
    return examples.select("example_id", "label", share("first").alias("first"), share("second").alias("second"))


def weigh_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of weights and weighted differences of shares by label, for every resample."""
    spread = np.arange(RESAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sums = np.zeros((4, RESAMPLES))
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.iloc[at:at + ROWS]
            bits = part["key"].to_numpy().view(np.uint64)[:, None] + spread
            for _ in range(2):
                bits = (bits ^ (bits >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            weights = np.searchsorted(POISSON, (bits >> np.uint64(11)) / 2.0**53, side="right").astype(float)
            positive, gain = part["label"].to_numpy() == 1, part["gain"].to_numpy()
            sums += np.stack([~positive, positive, ~positive * gain, positive * gain]).astype(float) @ weights
    yield pd.DataFrame(dict(zip(("negatives", "positives", "lost", "won"), sums)) | {"resample": np.arange(RESAMPLES)})[
        ["resample", "negatives", "positives", "lost", "won"]]


def compare_models(log: DataFrame, first: str, second: str, seed: int = 42) -> list[tuple]:
    """Rows of metric, both models' values, the difference (second - first) and its 95 % interval.

    Metrics are accuracy, macro F1 (1 if the score is above 0.5) and ROC area.
    With one label only there are no ROC area and no intervals, and without
    examples everything is None.
    """
    examples = paired_examples(log, first, second)
    counts = np.zeros((2, 2, 2), np.int64)
    for r in examples.groupBy("label", (F.col("first") > 0.5).cast("int").alias("a"), (F.col("second") > 0.5).cast("int").alias("b")).count().collect():
        counts[r["label"], r["a"], r["b"]] = r["count"]
    n, names = int(counts.sum()), ("accuracy", "macro_f1")
    if not n:
        return [(name, *[None] * 5) for name in (*names, "roc_auc")]
    labels = counts.sum((1, 2))
    drawn = np.random.default_rng(seed).multinomial(n, counts.ravel() / n, RESAMPLES).reshape(-1, 2, 2, 2)
    drawn = drawn[(drawn.sum((2, 3)) > 0).all(1)]
    rows = []
    for name, a, b, x, y in zip(names, quality(counts, 0), quality(counts, 1), quality(drawn, 0), quality(drawn, 1)):
        low_high = interval(y - x) if labels.all() else (None, None)
        rows.append((name, float(a), float(b), float(b - a), *low_high))
    if not labels.all():
        return [*rows, ("roc_auc", *[None] * 5)]
    shares = ranked_shares(examples).withColumns({"gain": F.col("second") - F.col("first"), "key": F.xxhash64(F.lit(seed), "example_id")}).cache()
    a, b = shares.filter("label = 1").agg(F.avg("first"), F.avg("second")).first()
    sums = (shares.select("key", "label", "gain").mapInPandas(weigh_shares, SHARES).groupBy("resample")
            .agg(*[F.sum(c).alias(c) for c in ("negatives", "positives", "lost", "won")]).filter("negatives > 0 and positives > 0").toPandas())
    shares.unpersist()
    resampled = sums["won"] / sums["positives"] + sums["lost"] / sums["negatives"] - (b - a)
    return [*rows, ("roc_auc", a, b, b - a, *interval(resampled.to_numpy()))]
