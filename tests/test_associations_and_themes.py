"""Typical phrases against hand-counted log-likelihood ratios, and themes against their own law."""

import math
import random
from collections import Counter

import numpy as np

from sentiment_engine.operators import associations, themes

WORDS = ["not", "good", "bad", "lamp", "broke", "late", "price", "great"]


def made_up_reviews(n):
    rng = random.Random(6)
    return [(i, rng.randrange(2) if rng.random() < 0.9 else 1, [rng.choice(WORDS) for _ in range(rng.randrange(9))]) for i in range(n)]


def test_typical_phrases(spark):
    rows = made_up_reviews(150)
    sizes, counts = Counter(label for _, label, _ in rows), Counter()
    for _, label, words in rows:
        counts.update({(label, f"{a} {b}") for a, b in zip(words, words[1:])})
    expected = {0: [], 1: []}
    for phrase in {p for _, p in counts}:
        having = [counts[label, phrase] for label in (0, 1)]
        cells = [(having[label], sum(having) * sizes[label] / len(rows)) for label in (0, 1)]
        cells += [(sizes[label] - having[label], (len(rows) - sum(having)) * sizes[label] / len(rows)) for label in (0, 1)]
        value = 2 * sum(o * math.log(o / e) for o, e in cells if o)
        if having[0] * sizes[1] != having[1] * sizes[0]:
            expected[int(having[1] * sizes[0] > having[0] * sizes[1])].append((-round(value, 9), phrase, *having))
    table = spark.createDataFrame(rows, "id long, label int, words array<string>")
    got = {0: [], 1: []}
    for r in associations.typical_phrases(table, k=7).orderBy("label", "rank").collect():
        assert r["rank"] == len(got[r["label"]]) + 1
        got[r["label"]].append((-round(r["strength"], 9), r["phrase"], r["negative_reviews"], r["positive_reviews"]))
    assert got == {label: sorted(found)[:7] for label, found in expected.items()}
    assert associations.typical_phrases(table.filter("label = 1")).count() == 0
    assert associations.typical_phrases(table.limit(0)).count() == 0


def test_themes_have_their_nearest_texts(spark):
    rows = [(i, " ".join(words)) for i, _, words in made_up_reviews(400)] + [(900, "12 !"), (901, "the and of")]
    table = spark.createDataFrame(rows, "id long, text string")
    found = themes.find_themes(table, k=5).toPandas().set_index("id")
    vectors = {r["id"]: r["vector"].toArray() for r in themes.unit_vectors(table).collect()}
    zero = {i for i, v in vectors.items() if not v.any()}
    assert {900, 901} <= zero and set(found.index[found["theme"].isna()]) == zero == set(found.index[found["distance"].isna()])
    ids = [i for i in vectors if i not in zero]
    matrix, theme = np.array([vectors[i] for i in ids]), found.loc[ids, "theme"].to_numpy().astype(int)
    assert set(theme) == set(range(5))
    means = np.array([matrix[theme == k].mean(0) for k in range(5)])
    distances = np.linalg.norm(matrix[:, None] - means, axis=2)
    own = distances[np.arange(len(ids)), theme]
    assert np.allclose(own, found.loc[ids, "distance"], atol=1e-9)
    assert (distances.min(1) < own - 1e-9).mean() <= 0.01
    words = associations.typical_words(themes.find_themes(table, k=5).filter("theme is not null"), "theme", 3)
    assert {r["rank"] for r in words.collect()} == {1, 2, 3}


def test_fewer_texts_than_themes(spark):
    table = spark.createDataFrame([(1, "lamp broke"), (2, "lamp broke"), (3, "late price"), (4, "great")], "id long, text string")
    found = {r["id"]: (r["theme"], r["distance"]) for r in themes.find_themes(table, k=10).collect()}
    assert found[1] == found[2] and len({t for t, _ in found.values()}) == 3
    assert all(d < 1e-6 for _, d in found.values())
    assert themes.find_themes(table.filter("id = 4"), k=10).first()["theme"] is None  # a word of every text weighs nothing
    assert themes.find_themes(table.limit(0)).count() == 0
