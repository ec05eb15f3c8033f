"""Vector search against comparing everything, on small made-up vectors."""

import random

import numpy as np

from sentiment_engine.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, vector int"


def made_up_vectors():
    """Clusters, copies, different lengths of vector, repeated rows, and vectors that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12))
    rows = [(i, (centres[i % 5] + rng.normal(size=12) * rng.uniform(0.2, 2)).astype(np.float32).tolist()) for i in range(700)]
    rows[7] = (7, (centres[2] * 4).astype(np.float32).tolist())
    rows += [(1000 + i, rows[7][1]) for i in range(60)]
    rows += [(2000, [3.0, 1.0]), (2001, [3.0, 1.0, 0.0]), rows[7], rows[20]]
    out = [(3000, None), (3001, []), (3002, [0.0] * 12), (3003, [1.0, None]), (3004, [float("nan")]), (3005, [float("inf"), 1.0]), (None, [1.0] * 12)]
    return rows, out


def brute_force(rows, query_id, vector, n):
    pad = lambda v: np.pad(np.array(v, np.float64), (0, 12 - len(v)))
    found = {i: float(pad(v) @ pad(vector)) for i, v in rows if i != query_id}
    return sorted(found.items(), key=lambda x: (-round(x[1], 9), x[0]))[:n]


def test_finds_the_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 250)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 40)
    rows, out = made_up_vectors()
    mixed = rows + out
    random.Random(1).shuffle(mixed)
    table = spark.createDataFrame([(*r, "x", 1) for r in mixed], SCHEMA)
    wanted = {i: v for i, v in rows if i % 10 == 0 or i == 7}
    answers = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 10 = 0 or vec_id = 7"), n=9).orderBy("query_id", "rank").collect():
        answers.setdefault(r["query_id"], []).append((r["vec_id"], r["score"], r["rank"]))
    assert answers.keys() == wanted.keys()
    hits = 0
    for query_id, vector in wanted.items():
        true, got = brute_force(rows, query_id, vector, 9), answers[query_id]
        assert [g[2] for g in got] == list(range(1, 10))
        hits += len({i for i, _ in true} & {i for i, *_ in got})
        scores = dict(brute_force(rows, query_id, vector, len(rows)))
        assert all(abs(scores[i] - score) < 1e-9 for i, score, _ in got)
    assert hits >= 0.98 * 9 * len(wanted)
    # Of many equal vectors those with the smallest ids are found.
    assert [i for i, *_ in answers[1000]] == [7, *range(1001, 1009)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "", 0), (2, [0.5, 0.5], "", 0), (3, [0.0, 2.0], "", 0)], SCHEMA)
    got = neighbours.nearest(table, table.filter("vec_id = 2"), n=20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, 1.0), (1, 0.5)]
    assert neighbours.nearest(table.limit(0), table).count() == 0
    assert neighbours.nearest(table, table.limit(0)).count() == 0
    assert neighbours.nearest(table.filter("vec_id = 1"), table.filter("vec_id = 1")).count() == 0


def test_every_vector_can_be_reached():
    links = np.array([[1, -1], [0, -1], [3, -1], [2, -1], [4, -1]])
    assert neighbours.unreached(links, np.array([0])).tolist() == [2, 4]
