"""The manifest against trees built one node at a time, on small made-up documents."""

import hashlib
import random

from sentiment_engine.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, tree string, node int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text):
    values = [None if v is None else str(v) for v in (*doc[:4], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def grow(nodes):
    """Root and, for each node, the digests left and right of its path, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 16 * 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        at = [i // 16 for i in at]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((d for d in docs if d[1] == source), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d, d[4])))
        trees.append((own, *grow([leaf(d, d[4]) for d in own])))
    root, above = grow([t[1] for t in trees])
    for (own, subroot, paths), rest in zip(trees, above):
        for doc, path in zip(own, paths):
            folded = leaf(doc, doc[5])
            for left, right in path + rest:
                folded = digest(left, folded, right)
            yield doc[0], leaf(doc, doc[4]), subroot, root, digest(*[a + b for a, b in path + rest]), folded, folded == root


def test_proofs_equal_trees_built_by_hand(spark):
    rng = random.Random(8)
    texts = [None, "", "Été", "A b", "long " * 50_000]
    docs = []
    for source, ids in [("big", range(600)), ("one", [5]), ("", range(17)), (None, range(16)), ("é", [-2**63, -70, -1, 0, 63, 64, 2**40, 2**63 - 1]),
                        ("again", [1, 2, 2, 2, 3, None, None, 9]), *[(f"s{i}", [i]) for i in range(30)]]:
        for i in ids:
            text = rng.choice(texts)
            arrived = text if rng.random() < 0.8 else rng.choice(texts)
            docs.append((i, source, rng.choice([None, "fr"]), rng.choice([None, 7]), text, arrived, "x", 1))
    docs.append(docs[3])
    table = spark.createDataFrame(rng.sample(docs, len(docs)), SCHEMA).repartition(4)
    key = lambda r: tuple(map(str, r))
    got = sorted((tuple(r) for r in prove_documents(table, "arrived").collect()), key=key)
    assert got == sorted(expected(docs), key=key)
    assert 0 < sum(r[-1] for r in got) < len(got)
    assert all(r["verified"] for r in prove_documents(table).collect())


def test_no_documents_and_one(spark):
    one = [(1, None, None, None, None, None, None, None)]
    assert prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = prove_documents(spark.createDataFrame(one, SCHEMA)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == digest()
