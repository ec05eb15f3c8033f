"""Corpus operators against brute force, round trips and held-out accuracy on small made-up rows."""

import gc
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentiment_engine.llm import (benchmark_leaks, chat, exact_copies, language_id, licenses, near_copies, packing,
                                  personal_data, text_quality)
from sentiment_engine.llm.components import connected_components

random.seed(4)
PLAIN = " ".join(random.choice(["river", "stone", "cloud", "tree", "bird", "lamp", "road"]) + str(i % 7) for i in range(300))
SCHEMA = "doc_id long, text string, row int, size string, lang string"
# Made-up texts: nulls, blanks, repeated rows, near copies, a long one, personal data and licenses.
ODD = [None, "", " \n", "a", "A  b c", "ab\tc", PLAIN, PLAIN, PLAIN.replace("stone1", "gravel", 1), PLAIN * 40,
       "mail a.b@c.example or 10.0.0.1, +1 (555) 010-9999, card 4111 1111 1111 1111, bad 999.1.1.1 é",
       "Released under the MIT License. GNU Lesser General Public License, version 3, SPDX-License-Identifier: Apache-2.0"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored, as row numbers need tables that read the same each time; some columns share names with working ones."""
    path = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, text, 1, "x", None) for i, text in enumerate(ODD)] + [(3, "a", 1, "x", None), (None, "a", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_personal_data(docs, nothing):
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    text = ODD[10]
    kinds = [(s["kind"], text[s["start"]:s["end"]]) for s in found[10]["base"]]
    assert kinds == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(not r["base"] and not r["spans"] for i, r in found.items() if i != 10)
    spans = personal_data.find_personal_data(docs.filter("doc_id = 10"))
    clean = spans.select(personal_data.redact(F.lit(text), F.col("spans"))).first()[0]
    assert "@" not in clean and clean.startswith("mail [email] or [ip], [phone], card [card]") and clean.endswith("é")
    assert personal_data.find_personal_data(nothing).count() == 0


def test_loose_phone_numbers_need_context(spark):
    rows = [(1, "call me on my mobile 555 201 7788 today"), (2, "order no 555 201 7788 shipped")]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s["kind"] for s in found[1]] == ["phone"] and not found[2]


def test_licenses(docs, nothing):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    row = found[11]
    assert (row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (1, 1, 1, "mit")
    assert row["labels"] == "apache-2,lgpl-3,mit" and row["score"] == 1.0  # not also the GPL
    assert (found[0]["n_words"], found[0]["labels"], found[0]["score"], found[0]["first_word"]) == (0, "", 0.0, None)
    assert len(licenses.rule_table()) > 200 and licenses.scan_licenses(nothing).count() == 0


def test_wrapped_license_notices(spark):
    texts = ["under the terms of the GNU General\nPublic License, version 3", "Creative\n  Commons Attribution 4.0"]
    wrapped, plain = ([r["labels"] for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(t)), "doc_id long, text string")).collect()]
                      for t in (texts, [" ".join(t.split()) for t in texts]))
    assert wrapped == plain and all(plain)


def test_exact_copies(docs, nothing):
    rows = exact_copies.group_copies(docs).collect()
    texts = dict(enumerate(ODD)) | {None: "a"}
    key = lambda r: re.sub(r"[\x20\x09-\x0D]", "", texts[r["doc_id"]] or "")
    for r in rows:
        same = [o for o in rows if key(o) == key(r)]
        best = min(same, key=lambda o: (-len(texts[o["doc_id"]] or ""), o["doc_id"] is None, o["doc_id"] or 0))
        assert (r["group_size"], r["keep_id"]) == (len(same), best["doc_id"])
        assert sum(o["kept"] for o in same) == 1 and r["text_sha256"] == hashlib.sha256(key(r).encode()).hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({key(r) for r in rows})
    assert exact_copies.group_copies(nothing).count() == 0
    store = exact_copies.chunk_store(docs.filter("doc_id = 9")).collect()
    recipe = docs.filter("doc_id = 9").select(exact_copies.recipe(exact_copies.squeeze(F.col("text")))).first()[0]
    assert "".join({bytes(r["digest"]): r["chunk"] for r in store}[bytes(d)] for d in recipe) == ODD[9].replace(" ", "")


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, tmp_path, n, percent):
    texts = []
    for i in range(30):
        words = [random.choice("abcdefghij") + str(random.randrange(9)) for _ in range(random.choice([2, 8, 40, 200]))]
        for _ in range(random.randrange(5)):
            texts.append(" ".join(words))
            words[random.randrange(len(words))] = "changed"
    texts += [None, "", " "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = near_copies.link_documents(spark.read.parquet(str(tmp_path / "t")), n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_of_odd_rows(docs, nothing):
    kept = near_copies.keep_one_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.select("doc_id").collect())
    assert ids == [0, 1, 2, 3, 4, 5, 6, 10, 11]  # a repeated text has the n-grams of the text itself
    assert near_copies.link_documents(nothing).count() == 0


def test_near_copies_with_null_and_equal_ids(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("sea", "hill", "moor", "lake")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " end"), (7, texts[2]), (7, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    kept = [r["text"].split()[0] for r in near_copies.keep_one_each(spark.read.parquet(str(tmp_path / "t"))).collect()]
    assert sorted(kept) == ["hill0", "lake0", "moor0", "sea0"]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r["node"], r["component"]) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_leaks_match_brute_force():
    for _ in range(500):
        draw = lambda size: [random.choice([b"a", b"b", b"c"]) for _ in range(size)]
        items = [(str(i), draw(random.choice([0, 2, 4, 9, 15]))) for i in range(3)]
        words = draw(40)
        hit, names = set(), set()
        for name, item in items:
            size = min(5, len(item))
            for i in range(len(words) - size + 1 if size else 0):
                if any(words[i:i + size] == item[j:j + size] for j in range(len(item) - size + 1)):
                    hit |= set(range(i, i + size))
                    names.add(name)
        runs, found = benchmark_leaks.ItemAutomaton(items, 5).scan(words)
        assert ({i for a, b in runs for i in range(a, b)}, found) == (hit, names)


def test_leaks_are_removed(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(PLAIN.split()[20:35]).upper()), (2, None), (None, "!")], "item_id long, text string")
    marked = {r["doc_id"]: r for r in benchmark_leaks.mark_leaks(docs, items).filter("size(leak_runs) > 0").collect()}
    assert set(marked) == {6, 7, 8, 9} and marked[6]["leak_items"] == ["1"]
    assert benchmark_leaks.remove_leaks(docs, items).count() == docs.count() - 4
    cut = benchmark_leaks.remove_leaks(docs, items, max_share=0.5).filter("doc_id = 6").first()["text"]
    run = marked[6]["leak_runs"][0]
    assert cut.split() == PLAIN.split()[:run["start"]] + PLAIN.split()[run["end"]:]
    assert benchmark_leaks.mark_leaks(nothing, items).count() == 0 and benchmark_leaks.mark_leaks(docs, nothing.withColumnRenamed("doc_id", "item_id")).count() == docs.count()


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", "don't  we'll ", "a<|endoftext|>b", "é\r\n\n x9٣", "日本 \x1c"] + ["".join(random.choice(" \n\tab9.,é'|<") for _ in range(20)) for _ in range(300)]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = packing.DocumentEncoder(folder).encode(texts)
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing(docs, nothing):
    rows = packing.pack_documents(docs, capacity=64, with_ids=True).collect()
    assert {r["row"] for r in rows} and len({r["row"] for r in rows}) == docs.count()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = [0, *[a + b for a, b in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 64 * 1.02 + 1
    parts = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == 9)
    assert all(length == 64 for piece, _, length in parts if piece) and all(a[1] + a[2] == b[1] for a, b in zip(parts, parts[1:]))
    assert packing.pack_documents(nothing).count() == 0


def test_workers_keep_no_token_encoder(spark, docs):
    packing.pack_documents(docs).count()

    def count_encoders(batches):
        for batch in batches:
            kept = sum(type(o).__name__ == "DocumentEncoder" for o in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([kept], pa.int64())], ["kept"])

    assert spark.range(0, 64, 1, 16).mapInArrow(count_encoders, "kept long").agg(F.sum("kept")).first()[0] == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate the markup.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b<|"), (1, 2, "us\ner\\", None), (None, 0, None, "é"),
             (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(table)).collect()}
    for conv_id in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv_id]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv_id]["n_turns"], found[conv_id]["loss_chars"], found[conv_id]["loss_sha256"]) == (
            len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(table.filter("false")).count() == 0


def test_language(spark, docs, nothing, data_dir):
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(real.filter(~held_out))
    rows = language_id.predict_language(real.filter(held_out), model)
    assert rows.filter("lang_pred = lang").count() > 0.97 * rows.filter("lang is not null").count() and rows.filter("lang_rejected").count() == 0
    odd = {r["doc_id"]: r for r in language_id.predict_language(docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and odd[6]["lang_pred"] != "und"
    unlearned = language_id.predict_language(docs, language_id.fit_languages(nothing))
    assert unlearned.filter("lang_pred = 'und'").count() == docs.count()


def test_languages_with_null_and_repeated_texts(spark):
    # Made-up languages, each with its own syllables.
    syllables = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    say = lambda i: " ".join(syllables[i] + random.choice(syllables[i:i + 1] * 3 + ["a"]) for _ in range(12))
    rows = [(f"l{i:03}", say(i)) for i in range(230) for _ in range(3)] + [("l000", None)] * 3000 + [("l001", say(1))] * 3000
    model = language_id.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(set(model.languages)) == [f"l{i:03}" for i in range(230)]
    assert [model.predict([say(i)])[0][0] for i in (0, 1, 229)] == ["l000", "l001", "l229"]
    assert model.predict(["жщ юъ ыэ жщ"])[0][2] and not model.predict([say(5)])[0][2]


def test_quality(spark, docs, nothing, data_dir):
    real, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = text_quality.fit_quality(real, labels.filter(~held_out))
    rows = text_quality.score_quality(real, model).join(labels.filter(held_out), "doc_id")
    assert rows.filter((F.col("quality_score") >= 0.7) == (F.col("quality") == 1)).count() > 0.95 * rows.count()
    assert text_quality.score_quality(docs, model).filter("quality_score between 0 and 1").count() == docs.count()
    assert text_quality.fit_quality(nothing, labels).predict(["a", None]).tolist() == [0.5, 0.5]


def test_attention_gradients():
    model, rng = text_quality.PassageAttention(), np.random.default_rng(0)
    x, first, y = rng.normal(size=(7, text_quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(y * np.log(p := model.forward(x, first)["p"]) + (1 - y) * np.log(1 - p))
    for name, gradient in model.gradients(model.forward(x, first), first, y).items():
        weight = model.weights[name].reshape(-1)
        before, weight[0] = weight[0], weight[0] + 1e-5
        high, weight[0] = loss(), before - 1e-5
        low, weight[0] = loss(), before
        assert abs((high - low) / 2e-5 - gradient.reshape(-1)[0]) < 1e-6


# Opening words of well-known licenses, and short notices as projects write them.
NOTICES = {
    "GPLv3": "gpl-3", "under AGPLv3 terms": "agpl-3", "GNU GPL version 3": "gpl-3", "GPL-2": "gpl-2", "LGPLv2.1": "lgpl", "PSF License": "psf-2",
    "License: MIT": "mit", 'license = "Apache-2.0"': "apache-2", "License: BSD-3-Clause": "bsd-3", "the Eclipse Public License - v 2.0": "epl-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
    "https://www.gnu.org/licenses/agpl-3.0.html": "agpl-3", "CC-BY-SA 4.0": "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
}


def test_license_notices(spark):
    rows = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = dict(licenses.scan_licenses(rows).select("doc_id", "labels").collect())
    assert {text: found[i] for i, text in enumerate(NOTICES)} == NOTICES
    plain = spark.createDataFrame([(1, "mit der Lizenz zum Lesen: a license to read, as is the public domain of ideas")], "doc_id long, text string")
    assert licenses.scan_licenses(plain).first()["labels"] == ""


def test_no_keyword_keeps_a_rule_from_its_own_notices():
    for notice in NOTICES:
        low = re.sub(r"\s+", " ", notice.lower())
        matching = [gate for _, gate, pattern, *_ in licenses.rule_table() if re.search(pattern.replace(licenses.WORD, r"[A-Za-z0-9\x80-\U0010ffff]"), notice)]
        assert matching and all(gate in low for gate in matching) and any(word in low for word in licenses.KEYWORDS)


def test_many_matches_in_one_text(spark):
    from sentiment_engine.llm.native import match_spans

    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é1") for _ in range(rng.randrange(60))) for _ in range(80)] + ["10.0.0.1 é " * 100_000]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", match_spans(F.col("text"), F.lit(r"[a-z]b?|[0-9]+(?:\.[0-9]+)*")).alias("spans")).orderBy("id").collect()
    for text, row in zip(texts, found):
        expected = [(*m.span(), m[0]) for m in re.finditer(r"[a-z]b?|[0-9]+(?:\.[0-9]+)*", text)]
        assert [tuple(s) for s in row["spans"]] == expected


def test_rows_keep_their_numbers_when_cores_change(spark, tmp_path):
    """Spark splits small files by the number of cores, which may change while a job runs."""
    texts = [f"{PLAIN} number {i % 500}" for i in range(1000)]
    spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(7).write.parquet(str(tmp_path / "docs"))
    settings = {"spark.sql.files.openCostInBytes": "1000", "spark.sql.leafNodeDefaultParallelism": "2"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for drop, as_read in itertools.product((exact_copies.drop_copies, near_copies.keep_one_each), (False, True)):
            for key, value in settings.items():
                spark.conf.set(key, value)
            result = drop(spark.read.parquet(str(tmp_path / "docs")), as_read=as_read)
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "13")
            assert result.count() == (500 if drop is exact_copies.drop_copies else 1)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_limit_are_always_joined(percent):
    """Pairs of exactly the least similarity, among others of the same n-gram, end up joined in any order."""
    rng = np.random.default_rng(percent)
    for size in [*range(percent, 400, 37), 900]:
        sets, wanted = [], []
        for _ in range(6):
            own = rng.integers(0, 2**63, size).astype(np.uint64)
            other = size * percent // 100  # a subset of just enough members
            while other * 100 < size * percent:
                other += 1
            wanted.append((len(sets), len(sets) + 1))
            sets += [np.unique(own), np.unique(own[:other])]
            swapped = size * (100 - percent) // (100 + percent)  # as many members replaced as may be
            wanted.append((len(sets) - 2, len(sets)))
            sets.append(np.unique(np.concatenate([own[swapped:], rng.integers(0, 2**63, swapped).astype(np.uint64)])))
        order = rng.permutation(len(sets))
        batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(sets), np.int64)), pa.array(order), pa.array([len(sets[i]) for i in order]),
                                            pa.array([near_copies.minima_of(sets[i]) for i in order])], ["gram", "node", "size", "minima"])
        root = list(range(len(sets)))
        find = lambda i: i if root[i] == i else find(root[i])
        for edges in near_copies.leader_edges(iter([batch]), percent):
            for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
                root[find(a)] = find(b)
        for a, b in wanted:
            shared = len(np.intersect1d(sets[a], sets[b]))
            assert 100 * shared < percent * (len(sets[a]) + len(sets[b]) - shared) or find(a) == find(b)


def test_all_texts_place_the_centroids(spark):
    # Made-up words of random letters.
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list("abcdefgh "), 40)) for _ in range(2000)]
    model = language_id.fit_languages(spark.createDataFrame([("x", t) for t in texts], "lang string, text string"))
    vectors = model.vectors(np.array(list(language_id.triple_counts(texts)), np.float32))
    nearest = (vectors @ model.centroids.T).argmax(1)
    for i, centroid in enumerate(model.centroids):
        assert language_id.unit(vectors[nearest == i].mean(0)) @ centroid > 0.99


def test_centroids_move_in_few_jobs(spark):
    # Made-up words; the sums must arrive together, not in a job for each partition.
    docs = spark.createDataFrame([(lang, f"{word} {i}") for lang, word in (("x", "kala"), ("y", "tomu")) for i in range(20)], "lang string, text string")
    model = language_id.fit_languages(docs)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.sparkContext.setJobGroup("centroids", "")
        moved = language_id.move_centroids(docs, model)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert moved.shape == model.centroids.shape
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("centroids")) < 10
