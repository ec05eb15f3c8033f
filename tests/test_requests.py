"""Spelling correction against trying all errors, and word effects against scoring texts without the word."""

import itertools
import random
from sentiment_engine.operators.spelling import correct_words, one_error


def all_errors(word, letters):
    """Every string that one added, missing, changed or swapped letter makes of a word."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)
        if i + 1 < len(word):
            yield word[:i] + word[i + 1] + word[i] + word[i + 2:]


def test_one_error():
    words = ["".join(w) for n in range(5) for w in itertools.product("abc", repeat=n)]
    for word in words:
        near = set(all_errors(word, "abc")) - {word}
        assert {other for other in words if one_error(word, other)} == near & set(words)


def test_spelling_correction(spark):
    rng = random.Random(7)
    known = sorted({"".join(rng.choice("abcd") for _ in range(rng.randrange(3, 8))) for _ in range(120)})
    rng.shuffle(known)
    vocab = [(word, i + 2, 1) for i, word in enumerate(known)]
    texts = [["".join(rng.choice("abcd") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(12))] for _ in range(150)]
    rows = [(i, words) for i, words in enumerate(texts)] + [(999, None), (1000, ["x" * 50_000, known[0]])]
    table = spark.createDataFrame(rows, "id int, words array<string>")
    got = dict(table.select("id", correct_words("words", vocab)).collect())
    for i, words in enumerate(texts):
        expected, n = [], 0
        for word in words:
            near = set(all_errors(word, "abcd")) & set(known) if len(word) >= 4 and word not in known else ()
            expected.append(min(near, key=known.index) if near else word)
            n += bool(near)
        assert (got[i]["words"], got[i]["corrections"]) == (expected, n)
    assert got[999] is None and got[1000]["corrections"] == 0
    assert table.select(correct_words("words", [])).count() == len(rows)
