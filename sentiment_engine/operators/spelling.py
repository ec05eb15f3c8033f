"""Replaces misspelt words by words of a vocabulary that are one typing error away.

Two words one error apart become equal if each loses at most one letter. The
vocabulary is therefore indexed by what its words look like whole and with
each letter left out, and a misspelt word is looked up in the same ways. The
vocabulary's size is bounded, so every task holds the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LETTERS = 4


def shortened(word: str) -> Iterator[str]:
    yield word
    for i in range(len(word)):
        yield word[:i] + word[i + 1:]


def one_error(a: str, b: str) -> bool:
    """One letter added, left out or changed, or two neighbouring letters swapped."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    return a != b and (a[1:] == b or a == b[1:] or a[1:] == b[1:] or (a[:2] == b[1::-1] and a[2:] == b[2:]))


def correct_words(words: Column | str, vocab: list) -> Column:
    """A struct of ``words`` with misspelt ones replaced, and the number of ``corrections``.

    A word of at least four letters that ``vocab`` (rows of word, id, count)
    lacks is replaced by the word one error away with the smallest id, if there
    is one. A null array gives null.
    """
    ids = {word: i for word, i, *_ in vocab}
    longest = max(map(len, ids), default=0)

    @F.arrow_udf("struct<words:array<string>,corrections:int>")
    def correct(rows: pa.Array) -> pa.Array:
        if not index:
            for word in ids:
                for key in set(shortened(word)):
                    index.setdefault(key, []).append(word)
        words, sizes = rows.flatten().to_pylist(), rows.value_lengths().fill_null(0).to_pylist()
        fixed = {}
        for word in set(words):
            if word not in ids and MIN_LETTERS <= len(word) <= longest + 1:
                near = {other for key in shortened(word) for other in index.get(key, ()) if one_error(word, other)}
                if near:
                    fixed[word] = min(near, key=ids.get)
        ends, at = [0], 0
        corrections = []
        for size in sizes:
            corrections.append(sum(word in fixed for word in words[at:at + size]))
            at += size
            ends.append(at)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([fixed.get(word, word) for word in words], pa.string()))
        return pa.StructArray.from_arrays([lists, pa.array(corrections, pa.int32())], ["words", "corrections"], mask=rows.is_null())

    index: dict[str, list[str]] = {}
    return correct(F.col(words) if isinstance(words, str) else words)
