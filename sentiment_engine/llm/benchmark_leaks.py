"""Finds and removes passages of benchmark items in training documents.

All items go into one suffix automaton over words. Each document streams
through it once; the automaton always knows the longest run of words, ending
at the current one, that occurs in some item. Runs as long as a window mark
their words as leaked.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.words import small_batches

WINDOW = 10
# Words of items in one automaton, which is sent to all tasks. More items take more passes.
BLOCK_WORDS = 500_000

# Letters and digits, and all bytes beyond ASCII, belong to words; A to Z become a to z.
FOLD = bytes(i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else i + 32 if 65 <= i <= 90 else 32 for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of several word lists that tells which windows of them end at a word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by the state of each of their windows. A state stands for runs of
        # several lengths with the same places, so one length tells them apart.
        ends: list[dict[int, set[str]]] = [{} for _ in self.next]
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    ends[state].setdefault(size, set()).add(name)
        # Every state also ends the windows of the shorter runs that it links to.
        self.windows: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((size, frozenset(names)) for size, names in ends[state].items())
            self.windows[state] = self.windows[self.link[state]] + own
        self.shortest = [min((size for size, _ in w), default=1 << 60) for w in self.windows]

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        return new

    def _split(self, last: int, known: int, word: bytes) -> int:
        """Give the shorter runs of a state, those that follow ``last``, a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Leaked runs of words (start and end, in order, not touching) and the items that they come from."""
        next_, link, length, shortest = self.next, self.link, self.length, self.shortest
        state = size = 0
        runs: list[tuple[int, int]] = []
        names: set[str] = set()
        for i, word in enumerate(words):
            after = next_[state].get(word)
            if after is None:
                while state and after is None:
                    state = link[state]
                    after = next_[state].get(word)
                size = length[state]
                if after is None:
                    continue
            state = after
            size += 1
            if size >= shortest[state]:
                longest = 0
                for window, items in self.windows[state]:
                    if window <= size:
                        longest = max(longest, window)
                        names |= items
                start = i + 1 - longest
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, i + 1))
        return runs, names


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def mark_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` with ``leak_words``, ``leak_runs`` and ``leak_items`` added.

    They hold the number of words, the runs of leaked words (ends exclusive,
    in words from 0), and the ids of the items they come from as sorted
    strings. An item with fewer words than a window is one window; items
    without words never match. A null text has no words; a null ``item_id``
    counts as the empty string. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_WORDS)
    added = {"leak_words": "long", "leak_runs": "array<struct<start:long,end:long>>", "leak_items": "array<string>"}
    marked = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})

    def scan_with(automaton):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                counts, runs, names = [], [], []
                for text, old_runs, old_names in zip(batch["text"], batch["leak_runs"].to_pylist(), batch["leak_items"].to_pylist()):
                    words = words_of(text.as_py())
                    new_runs, new_names = automaton.value.scan(words)
                    counts.append(len(words))
                    if old_runs:
                        new_runs = merge_runs(new_runs + [(r["start"], r["end"]) for r in old_runs])
                    runs.append([{"start": a, "end": b} for a, b in new_runs])
                    names.append(sorted(new_names.union(old_names or [])))
                new = {"leak_words": pa.array(counts, pa.int64()), "leak_runs": pa.array(runs, RUNS), "leak_items": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)
        return scan

    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()  # one block at a time
        automaton = spark.sparkContext.broadcast(ItemAutomaton([(r["name"], words_of(r["text"])) for r in part], window))
        marked = marked.mapInArrow(scan_with(automaton), marked.schema)
    return marked


def leaked_words(runs="leak_runs"):
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])


def remove_leaks(docs: DataFrame, items: DataFrame, max_share: float = 0.0, window: int = WINDOW) -> DataFrame:
    """``docs`` without leaked passages, with its own columns.

    A document is dropped if more than ``max_share`` of its words are leaked;
    by default that is any document with a leak. From others the leaked runs
    are cut out of ``text``, with the characters between their words.
    """
    marked = mark_leaks(docs, items, window)
    kept = marked.filter(leaked_words() <= max_share * F.col("leak_words"))
    word = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"
    # Splitting at words gives the gaps; a word and the gap behind it go together.
    gaps, words = F.split("text", word, -1), F.regexp_extract_all("text", F.lit(word), F.lit(0))
    clean = F.concat(gaps[0], F.array_join(F.transform(words, lambda w, i: F.when(
        F.exists("leak_runs", lambda r: (r["start"] <= i) & (i < r["end"])), "").otherwise(F.concat(w, F.get(gaps, i + 1)))), ""))
    return kept.withColumn("text", F.when(F.size("leak_runs") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)
