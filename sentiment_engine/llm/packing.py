"""Packs tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, and there are
at most as many lengths as tokens in a sequence. So the plan is made from that
small histogram: starting from the longest length left, a subset-sum search
over bits finds the combination that leaves the least slack, and the same
combination is used for as many sequences as the histogram allows. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiment_engine.llm.native import numbered
from sentiment_engine.llm.words import BLOCK_BYTES, mix, powers, small_batches
from sentiment_engine.session import ensure_checkpoint_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0
RANK_GROUP = 200_000  # pieces of one length that are numbered together
CACHED_WORDS = 500_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, OTHER, SPACE, RARE = range(5)
KNOWN = 0x3000  # characters below this are split here, texts with others by the tokenizer itself


class DocumentEncoder:
    """Token ids of many texts at once, equal to those of the byte-level BPE tokenizer in ``folder``.

    Texts are cut into words with array operations and each distinct word is
    encoded once. Texts with apostrophes or characters outside the common
    scripts take the tokenizer's own way.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.kinds = np.full(KNOWN + 1, OTHER, np.uint8)
        characters = "".join(map(chr, range(KNOWN)))
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}"), (RARE, r"['\x00-\x08\x0E-\x1F\x7F-\x9F]|\p{Cn}")):
            self.kinds[[m.start() for m in regex.finditer(pattern, characters)]] = kind
        self.kinds[KNOWN] = RARE
        self.codes = mix(np.arange(1, KNOWN + 2, dtype=np.uint64)) | np.uint64(1)
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.first, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_slowly(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.words.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = "".join(texts)
        codes = np.minimum(np.frombuffer(whole.encode("utf-32-le"), np.uint32), KNOWN).astype(np.uint16)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        kinds = self.kinds[codes]
        slow = np.zeros(len(texts), bool)
        slow[np.searchsorted(bounds, np.flatnonzero(kinds == RARE), "right") - 1] = True
        if any(token in whole for token in self.special):
            slow |= [any(token in t for token in self.special) for t in texts]

        # A word starts where the kind changes, unless a blank before it joins
        # it; the last space of a run starts a word if the text goes on.
        opens = np.ones(len(codes), bool)
        if len(codes):
            change = kinds[1:] != kinds[:-1]
            np.logical_and(change, codes[:-1] != 32, out=opens[1:])
            change[bounds[(bounds > 0) & (bounds < len(codes))] - 1] = False
            opens[:-1] |= change & (kinds[:-1] == SPACE)
            opens[bounds[bounds < len(codes)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(codes))
        names = self._hash(codes, starts, ends)
        distinct, index, word = np.unique(names, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.clear()
        places = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        if len(new):
            first, last = starts[index[new]].tolist(), ends[index[new]].tolist()
            places[new] = self._learn(distinct[new].tolist(), [whole[a:b] for a, b in zip(first, last)])
        place = places[word]
        counts = self.count[place]
        behind = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(self.first[place] - behind[:-1], counts) + np.arange(behind[-1])]
        cuts = behind[np.searchsorted(starts, bounds)]
        return [np.array(self.encode_slowly(t), np.uint32) if slow[i] else ids[cuts[i]:cuts[i + 1]] for i, t in enumerate(texts)]

    def _hash(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words, read in blocks, so that tables of powers stay small."""
        cuts = [0, *np.unique(np.searchsorted(starts, np.arange(BLOCK_BYTES, len(codes), BLOCK_BYTES))).tolist(), len(starts)]
        hashes = [np.zeros(0, np.uint64)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                first, block = starts[a], codes[starts[a]:ends[b - 1]]
                power, inverse = powers(1 << max(BLOCK_BYTES.bit_length() - 1, len(block).bit_length()))
                sums = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(self.codes[block] * power[:len(block)], out=sums[1:])
                hashes.append(mix((sums[ends[a:b] - first] - sums[starts[a:b] - first]) * inverse[starts[a:b] - first]))
        return np.concatenate(hashes)

    def _learn(self, names: list[int], words: list[str]) -> np.ndarray:
        """Encode new words and return their places. Those that start with a blank are encoded as one text."""
        joined = [i for i, word in enumerate(words) if word[0] == " " and not word.isspace()]
        alone = [i for i, word in enumerate(words) if word[0] != " " or word.isspace()]
        ids = np.array(self.words.encode_ordinary("".join([words[i] for i in joined])), np.int64)
        sizes = np.cumsum([len(words[i].encode()) for i in joined])
        counts = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), sizes, "left") + 1, prepend=0)
        others = [self.words.encode_ordinary(words[i]) for i in alone]
        ids = np.concatenate([ids, *others]).astype(np.uint32)
        counts = np.concatenate([counts, [len(o) for o in others]]).astype(np.int64)
        places = np.empty(len(words), np.int64)
        places[joined + alone] = len(self.count) + np.arange(len(words))
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(counts) - counts])
        self.count, self.pool = np.concatenate([self.count, counts]), np.concatenate([self.pool, ids])
        self.known.update(zip(names, places.tolist()))
        return places


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The token pieces of every row: ``row``, ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and a closing id 0. Longer ones than
    ``capacity`` are cut so that only the first piece may be shorter. A null
    or empty text is one piece of length 1. ``with_ids`` adds the ids.
    """
    columns = {"row": pa.int64(), "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    schema = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        columns["ids"], schema = pa.list_(pa.int32()), schema + ", ids array<int>"

    def cut(batches):
        encoder = None  # it goes with its task, as idle Python workers would keep its memory from later steps
        for batch in small_batches(batches):
            out = []
            encoder = encoder or DocumentEncoder(tokenizer_dir)
            encoded = encoder.encode(["" if t is None else t for t in batch["text"].to_pylist()])
            for row, doc_id, ids in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), encoded):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    out.append((row, doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), *([part.view(np.int32)] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), columns.values())], list(columns))

    return numbered(docs.select("doc_id", "text"), "row").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths whose sum fills ``room`` as far as the available ones can, by subset sums over bits."""
    reach, states = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        copies, step = min(counts[length], room // length), 1
        while copies:
            used = min(step, copies)
            states.append((length, used, reach))
            reach |= reach << length * used & mask
            copies, step = copies - used, step * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, used, before in reversed(states):
        if not before >> total & 1:
            chosen += [length] * used
            total -= length * used
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: length, first rank, number of ranks, first sequence, offset.

    The pieces of a length with ranks ``first`` to ``first + number - 1`` go to
    as many consecutive sequences, at the same offset in each.
    """
    left, rank, places, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        lengths = [longest, *fullest({n: c for n, c in rest.items() if c}, capacity - longest)]
        uses = {n: lengths.count(n) for n in lengths}
        times, offset = min(left[n] // k for n, k in uses.items()), 0
        for length in lengths:
            places.append((length, rank[length], times, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
        left = {n: c - times * uses.get(n, 0) for n, c in left.items() if c > times * uses.get(n, 0)}
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled from 0 without gaps.

    ``pieces`` needs ``row``, ``piece`` and ``length`` and is read twice, so it
    should be stored. Pieces longer than ``capacity`` raise an error.
    """
    groups = 1 + pieces.count() // RANK_GROUP
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    counts = pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("length", "salt", F.coalesce(before, F.lit(0)).alias("before"), "n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    if histogram and max(histogram) > capacity:
        raise ValueError(f"a piece has {max(histogram)} tokens; a sequence holds {capacity}")
    plan = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("row", "piece")) - 1)
              .join(counts.drop("n"), ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before")))

    def place(batches):
        length, first, _, sequence, offset = shared.value.T
        keys = (length << 44) + first
        for batch in batches:
            rank = batch["rank"].to_numpy()
            i = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in pieces_columns], pa.array(sequence[i] + rank - first[i]), pa.array(offset[i])],
                                             [*pieces_columns, "sequence_id", "offset"])

    pieces_columns = [c for c in pieces.columns if c != "salt"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "salt")
    return ranked.select(*pieces_columns, "rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack all rows; one row per piece, as ``cut_pieces`` and ``pack_pieces`` describe.

    ``tokenizer_dir`` holds the tokenizer's files on every machine and defaults
    to the environment variable TOKENIZER_DIR.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity, with_ids).checkpoint()
    return pack_pieces(pieces, capacity)
