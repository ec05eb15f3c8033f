"""Vectorised reading of words from Arrow text columns.

Words are found and hashed on the raw UTF-8 bytes of many documents at once.
Both word classes used here treat every byte beyond ASCII alike, so bytes
suffice. Upper-case A to Z counts as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20  # documents handled together, so memory stays bounded
BLOCK_BYTES = 1 << 18  # bytes hashed together; long documents are cut between words
FACTOR = 0x9E3779B97F4A7C15

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[_lower] | np.uint64(1)

BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches with a ``text`` column into parts of about BATCH_BYTES of text."""
    for batch in batches:
        if batch.num_rows:
            offsets, _ = utf8(batch["text"])
            part = (offsets[:-1] - offsets[0]) // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null becomes empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2^64."""
    both = []
    for factor in (FACTOR, pow(FACTOR, -1, 2**64)):
        p = np.full(size, factor, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(column: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and each text's first word (with a final end)."""
    offsets, data = utf8(column)
    hashes, first = [], np.zeros(len(offsets), np.int64)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + BLOCK_BYTES, end)
        while stop < end and is_word[data[stop]] and is_word[data[stop - 1]]:
            # Move the cut behind the word that it would split.
            ahead = np.flatnonzero(~is_word[data[stop:stop + 4096]])
            stop = min(stop + (int(ahead[0]) if len(ahead) else 4096), end)
        block = data[at:stop]
        word = is_word[block]
        inner = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = powers(1 << max(BLOCK_BYTES.bit_length() - 1, (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_CODES[block] * power[:len(block)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        first += np.searchsorted(starts, offsets - at)
        at = stop
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), first
