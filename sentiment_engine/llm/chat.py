"""Formats conversations as marked-up text for training chat models.

Turns are laid out as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Control strings inside roles and texts get a
backslash, ``<\\|``, which reading removes again. A whole batch of turns is
assembled in one byte buffer: lengths give offsets, offsets give the place of
every byte, and numpy copies all of them there at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sentiment_engine.llm.words import small_batches, utf8

START, END = b"<|im_start|>", b"<|im_end|>\n"
PART_BYTES = 16 << 20  # longer conversations continue in further parts
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Add one backslash inside every ``<|``, also if it holds backslashes already; null becomes empty."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles stay on one line: line feeds become ``\\n`` and backslashes are doubled."""
    roles = pc.fill_null(roles.cast(pa.large_string()), "")
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all turns in one buffer, each turn's offset, and start and end of each text in bytes."""
    columns = [utf8(escape_roles(roles)), utf8(escape(texts))]
    role_sizes, text_sizes = (np.diff(offsets) for offsets, _ in columns)
    offsets = np.concatenate([[0], np.cumsum(len(START) + role_sizes + 1 + text_sizes + len(END))])
    role_at = offsets[:-1] + len(START)
    text_at = role_at + role_sizes + 1
    out = np.empty(offsets[-1], np.uint8)
    out[offsets[:-1, None] + np.arange(len(START))] = np.frombuffer(START, np.uint8)
    out[text_at - 1] = 10
    out[(text_at + text_sizes)[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    for (source, data), sizes, target in zip(columns, (role_sizes, text_sizes), (role_at, text_at)):
        data = data[source[0]:source[-1]]
        out[np.arange(len(data)) + np.repeat(target - (source[:-1] - source[0]), sizes)] = data
    return out, offsets, np.stack([text_at, text_at + text_sizes], 1)


def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation to formatted parts, with positions of the assistant's texts."""
    part, last = 0, object()
    for batch in small_batches(batches):
        out, offsets, texts = assemble(batch["role"], batch["text"])
        ids = batch["conv_id"].to_pylist()
        firsts = [i for i, conv_id in enumerate(ids) if i == 0 or conv_id != ids[i - 1]]
        parts = []
        for i in firsts:
            part = part + 1 if ids[i] == last and i == 0 else 0
            last = ids[i]
            parts.append(part)
        # Code points are counted by the bytes that start one.
        points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
        spans = points[texts]
        learned = np.array([role == "assistant" for role in batch["role"].to_pylist()], bool)
        loss = [[{"start": a, "end": b} for a, b in (spans[i:j][learned[i:j]] - points[offsets[i]]).tolist()]
                for i, j in zip(firsts, [*firsts[1:], len(ids)])]
        bounds = offsets[[*firsts, len(ids)]]
        text = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
        turns = np.diff([*firsts, len(ids)])
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in firsts], pa.int64()), pa.array(parts, pa.int32()), pa.array(turns, pa.int64()),
                                          text.cast(pa.string()), pa.array(loss, SPANS)], ["conv_id", "part", "n_turns", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations: ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; turns go in
    order of ``turn``, nulls first and ties by role and text, and repeated rows
    stay. Null roles and texts are empty; turns without a ``conv_id`` form one
    conversation. ``loss`` holds the code points to learn from: the texts
    of the role ``assistant``. A conversation is one row unless it crosses a
    batch of a few megabytes; the parts then follow each other in the same
    partition and simply join, so no conversation has to fit in memory.
    """
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(format_batches, "conv_id long, part int, n_turns long, text string, loss array<struct<start:long,end:long>>"))


def read_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted parts back: digests of the turns and of the text to learn from, one row per conversation."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def finished(done):
        columns = zip(*[(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in done])
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    now, done = None, []
    for batch in batches:
        for row in range(batch.num_rows):
            conv_id, part, text, loss = (batch[c][row].as_py() for c in ("conv_id", "part", "text", "loss"))
            if part == 0:
                if now:
                    done.append(now)
                now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in TURN.findall(text):
                now[1] += 1
                now[2].update(f"{unescape_role(role)}\n{unescape(said)}\n".encode())
            for span in loss:
                said = unescape(text[span["start"]:span["end"]])
                now[3] += len(said)
                now[4].update(said.encode())
            now[5] += len(text)
        if done:
            yield finished(done)
            done = []
    if now:
        yield finished([now])


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says when read back, one row per conversation."""
    return formatted.mapInArrow(read_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
