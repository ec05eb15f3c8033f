"""Training by model averaging over Spark partitions.

Rows are assigned to shards by a hash of their key and ordered inside a shard
by another hash, so the assignment does not depend on input layout. Only the
inputs other than zero are kept of each row, as TF-IDF vectors have few. The
prepared rows are checkpointed to the shared checkpoint folder, which cuts
lineage and lets a lost executor's partitions be re-read instead of
recomputed. Each pass broadcasts the current weights and Adam state; every
shard runs mini-batch Adam over its rows in a ``mapInArrow`` task, streaming
Arrow batches, and returns its weights; executors take the row-weighted mean
(McMahan et al., "Communication-Efficient Learning of Deep Networks from
Decentralized Data", AISTATS 2017), and only that reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import draw_hash
from ..session import ensure_checkpoint_dir, stored
from . import nets

ROWS_PER_SHARD = 25_000
SLICE_BYTES = 1 << 16  # weights are averaged in slices of this size
AVERAGED = 64  # shards averaged by one task
PIECE = 256  # rows that a network reads at a time, which bounds a task's memory
PACKED = "struct<width int, cells binary>"


@dataclass(frozen=True)
class NetSpec:
    """Which network, and its sizes."""

    kind: str                       # "dense" or "lstm"
    inputs: int = 1000              # dense: input width
    hidden: tuple = (32, 16)        # dense: hidden widths
    vocab: int = 10_000             # lstm: embedding rows
    embed: int = 64
    units: int = 64

    def layout(self) -> nets.Layout:
        if self.kind == "dense":
            return nets.dense_layout(self.inputs, tuple(self.hidden))
        return nets.lstm_layout(self.vocab, self.embed, self.units)

    def init(self, seed: int) -> np.ndarray:
        lay = self.layout()
        return nets.dense_init(lay, seed) if self.kind == "dense" else nets.lstm_init(lay, seed)

    def grad(self, flat, x, y):
        lay = self.layout()
        return nets.dense_grad(lay, flat, x, y) if self.kind == "dense" else nets.lstm_grad(lay, flat, x, y)

    def forward(self, flat, x):
        lay = self.layout()
        run = nets.dense_forward if self.kind == "dense" else nets.lstm_forward
        return np.concatenate([run(lay, flat, x[a:a + PIECE]) for a in range(0, max(1, len(x)), PIECE)])

    def matrix(self, values) -> np.ndarray:
        if len(values) == 0:
            width = self.inputs if self.kind == "dense" else 0
            return np.zeros((0, width), dtype=np.float32 if self.kind == "dense" else np.int64)
        rows = values if isinstance(values, np.ndarray) else np.stack(values)
        if self.kind == "dense":
            return rows.astype(np.float32)
        ids = rows.astype(np.int64)
        return np.clip(ids, 0, self.vocab - 1)

    def cells(self) -> np.dtype:
        """Place and value of one input."""
        return np.dtype([("place", "<i4"), ("value", "<f4" if self.kind == "dense" else "<i4")])

    def pack(self, values: pa.Array) -> pa.Array:
        """Rows of inputs as ``PACKED``: their width, and the cells that are not zero."""
        if values.null_count:
            raise ValueError("training rows need inputs")
        rows = self.matrix(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else [])
        row, place = np.nonzero(rows)
        cells = np.empty(len(row), self.cells())
        cells["place"], cells["value"] = place, rows[row, place]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))]) * cells.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cells.tobytes())])
        return pa.StructArray.from_arrays([pa.array(np.full(len(rows), rows.shape[1], np.int32)), packed], ["width", "cells"])

    def unpack(self, values: pa.Array) -> np.ndarray:
        """The matrix of packed rows."""
        parts = values.field("cells").to_pylist()
        cells = np.frombuffer(b"".join(parts), self.cells())
        rows = np.zeros((len(parts), values.field("width")[0].as_py()), np.float32 if self.kind == "dense" else np.int64)
        rows[np.repeat(np.arange(len(parts)), [len(p) // cells.itemsize for p in parts]), cells["place"]] = cells["value"]
        return rows

    def to_json(self) -> dict:
        return {"kind": self.kind, "inputs": self.inputs, "hidden": list(self.hidden), "vocab": self.vocab,
                "embed": self.embed, "units": self.units}

    @staticmethod
    def from_json(d: dict) -> "NetSpec":
        return NetSpec(d["kind"], d["inputs"], tuple(d["hidden"]), d["vocab"], d["embed"], d["units"])


@dataclass
class TrainResult:
    weights: np.ndarray
    history: list = field(default_factory=list)
    shards: int = 1


def _pack(*arrays) -> bytes:
    return b"".join(np.ascontiguousarray(a, dtype=np.float32).tobytes() for a in arrays)


def _packed(df: DataFrame, spec: NetSpec, x_col: str, y_col: str, key: list[str]) -> DataFrame:
    """Key, packed inputs ``x`` and label ``y`` of each row."""
    rows = df.select(*key, F.col(x_col).alias("__x"), F.col(y_col).cast("double").alias("y"))
    names = [*key, "x", "y"]

    def pack(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, PIECE):
                part = batch.slice(a, PIECE)
                yield pa.RecordBatch.from_arrays([spec.pack(part["__x"]) if c == "x" else part[c] for c in names], names)

    kinds = {**{f.name: f.dataType.simpleString() for f in rows.schema}, "x": PACKED}
    return rows.mapInArrow(pack, ", ".join(f"`{c}` {kinds[c]}" for c in names))


def _prepare(df: DataFrame, x_col: str, y_col: str, key: list[Column], shards: int, seed: int) -> DataFrame:
    shard = F.pmod(draw_hash(seed, "shard", *key), F.lit(shards)).cast("int")
    order = draw_hash(seed, "order", *key)
    rows = df.select(F.col(x_col).alias("x"), F.col(y_col).cast("double").alias("y"),
                     shard.alias("shard"), order.alias("order"))
    return rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "order")


def _segments(batch: pa.RecordBatch):
    """Contiguous runs of one shard inside an Arrow batch, in pieces."""
    s = batch["shard"].to_numpy()
    cuts = np.flatnonzero(s[1:] != s[:-1]) + 1
    for start, end in zip([0, *cuts], [*cuts, len(s)]):
        for a in range(start, end, PIECE):
            yield int(s[a]), batch.slice(a, min(PIECE, end - a))


def _train_pass_fn(spec: NetSpec, state_bc, batch: int, lr: float):
    size = spec.layout().size

    def run(batches):
        optimizer = nets.Adam(lr)
        current, w, m, v, t, seen = None, None, None, None, 0, 0
        buf_x, buf_y = [], []

        def start():
            packed = np.frombuffer(state_bc.value[0], dtype=np.float32)
            return packed[:size].copy(), packed[size:2 * size].copy(), packed[2 * size:].copy(), state_bc.value[1]

        def train(x, y, w, m, v, t):
            loss, g = spec.grad(w, x, y)
            t = optimizer.step(w, g.astype(np.float32, copy=False), m, v, t)
            return t

        def flush(final):
            nonlocal buf_x, buf_y, t
            xs = np.concatenate(buf_x) if buf_x else None
            ys = np.concatenate(buf_y) if buf_y else None
            if xs is None:
                return
            full = (len(ys) // batch) * batch
            for a in range(0, full, batch):
                t = train(xs[a:a + batch], ys[a:a + batch], w, m, v, t)
            rest_x, rest_y = xs[full:], ys[full:]
            if final and len(rest_y):
                t = train(rest_x, rest_y, w, m, v, t)
                rest_x, rest_y = rest_x[:0], rest_y[:0]
            buf_x, buf_y = ([rest_x], [rest_y]) if len(rest_y) else ([], [])

        def emit():
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([current], pa.int32()), "n": pa.array([seen], pa.int64()), "steps": pa.array([t], pa.int64()),
                "blob": pa.array([_pack(w, m, v)], pa.binary())})

        for rows in batches:
            for shard, part in _segments(rows) if rows.num_rows else ():
                if shard != current:
                    if current is not None:
                        flush(final=True)
                        yield emit()
                    current, seen = shard, 0
                    w, m, v, t = start()
                buf_x.append(spec.unpack(part["x"]))
                buf_y.append(part["y"].to_numpy(zero_copy_only=False).astype(np.float32))
                seen += part.num_rows
                flush(final=False)
        if current is not None:
            flush(final=True)
            yield emit()

    return run


def _eval_fn(spec: NetSpec, weights_bc):
    def run(batches):
        w = np.frombuffer(weights_bc.value, dtype=np.float32)
        n, loss, correct = 0, 0.0, 0
        for batch in batches:
            for a in range(0, batch.num_rows, PIECE):
                part = batch.slice(a, PIECE)
                y = part["y"].to_numpy(zero_copy_only=False).astype(np.float64)
                p = spec.forward(w, spec.unpack(part["x"])).astype(np.float64)
                n += len(y)
                loss += float(nets.bce(p, y).sum())
                correct += int(((p > 0.5).astype(np.float64) == y).sum())
        yield pa.RecordBatch.from_pydict({"n": [n], "loss": [loss], "correct": [correct]})

    return run


def evaluate(spec: NetSpec, weights: np.ndarray, packed: DataFrame) -> tuple:
    """(rows, mean loss, accuracy) of the weights on packed labelled rows."""
    sc = packed.sparkSession.sparkContext
    bc = sc.broadcast(np.ascontiguousarray(weights, dtype=np.float32).tobytes())
    try:
        rows = packed.select("x", "y").mapInArrow(_eval_fn(spec, bc), "n long, loss double, correct long") \
            .agg(F.sum("n"), F.sum("loss"), F.sum("correct")).collect()[0]
    finally:
        bc.unpersist()
    n = int(rows[0] or 0)
    return n, (float(rows[1]) / n if n else float("nan")), (float(rows[2]) / n if n else float("nan"))


def _average(trained: DataFrame, slices: int, shards: int) -> DataFrame:
    """Mean of the shards' weights by rows, taken on the executors slice by slice, so one set reaches the driver.

    A task averages a slice of at most ``AVERAGED`` shards; their means are averaged in turn.
    """
    parts = trained.select("shard", "n", "steps", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "blob").select(
        "shard", "n", F.col("steps").cast("double").alias("steps"), "slice", F.expr(f"substring(blob, slice * {SLICE_BYTES} + 1, {SLICE_BYTES})").alias("blob"))

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")  # sums of floats depend on their order
        share = (group["n"] / group["n"].sum()).to_numpy()
        total = sum(s * np.frombuffer(b, dtype=np.float32).astype(np.float64) for s, b in zip(share, group["blob"]))
        return pd.DataFrame({"shard": group["shard"].iloc[:1] // AVERAGED, "n": [group["n"].sum()], "steps": [float((share * group["steps"]).sum())],
                             "slice": group["slice"].iloc[:1], "blob": [total.astype(np.float32).tobytes()]})

    while True:
        parts = parts.groupBy("slice", F.floor(F.col("shard") / AVERAGED)).applyInPandas(mean, "shard int, n long, steps double, slice int, blob binary")
        shards = -(-shards // AVERAGED)
        if shards == 1:
            return parts


def fit_by_averaging(df: DataFrame, spec: NetSpec, x_col: str, y_col: str, key: list[str],
                     passes: int, batch: int = 64, lr: float = 0.001, seed: int = 42,
                     shards: int | None = None, eval_sets: dict | None = None) -> TrainResult:
    """Train ``spec`` on ``df`` for ``passes`` passes; evaluate after each pass.

    ``eval_sets`` maps a name to a labelled table with the same columns; the
    history has one dict per pass with ``<name>_loss`` and ``<name>_accuracy``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = stored(_packed(df, spec, x_col, y_col, key), "training-rows")
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows")
    s = shards or max(1, math.ceil(n / ROWS_PER_SHARD))
    prepared = _prepare(rows, "x", "y", [F.col(k) for k in key], s, seed).checkpoint()
    tested = {name: stored(_packed(t, spec, x_col, y_col, []), f"{name}-rows") for name, t in (eval_sets or {}).items()}

    w = spec.init(seed)
    m = np.zeros_like(w)
    v = np.zeros_like(w)
    t = 0
    size = w.size
    history = []
    sc = spark.sparkContext
    for p in range(1, passes + 1):
        bc = sc.broadcast((_pack(w, m, v), t))
        try:
            trained = prepared.mapInArrow(_train_pass_fn(spec, bc, batch, lr), "shard int, n long, steps long, blob binary")
            out = _average(trained, -(-12 * size // SLICE_BYTES), s).collect()
        finally:
            bc.unpersist()
        steps = out[0]["steps"]
        mean = np.frombuffer(b"".join(r["blob"] for r in sorted(out, key=lambda r: r["slice"])), dtype=np.float32)
        w, m, v = mean[:size].copy(), mean[size:2 * size].copy(), mean[2 * size:].copy()
        t = int(round(steps))
        record = {"pass": p}
        for name, table in tested.items():
            _, loss, accuracy = evaluate(spec, w, table)
            record[f"{name}_loss"] = loss
            record[f"{name}_accuracy"] = accuracy
        history.append(record)
    return TrainResult(w, history, s)


def score_column(spec: NetSpec, weights: np.ndarray, x: Column, sc) -> Column:
    """Probability of class 1 for each row's input array.

    The weights are broadcast once; an Arrow batch is scored piece by piece.
    Null inputs give null scores. Scores are computed in double precision and
    rounded to nine digits, so they don't depend on how rows fall into batches.
    """
    bc = sc.broadcast(np.ascontiguousarray(weights, dtype=np.float32).tobytes())

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        w = np.frombuffer(bc.value, dtype=np.float32).astype(np.float64)
        known = values.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros(len(values))
        if known.any():
            rows = values.flatten().to_numpy(zero_copy_only=False).reshape(known.sum(), -1)
            out[known] = np.round(spec.forward(w, spec.matrix(rows)).astype(np.float64), 9)
        return pa.array(out, mask=~known)

    return score(x)
