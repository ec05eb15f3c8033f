"""NumPy networks run inside Spark tasks: a feed-forward net and an LSTM.

Both output one probability of class 1 and train on binary cross-entropy with
Adam. Parameters live in a flat float32 vector so they travel between the
driver and tasks as one buffer; ``Layout`` maps names to slices of it.

Feed-forward: inputs -> dense ReLU -> dense ReLU -> dense sigmoid.
Recurrent: ids -> embedding -> LSTM (gates i, f, g, o; sigmoid gates, tanh
cell and output, forget bias starting at 1) -> last hidden state -> sigmoid.
Padding id 0 is an ordinary embedding row and is not masked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = 1e-7
ADAM_SLICE = 1 << 14  # weights updated at a time, so that they stay in the processor's cache


@dataclass(frozen=True)
class Layout:
    shapes: tuple

    @property
    def size(self) -> int:
        return int(sum(int(np.prod(s)) for _, s in self.shapes))

    def views(self, flat: np.ndarray) -> dict:
        out, at = {}, 0
        for name, shape in self.shapes:
            n = int(np.prod(shape))
            out[name] = flat[at:at + n].reshape(shape)
            at += n
        return out


def _glorot(rng, fan_in, fan_out, shape):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q.T if rows < cols else q


def sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def bce(p, y):
    p = np.clip(p, EPS, 1.0 - EPS)
    return -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))


# ---------------------------------------------------------------- feed-forward

def dense_layout(inputs: int, hidden: tuple) -> Layout:
    shapes, prev = [], inputs
    for k, width in enumerate(hidden):
        shapes += [(f"W{k}", (prev, width)), (f"b{k}", (width,))]
        prev = width
    shapes += [("Wout", (prev, 1)), ("bout", (1,))]
    return Layout(tuple(shapes))


def dense_init(layout: Layout, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    flat = np.zeros(layout.size, dtype=np.float32)
    v = layout.views(flat)
    for name, shape in layout.shapes:
        if name.startswith("W"):
            v[name][...] = _glorot(rng, shape[0], shape[1], shape)
    return flat


def dense_forward(layout: Layout, flat: np.ndarray, x: np.ndarray, keep: bool = False):
    v = layout.views(flat)
    acts = [x]
    h = x
    k = 0
    while f"W{k}" in v:
        h = np.maximum(h @ v[f"W{k}"] + v[f"b{k}"], 0.0)
        acts.append(h)
        k += 1
    p = sigmoid(h @ v["Wout"] + v["bout"])[:, 0]
    return (p, acts) if keep else p


def dense_grad(layout: Layout, flat: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Mean loss over the batch and its gradient as a flat vector."""
    p, acts = dense_forward(layout, flat, x, keep=True)
    v = layout.views(flat)
    grad = np.zeros_like(flat)
    g = layout.views(grad)
    n = len(y)
    dz = ((p - y) / n)[:, None].astype(np.float32)
    g["Wout"][...] = acts[-1].T @ dz
    g["bout"][...] = dz.sum(0)
    dh = dz @ v["Wout"].T
    k = len(acts) - 2
    while k >= 0:
        dh = dh * (acts[k + 1] > 0)
        g[f"W{k}"][...] = acts[k].T @ dh
        g[f"b{k}"][...] = dh.sum(0)
        if k > 0:
            dh = dh @ v[f"W{k}"].T
        k -= 1
    return float(bce(p, y).mean()), grad


# ------------------------------------------------------------------- recurrent

def lstm_layout(vocab: int, embed: int, units: int) -> Layout:
    return Layout((("E", (vocab, embed)), ("Wx", (embed, 4 * units)), ("Wh", (units, 4 * units)),
                   ("b", (4 * units,)), ("Wout", (units, 1)), ("bout", (1,))))


def lstm_init(layout: Layout, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    flat = np.zeros(layout.size, dtype=np.float32)
    v = layout.views(flat)
    vocab, embed = v["E"].shape
    units = v["Wh"].shape[0]
    v["E"][...] = rng.uniform(-0.05, 0.05, size=(vocab, embed))
    v["Wx"][...] = _glorot(rng, embed, 4 * units, (embed, 4 * units))
    v["Wh"][...] = _orthogonal(rng, units, 4 * units)
    v["b"][units:2 * units] = 1.0
    v["Wout"][...] = _glorot(rng, units, 1, (units, 1))
    return flat


def _reading_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows by their first word, how many rows each step reads, and the ids it reads, step after step.

    Before its first word every row is in the same state, which an extra first
    row of padding goes through for all of them.
    """
    words = ids != 0
    first = np.where(words.any(1), words.argmax(1), ids.shape[1]) if ids.size else np.zeros(len(ids), np.int64)
    order = np.argsort(first, kind="stable")
    reading = 1 + np.searchsorted(first[order], np.arange(ids.shape[1]), side="right")
    padded = np.vstack([np.zeros((1, ids.shape[1]), ids.dtype), ids[order]])
    return order, reading, padded.T[np.arange(len(padded)) < reading[:, None]]


def lstm_forward(layout: Layout, flat: np.ndarray, ids: np.ndarray, keep: bool = False):
    v = layout.views(flat)
    units = v["Wh"].shape[0]
    order, reading, cells = _reading_order(ids)
    # sigmoid(z) is tanh(z / 2) / 2 + 1 / 2, so one tanh serves all gates.
    scale = np.repeat(np.array([0.5, 0.5, 1.0, 0.5], flat.dtype), units)
    shift = np.repeat(np.array([0.5, 0.5, 0.0, 0.5], flat.dtype), units)
    xs = v["E"][cells]                                 # cells x embed
    gates = (xs @ v["Wx"] + v["b"]) * scale            # cells x 4u
    wh = v["Wh"] * scale
    h = np.zeros((len(ids) + 1, units), flat.dtype)
    c = np.zeros_like(h)
    before = np.empty((3, len(cells) if keep else 0, units), flat.dtype)  # h and c before each step, tanh(c) after it
    at, known = 0, 1
    for k in reading:
        h[known:k], c[known:k] = h[0], c[0]
        z = gates[at:at + k]
        z += h[:k] @ wh
        np.tanh(z, out=z)
        z *= scale
        z += shift
        if keep:
            before[0, at:at + k], before[1, at:at + k] = h[:k], c[:k]
        c[:k] *= z[:, units:2 * units]
        c[:k] += z[:, :units] * z[:, 2 * units:3 * units]
        tc = np.tanh(c[:k])
        np.multiply(z[:, 3 * units:], tc, out=h[:k])
        if keep:
            before[2, at:at + k] = tc
        at, known = at + k, k
    h[known:] = h[0]
    last = np.empty_like(h[1:])
    last[order] = h[1:]
    p = sigmoid(last @ v["Wout"] + v["bout"])[:, 0]
    return (p, (order, reading, cells, xs, gates, before, last)) if keep else p


def lstm_grad(layout: Layout, flat: np.ndarray, ids: np.ndarray, y: np.ndarray):
    """Mean loss and gradient by back-propagation through time."""
    p, (order, reading, cells, xs, gates, (h_prev, c_prev, tcs), h_last) = lstm_forward(layout, flat, ids, keep=True)
    v = layout.views(flat)
    grad = np.zeros_like(flat)
    g = layout.views(grad)
    units = v["Wh"].shape[0]
    dz_out = ((p - y) / len(y))[:, None].astype(np.float32)
    g["Wout"][...] = h_last.T @ dz_out
    g["bout"][...] = dz_out.sum(0)
    dh = np.vstack([np.zeros((1, units), flat.dtype), (dz_out @ v["Wout"].T)[order]])
    dc = np.zeros_like(dh)
    i, f, gg, o = (gates[:, q * units:(q + 1) * units] for q in range(4))
    to_c = o * (1.0 - tcs * tcs)
    # What turns a gradient of c (of h for the output gate) into those of the gates, for all steps at once.
    dzs = np.stack([gg * i * (1.0 - i), c_prev * f * (1.0 - f), i * (1.0 - gg * gg), tcs * o * (1.0 - o)], axis=1)
    wh_t = np.ascontiguousarray(v["Wh"].T)
    at, known = len(cells), len(dh)
    for k in reading[::-1]:
        # Rows that had no word yet share the state of the padding row, and so its gradient.
        if k < known:
            dh[0] += dh[k:known].sum(0)
            dc[0] += dc[k:known].sum(0)
        at, known = at - k, k
        dz = dzs[at:at + k]
        dck = dc[:k]
        dck += dh[:k] * to_c[at:at + k]
        dz[:, :3] *= dck[:, None]
        dz[:, 3] *= dh[:k]
        np.matmul(dz.reshape(k, -1), wh_t, out=dh[:k])
        dck *= f[at:at + k]
    dzs = dzs.reshape(len(cells), -1)
    g["Wh"][...] = h_prev.T @ dzs
    g["b"][...] = dzs.sum(0)
    g["Wx"][...] = xs.T @ dzs
    by_id = np.argsort(cells, kind="stable")
    used, starts = np.unique(cells[by_id], return_index=True)
    g["E"][used] = np.add.reduceat((dzs @ v["Wx"].T)[by_id], starts, axis=0)
    return float(bce(p, y).mean()), grad


# ------------------------------------------------------------------------ Adam

class Adam:
    """Adam with the usual defaults; state is (m, v, step) beside the weights."""

    def __init__(self, lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps

    def step(self, w: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray, t: int) -> int:
        t += 1
        lr_t = self.lr * np.sqrt(1.0 - self.beta2 ** t) / (1.0 - self.beta1 ** t)
        for a in range(0, len(w), ADAM_SLICE):
            ws, gs, ms, vs = (x[a:a + ADAM_SLICE] for x in (w, grad, m, v))
            ms *= self.beta1
            ms += (1.0 - self.beta1) * gs
            vs *= self.beta2
            vs += (1.0 - self.beta2) * gs * gs
            ws -= (lr_t * ms / (np.sqrt(vs) + self.eps)).astype(w.dtype)
        return t
