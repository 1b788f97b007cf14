"""Feed-forward regressor d-64-40-25-1 with ReLU, trained by full-batch Adam.

Weights start as in common deep-learning defaults (uniform in
+-1/sqrt(fan_in)) from a fixed seed. :func:`adam_steps` runs a number of
full passes over the rows it is given and returns the new state.
"""

from __future__ import annotations

import numpy as np

HIDDEN = (64, 40, 25)
# Rows that pass through the network at once: their activations stay in the processor's cache.
BLOCK_ROWS = 256
# Running means below this are taken as 0, looked at once in so many steps.
TINY, FLUSH_STEPS = 1e-30, 100
# Prices from here on are fitted in double precision.
LARGE = 1e12


def init_weights(d: int, seed: int = 42, hidden=HIDDEN) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = [d, *hidden, 1]
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(max(fan_in, 1))
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def forward(params, X):
    acts = [X]
    h = X
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i]
        h += params[2 * i + 1]
        if i < n_layers - 1:
            np.maximum(h, 0.0, out=h)
        acts.append(h)
    return acts


def predict(params, X) -> np.ndarray:
    return forward(params, X)[-1][:, 0]


def gradients(params, X, y):
    """Mean-squared-error loss over all rows and its gradient for every parameter."""
    n = X.shape[0]
    loss, grads = _block_gradients(params, X[:BLOCK_ROWS], y[:BLOCK_ROWS], n)
    for start in range(BLOCK_ROWS, n, BLOCK_ROWS):
        more, block = _block_gradients(params, X[start:start + BLOCK_ROWS], y[start:start + BLOCK_ROWS], n)
        loss += more
        for g, b in zip(grads, block):
            g += b
    return loss, grads


def _block_gradients(params, X, y, n):
    """What some of ``n`` rows add to the loss and its gradient."""
    acts = forward(params, X)
    err = acts[-1][:, 0] - y
    loss = float(np.sum(err ** 2) / n)
    delta = err[:, None] * err.dtype.type(2.0 / n)
    ones = np.ones(len(err), dtype=err.dtype)
    grads = [None] * len(params)
    for i in reversed(range(len(params) // 2)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = ones @ delta
        if i > 0:
            # The last layer has one output: a plain product is faster than one of matrices.
            weights = params[2 * i].T
            delta = delta * weights if len(weights) == 1 else delta @ weights
            delta *= acts[i] > 0
    return loss, grads


def _joined(arrays):
    """One vector of all entries, and the arrays as views of it."""
    flat = np.concatenate([a.ravel() for a in arrays])
    ends = np.cumsum([a.size for a in arrays])
    return flat, [flat[end - a.size:end].reshape(a.shape) for a, end in zip(arrays, ends)]


def adam_steps(params, m, v, t, X, y, steps, lr, b1=0.9, b2=0.999, eps=1e-8):
    """``steps`` full-batch Adam updates; returns (params, m, v, t)."""
    (p_all, params), (m_all, m), (v_all, v) = _joined(params), _joined(m), _joined(v)
    for _ in range(int(steps)):
        t += 1
        g = np.concatenate([g.ravel() for g in gradients(params, X, y)[1]])
        m_all *= b1
        m_all += (1 - b1) * g
        v_all *= b2
        g *= g
        g *= 1 - b2
        v_all += g
        if t % FLUSH_STEPS == 0:
            # Means of units that no row reaches shrink for ever, and numbers near the smallest are slow.
            m_all[np.abs(m_all) < TINY] = 0.0
            v_all[v_all < TINY] = 0.0
        p_all -= lr / (1.0 - b1 ** t) * m_all / (np.sqrt(v_all / (1.0 - b2 ** t)) + eps)
    return params, m, v, t


def fit_mlp(X, y, *, epochs=1000, lr=0.001, seed=42):
    """Train in single precision, as networks usually are; in double precision where squares of prices need it."""
    kind = np.float32 if np.abs(y).max(initial=0.0) < LARGE else np.float64
    params = [p.astype(kind) for p in init_weights(X.shape[1], seed)]
    zeros = [np.zeros_like(p) for p in params]
    return adam_steps(params, zeros, zeros, 0, X.astype(kind), y.astype(kind), epochs, lr)[0]


class MLPModel:
    def __init__(self, params):
        self.params = params

    def predict(self, X):
        return predict(self.params, X).astype(np.float64)
