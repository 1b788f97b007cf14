"""Histogram regression trees, random forests and gradient boosting (NumPy).

Used inside the grouped tasks of :mod:`fairvalue.ml.fit`, each of which holds
one shard of a run. Features are binned once into at most ``max_bins``
quantile bins; each tree grows level by level from per-node gradient
histograms built with ``bincount`` over blocks of features.
"""

from __future__ import annotations

import math

import numpy as np

MAX_BINS = 64
# Histogram entries summed at once: the arrays of a block stay in the processor's cache.
BLOCK = 32_768


def bin_features(X: np.ndarray, max_bins: int = MAX_BINS):
    """Bin indices per feature (each feature's side by side) and the split thresholds between bins."""
    n, d = X.shape
    B = np.zeros((n, d), dtype=np.min_scalar_type(max_bins), order="F")
    thresholds = []
    for j in range(d):
        col = X[:, j]
        u = np.unique(col)
        if len(u) <= max_bins:
            t = (u[:-1] + u[1:]) / 2.0
        else:
            qs = np.quantile(col, np.linspace(0.0, 1.0, max_bins + 1)[1:-1])
            t = np.unique(qs)
        thresholds.append(t)
        B[:, j] = np.searchsorted(t, col, side="left") if len(t) else 0
    nb = max(1, max((len(t) + 1 for t in thresholds), default=1))
    return B, thresholds, nb


class Tree:
    """A grown tree of 16 bytes a node: feature (a leaf when below 0), left child (the right one
    follows it), and the threshold or, in a leaf, the value."""

    def __init__(self, feature: np.ndarray, left: np.ndarray, threshold: np.ndarray, value: np.ndarray):
        self.f = feature.astype(np.int32)
        self.lc = left.astype(np.int32)
        self.t = np.where(feature >= 0, threshold, value)

    def predict(self, X: np.ndarray) -> np.ndarray:
        node = np.zeros(X.shape[0], dtype=np.int64)
        rows = np.arange(X.shape[0])
        while True:
            f = self.f[node]
            inner = f >= 0
            if not inner.any():
                return self.t[node]
            fi = np.where(inner, f, 0)
            go_left = X[rows, fi] <= self.t[node]
            node = np.where(inner, self.lc[node] + ~go_left, node)


def grow_tree(B, thresholds, nb, g, h, w, *, max_depth, min_leaf, min_split, min_hess,
              reg_lambda, features_per_node, rng, tree_features=None, leaf_value=None):
    """Grow one tree on gradient sums.

    ``g`` and ``h`` are per-row gradient statistics already multiplied by the
    row weight ``w`` (0 for rows outside the sample). A split maximises
    G_L^2/(H_L+l) + G_R^2/(H_R+l) - G^2/(H+l). ``leaf_value(idx)`` overrides
    the default leaf -G/(H+l) (for robust losses).
    """
    n, d = B.shape
    columns = np.asfortranarray(B).T
    allowed = np.arange(d) if tree_features is None else np.asarray(tree_features)
    ntr = np.array([len(t) for t in thresholds])
    cuts, first_cut = np.concatenate([*thresholds, [0.0]]), np.cumsum(ntr) - ntr
    # Rows in the nodes of the present level, and each one's node, counted from the level's first.
    rows = np.nonzero(w > 0)[0]
    lr = np.zeros(rows.size, dtype=np.int64)
    node_of = np.where(w > 0, 0, -1).astype(np.int64)
    if features_per_node is None:
        held = columns if len(allowed) == d else columns[allowed]
        held = held if rows.size == n else held.take(rows, axis=1)
    levels = []
    first, m, depth = 0, 1, 0
    while m:
        if depth >= max_depth or rows.size == 0:
            levels.append((np.full(m, -1), np.full(m, -1), np.zeros(m)))
            break
        # Candidate features per node: all allowed ones, or a fresh random
        # subset of each node (random forests); histograms cover only those.
        if features_per_node is None:
            pick = np.broadcast_to(allowed, (m, len(allowed)))
            bins = held
        else:
            k = min(features_per_node, len(allowed))
            pick = allowed[np.argpartition(rng.random((m, len(allowed))), k - 1, axis=1)[:, :k]]
            bins = columns.ravel().take((pick.T * n).take(lr, axis=1) + rows)
        k = pick.shape[1]
        gr, wr = g[rows], w[rows]
        # Dense histograms while nodes are few; once the node-feature-bin
        # grid outgrows the rows, only the occupied cells are summed.
        best_split = _dense_splits if m * nb <= rows.size else _sparse_splits
        split_feat, split_bin = best_split(
            lr, m, k, nb, bins.T, gr, wr if h is w else h[rows], wr, pick, ntr,
            reg_lambda=reg_lambda, min_leaf=min_leaf, min_split=min_split, min_hess=min_hess)
        split = split_feat >= 0
        child = np.where(split, 2 * (np.cumsum(split) - 1), -1)
        first += m
        levels.append((split_feat, np.where(split, first + child, -1),
                       np.where(split, cuts[np.where(split, first_cut[split_feat] + split_bin, 0)], 0.0)))
        # Rows of split nodes move on to their children.
        moving = np.nonzero(split[lr])[0]
        if moving.size < rows.size:
            rows, lr = rows[moving], lr[moving]
            if features_per_node is None:
                held = held.take(moving, axis=1)
        lr = child[lr] + (columns.ravel().take(split_feat[lr] * n + rows) > split_bin[lr])
        node_of[rows] = first + lr
        m = 2 * int(np.count_nonzero(split))
        depth += 1
    feature, left, threshold = (np.concatenate(part) for part in zip(*levels))
    # Leaf values from the rows that reached each leaf.
    reached = node_of >= 0
    if leaf_value is None:
        size = len(feature)
        sg = np.bincount(node_of[reached], weights=g[reached], minlength=size)
        sh = np.bincount(node_of[reached], weights=h[reached], minlength=size)
        with np.errstate(divide="ignore", invalid="ignore"):
            value = np.where((feature < 0) & (sh + reg_lambda > 0), -sg / (sh + reg_lambda), 0.0)
    else:
        value = np.zeros(len(feature))
        order = np.argsort(node_of, kind="stable")
        leaves, starts = np.unique(node_of[order], return_index=True)
        for leaf, lo, hi in zip(leaves, starts, [*starts[1:], n]):
            if leaf >= 0:
                value[leaf] = leaf_value(order[lo:hi])
    return Tree(feature, left, threshold, value)


def _split_gain(GL, HL, CL, G, H, C, whole, real, *, reg_lambda, min_leaf, min_hess):
    """Gain over the unsplit node's ``whole`` of putting these bins left; -inf where a constraint fails.

    Empty bins of a feature never separate rows, so only ``real`` thresholds count. Where hessians
    are the row weights, both come as one array.
    """
    GR, CR = G - GL, C - CL
    HR = CR if HL is CL else H - HL
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = GL ** 2 / (HL + reg_lambda) + GR ** 2 / (HR + reg_lambda) - whole
    ok = (CL >= min_leaf) & (CR >= min_leaf) & real & np.isfinite(gain)
    if HL is not CL or min_hess > min_leaf:
        ok &= (HL >= min_hess) & (HR >= min_hess)
    return np.where(ok, gain, -np.inf)


def _unsplit(G, H, reg_lambda):
    with np.errstate(divide="ignore", invalid="ignore"):
        return G ** 2 / (H + reg_lambda)


def _dense_splits(lr, m, k, nb, bins, g, h, w, pick, ntr, *, reg_lambda, min_leaf,
                  min_split, min_hess):
    """Best (feature, bin) per node from full per-node histograms."""
    HG, HC = np.empty((m, k, nb)), np.empty((m, k, nb))
    HH = HC if h is w else np.empty((m, k, nb))
    counted = None if (w == 1).all() else w
    step = min(k, max(1, BLOCK // lr.size))
    cell, columns = lr * nb, bins.T
    tiled = {id(v): v if step == 1 or v is None else np.tile(v, step) for v in (g, h, counted)}
    for s in range(0, k, step):
        size = min(step, k - s)
        keys = columns[s:s + size] + cell
        if size > 1:
            keys += np.arange(0, size * m * nb, m * nb)[:, None]
        keys = keys.ravel()
        for H, v in ((HG, g), (HC, counted), *(() if h is w else ((HH, h),))):
            sums = np.bincount(keys, weights=None if v is None else tiled[id(v)][:keys.size], minlength=size * m * nb)
            H[:, s:s + size] = sums.reshape(size, m, nb).transpose(1, 0, 2)
    GL = np.cumsum(HG, axis=2)[:, :, :-1]
    CL = np.cumsum(HC, axis=2)[:, :, :-1]
    HL = CL if h is w else np.cumsum(HH, axis=2)[:, :, :-1]
    G = HG[:, 0, :].sum(axis=1)[:, None, None]
    H = HH[:, 0, :].sum(axis=1)[:, None, None]
    C = HC[:, 0, :].sum(axis=1)
    gain = _split_gain(GL, HL, CL, G, H, C[:, None, None], _unsplit(G, H, reg_lambda),
                       np.arange(nb - 1) < ntr[pick][:, :, None], reg_lambda=reg_lambda,
                       min_leaf=min_leaf, min_hess=min_hess).reshape(m, -1)
    best_flat = np.argmax(gain, axis=1)
    best = gain[np.arange(m), best_flat]
    splits = (C >= min_split) & np.isfinite(best) & (best > 1e-12)
    split_feat = np.where(splits, pick[np.arange(m), best_flat // (nb - 1)], -1)
    split_bin = np.where(splits, best_flat % (nb - 1), 0)
    return split_feat, split_bin


def _sparse_splits(lr, m, k, nb, bins, g, h, w, pick, ntr, *, reg_lambda, min_leaf,
                   min_split, min_hess):
    """Best (feature, bin) per node from the occupied histogram cells only.

    Cells are sorted by (node, feature slot, bin); left sums are running sums
    within each (node, feature slot) segment. Only occupied bins are
    candidates, which loses nothing: a split after an empty bin separates
    the same rows as the split at the last occupied bin before it, and ties
    resolve to the lowest (feature slot, bin) as in the dense search.
    """
    # One number holds an entry's node, feature slot, bin and row from high to low bits, so plain
    # sorting groups the cells and keeps the order of rows in each.
    low, bin_bits, slot_bits = int(lr.size).bit_length(), int(nb).bit_length(), int(k).bit_length()
    slots = np.arange(k)[:, None] << (bin_bits + low)
    entries = ((bins.T.astype(np.int64) << low) + ((lr << (slot_bits + bin_bits + low)) + np.arange(lr.size)) + slots).ravel()
    entries.sort()
    row = entries & ((1 << low) - 1)
    entries >>= low
    new = np.r_[True, entries[1:] != entries[:-1]]
    cells, inv = entries[new], np.cumsum(new) - 1
    sg = np.bincount(inv, weights=g[row])
    sc = np.bincount(inv, weights=w[row])
    sh = sc if h is w else np.bincount(inv, weights=h[row])
    seg = cells >> bin_bits
    pos = np.arange(cells.size)
    first = np.maximum.accumulate(np.where(np.r_[True, seg[1:] != seg[:-1]], pos, 0))

    def running(v):
        c = np.cumsum(v)
        return c - (c - v)[first]

    node, slot = seg >> slot_bits, seg & ((1 << slot_bits) - 1)
    G = np.bincount(lr, weights=g, minlength=m)
    C = np.bincount(lr, weights=w, minlength=m)
    H = C if h is w else np.bincount(lr, weights=h, minlength=m)
    b = cells & ((1 << bin_bits) - 1)
    left_count, count = running(sc), C[node]
    gain = _split_gain(running(sg), left_count if h is w else running(sh), left_count, G[node],
                       count if h is w else H[node], count, _unsplit(G, H, reg_lambda)[node],
                       b < ntr[pick].ravel()[node * k + slot], reg_lambda=reg_lambda, min_leaf=min_leaf,
                       min_hess=min_hess)
    starts = np.nonzero(np.r_[True, node[1:] != node[:-1]])[0]
    present = node[starts]
    best = np.full(m, -np.inf)
    best[present] = np.maximum.reduceat(gain, starts)
    at_best = np.where(gain == best[node], pos, cells.size)
    arg = np.full(m, 0)
    arg[present] = np.minimum.reduceat(at_best, starts)
    splits = (C >= min_split) & np.isfinite(best) & (best > 1e-12)
    arg = np.where(splits, arg, 0)
    split_feat = np.where(splits, pick[np.arange(m), slot[arg]], -1)
    split_bin = np.where(splits, b[arg], 0)
    return split_feat, split_bin


def _features_per_node(rule, d: int) -> int | None:
    if rule in (None, "all", 1.0):
        return None
    if rule == "sqrt":
        return max(1, int(math.sqrt(d)))
    if rule == "log2":
        return max(1, int(math.log2(d))) if d > 1 else 1
    if isinstance(rule, (int, float)):
        return max(1, int(rule * d)) if isinstance(rule, float) else int(rule)
    raise ValueError(f"unknown max_features {rule!r}")


class Ensemble:
    def __init__(self, base: float, trees: list[Tree], scale: float, average: bool):
        self.base, self.trees, self.scale, self.average = base, trees, scale, average

    def predict(self, X: np.ndarray) -> np.ndarray:
        if not self.trees:
            return np.full(X.shape[0], self.base)
        total = np.zeros(X.shape[0])
        for t in self.trees:
            total += t.predict(X)
        if self.average:
            return total / len(self.trees)
        return self.base + self.scale * total


def fit_random_forest(X, y, **settings):
    """Random forest of variance-reduction trees (mean of leaf means)."""
    return Ensemble(0.0, list(forest_trees(X, y, **settings)), 1.0, average=True)


def forest_pieces(X, y, piece_nodes: int, **settings):
    """The forest of :func:`fit_random_forest` in pieces that end once they have ``piece_nodes`` nodes."""
    trees, nodes = [], 0
    for tree in forest_trees(X, y, **settings):
        trees.append(tree)
        nodes += len(tree.f)
        if nodes >= piece_nodes:
            yield Ensemble(0.0, trees, 1.0, average=True)
            trees, nodes = [], 0
    if trees:
        yield Ensemble(0.0, trees, 1.0, average=True)


def forest_trees(X, y, *, n_estimators=100, max_depth=None, max_features="sqrt",
                 min_samples_leaf=1, min_samples_split=2, bootstrap=True, seed=0):
    """Trees of a random forest, one after the other."""
    rng = np.random.default_rng(seed)
    B, thr, nb = bin_features(X)
    n, d = X.shape
    depth = 10 ** 6 if max_depth is None else int(max_depth)
    k = _features_per_node(max_features, d)
    for _ in range(int(n_estimators)):
        if bootstrap:
            w = np.bincount(rng.integers(0, n, n), minlength=n).astype(np.float64)
        else:
            w = np.ones(n)
        # Squared error: gradient -y, hessian 1 per (weighted) row.
        g, h = -y * w, w
        yield grow_tree(B, thr, nb, g, h, w, max_depth=depth, min_leaf=min_samples_leaf,
                        min_split=min_samples_split, min_hess=0.0, reg_lambda=0.0,
                        features_per_node=k, rng=rng)


LOSSES = ("squared_error", "absolute_error", "huber", "quantile")


def fit_gradient_boosting(X, y, *, loss="squared_error", alpha=0.9, n_estimators=100,
                          learning_rate=0.1, max_depth=3, min_samples_leaf=1,
                          min_samples_split=2, subsample=1.0, colsample=1.0,
                          min_child_weight=0.0, reg_lambda=0.0, seed=0):
    """Gradient boosting on a chosen loss (Friedman 2001).

    Trees fit the negative gradient; leaves take the loss-specific line
    search: mean residual (squared), median (absolute), Huber step, or the
    alpha-quantile of residuals (quantile). Rows are subsampled per tree
    without replacement; ``colsample`` picks a feature subset per tree.
    """
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}")
    rng = np.random.default_rng(seed)
    B, thr, nb = bin_features(X)
    n, d = X.shape
    if loss == "squared_error":
        base = float(np.mean(y))
    elif loss == "quantile":
        base = float(np.quantile(y, alpha))
    else:
        base = float(np.median(y))
    F = np.full(n, base)
    trees = []
    n_sub = max(1, int(round(subsample * n))) if subsample < 1.0 else n
    n_cols = max(1, int(round(colsample * d))) if colsample < 1.0 else d
    for _ in range(int(n_estimators)):
        r = y - F
        w = np.zeros(n)
        if n_sub < n:
            w[rng.choice(n, size=n_sub, replace=False)] = 1.0
        else:
            w[:] = 1.0
        tree_features = None if n_cols >= d else np.sort(rng.choice(d, size=n_cols, replace=False))
        leaf_value = None
        if loss == "squared_error":
            neg = r
        elif loss == "absolute_error":
            neg = np.sign(r)
            def leaf_value(idx, r=r, w=w):
                sel = idx[w[idx] > 0]
                return np.median(r[sel]) if sel.size else 0.0
        elif loss == "huber":
            delta = float(np.quantile(np.abs(r[w > 0]), alpha))
            neg = np.where(np.abs(r) <= delta, r, delta * np.sign(r))
            def leaf_value(idx, r=r, w=w, delta=delta):
                sel = idx[w[idx] > 0]
                if not sel.size:
                    return 0.0
                med = np.median(r[sel])
                dev = r[sel] - med
                return med + np.mean(np.sign(dev) * np.minimum(np.abs(dev), delta))
        else:
            neg = np.where(r > 0, alpha, alpha - 1.0)
            def leaf_value(idx, r=r, w=w):
                sel = idx[w[idx] > 0]
                return np.quantile(r[sel], alpha) if sel.size else 0.0
        g, h = -neg * w, w
        tree = grow_tree(B, thr, nb, g, h, w, max_depth=int(max_depth),
                         min_leaf=min_samples_leaf, min_split=min_samples_split,
                         min_hess=min_child_weight, reg_lambda=reg_lambda,
                         features_per_node=None, rng=rng, tree_features=tree_features,
                         leaf_value=leaf_value)
        trees.append(tree)
        F = F + learning_rate * tree.predict(X)
    return Ensemble(base, trees, float(learning_rate), average=False)
