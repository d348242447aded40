"""The vectorised kernels against plain, slow reference computations."""

from __future__ import annotations

import numpy as np

from panelcast.operators import forest_kernel as fk


def _naive_tree(X, y, w, min_leaf, depth=0):
    """Exhaustive best split per node, ties to the lower feature then the lower threshold."""
    n = w.sum()
    mean = (w * y).sum() / n
    sse = (w * (y - mean) ** 2).sum()
    node = {"value": mean, "n": n}
    if n < 2 * min_leaf or sse <= 1e-12 * max(1.0, (w * (y - y[0]) ** 2).sum()):
        return node
    best = None
    for f in range(X.shape[1]):
        vals = np.unique(X[:, f])
        for lo, hi in zip(vals[:-1], vals[1:]):
            left = X[:, f] <= lo
            wl, wr = w[left].sum(), w[~left].sum()
            if wl < min_leaf or wr < min_leaf:
                continue
            sl, sr = (w * y)[left].sum(), (w * y)[~left].sum()
            gain = sl * sl / wl + sr * sr / wr
            if best is None or gain > best[0]:
                thr = (lo + hi) / 2.0
                best = (gain, f, thr if thr < hi else lo)
    if best is None:
        return node
    _, f, thr = best
    left = X[:, f] <= thr
    node.update(feature=f, threshold=thr,
                left=_naive_tree(X[left], y[left], w[left], min_leaf, depth + 1),
                right=_naive_tree(X[~left], y[~left], w[~left], min_leaf, depth + 1))
    return node


def _naive_predict(node, x):
    while "feature" in node:
        node = node["left"] if x[node["feature"]] <= node["threshold"] else node["right"]
    return node["value"]


def test_forest_equals_naive_trees():
    rng = np.random.default_rng(11)
    n, p = 30, 4
    X = np.round(rng.normal(size=(n, p)), 1)          # ties in feature values
    y = np.round(rng.normal(size=n) * 1e5 + 1e6)       # whole amounts, as monthly sales are
    Xq = np.round(rng.normal(size=(25, p)), 1)
    for leaf in (1, 2, 4):
        forest = fk.grow_forest(X, y, 12, leaf, seed=42)
        per_tree = fk.tree_predictions(forest, Xq)
        draws = fk.bootstrap_indices(n, 12, 42)
        for t in range(12):
            counts = np.bincount(draws[t], minlength=n)
            keep = counts > 0
            tree = _naive_tree(X[keep], y[keep], counts[keep].astype(float), leaf)
            naive = np.array([_naive_predict(tree, x) for x in Xq])
            assert np.allclose(per_tree[t], naive, rtol=1e-12), (leaf, t)


def test_forest_learns_a_planted_lag_relation():
    rng = np.random.default_rng(2)
    n = 90
    X = rng.normal(size=(n, 6))
    y = 1e6 + 2e5 * X[:, 0] + 1e4 * rng.normal(size=n)
    train = np.arange(n) < 72
    f = fk.grow_forest(X[train], y[train], 100, 1)
    pred = fk.predict(f, X[~train])
    resid = y[~train] - pred
    r2 = 1 - (resid ** 2).sum() / ((y[~train] - y[~train].mean()) ** 2).sum()
    assert r2 > 0.7
