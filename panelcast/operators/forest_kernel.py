"""Regression-forest arithmetic run inside Spark's grouped tasks (one series per task).

Breiman's random forest with every feature tried at each split: each tree is grown on a
bootstrap sample to minimise squared error, cutting at midpoints between distinct values;
the forest predicts the mean of its trees. Trees are grown level by level for all trees at
once, so the work is a few NumPy sorts per level instead of a Python loop per node.

Determinism: tree ``t`` draws its bootstrap from ``default_rng([seed, t])`` and ties between
splits go to the lower feature index, then the lower threshold. Hence a forest of ``n`` trees
is the first ``n`` trees of a larger one, and ``max_depth`` / ``min_samples_split`` only
truncate a fully grown tree (they decide whether a node splits, never which split it takes).
Cross-validation exploits both: one growth per (fold, leaf size) scores every tree count,
depth and minimum split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = 1e-12
_bootstraps: dict[tuple[int, int, int], tuple[np.ndarray, ...]] = {}


@dataclass
class Forest:
    """Flat node arrays over all trees; ``roots[t]`` is the root node of tree ``t``."""

    roots: np.ndarray
    feature: np.ndarray      # split feature, -1 for a leaf
    threshold: np.ndarray    # go left when x <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray        # mean target of the node's bootstrap rows
    n_samples: np.ndarray    # bootstrap rows reaching the node
    depth: np.ndarray
    decrease: np.ndarray     # squared-error decrease of the node's split (0 for leaves)
    tree: np.ndarray         # tree index of each node
    n_features: int

    @property
    def n_trees(self) -> int:
        return len(self.roots)


def bootstrap_indices(n: int, n_trees: int, seed: int = 42) -> np.ndarray:
    """(n_trees, n) row indices drawn with replacement; tree t uses rng([seed, t])."""
    out = np.empty((n_trees, n), dtype=np.int64)
    for t in range(n_trees):
        out[t] = np.random.default_rng([seed, t]).integers(0, n, n)
    return out


def _bootstrap_weights(n: int, n_trees: int, seed: int) -> tuple[np.ndarray, ...]:
    """The distinct rows of every tree's bootstrap: tree, row and draw count, and the place of
    each (tree, row) among them, -1 if it was not drawn.

    They depend on the number of rows only, so the series of a task share them.
    """
    if (n, n_trees, seed) not in _bootstraps:
        if len(_bootstraps) >= 64:
            _bootstraps.clear()
        draws = bootstrap_indices(n, n_trees, seed) + n * np.arange(n_trees)[:, None]
        counts = np.bincount(draws.ravel(), minlength=n_trees * n).reshape(n_trees, n)
        tree_of, boot = np.nonzero(counts)
        place = np.full((n_trees, n), -1)
        place[tree_of, boot] = np.arange(len(boot))
        _bootstraps[n, n_trees, seed] = (tree_of, boot, counts[tree_of, boot].astype(np.float64),
                                         place)
    return _bootstraps[n, n_trees, seed]


def sort_bootstraps(X: np.ndarray, n_trees: int, seed: int = 42
                    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Per feature, the bootstrap rows by (tree, value), and the ranks of features with ties.

    Forests that differ in their limits only share them (see :func:`grow_forest`).
    """
    n, p = X.shape
    _, boot, _, place = _bootstrap_weights(n, n_trees, seed)
    rows = np.empty((p, len(boot)), dtype=np.int64)
    tied = {}
    for f in range(p):
        drawn = place.take(np.argsort(X[:, f], kind="stable"), axis=1).ravel()
        rows[f] = drawn.take(np.flatnonzero(drawn >= 0))
        distinct, rank = np.unique(X[:, f], return_inverse=True)
        if len(distinct) < n:
            tied[f] = rank[boot]
    return rows, tied


def grow_forest(X: np.ndarray, y: np.ndarray, n_trees: int, min_samples_leaf: int = 1,
                max_depth: int | None = None, min_samples_split: int = 2, seed: int = 42,
                presorted: tuple[np.ndarray, dict[int, np.ndarray]] | None = None) -> Forest:
    """Grow ``n_trees`` regression trees on bootstrap samples of (X, y).

    ``presorted`` is what :func:`sort_bootstraps` returns for the same rows, trees and seed.
    """
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, p = X.shape
    # Each tree's bootstrap as distinct rows with their draw counts as weights: copies of a
    # row always fall on the same side of a split, so this equals growing on the copies.
    tree_of, boot, wt, _ = _bootstrap_weights(n, n_trees, seed)
    ys = y[boot]
    # Target sum and draw count of a row as one complex number: one running sum adds both.
    pair = ys * wt + 1j * wt
    depth_limit = np.inf if max_depth is None else max_depth
    min_split = max(min_samples_split, 2 * min_samples_leaf)

    # Per feature, the bootstrap rows by (node, value). A split deals them to its children and
    # keeps that order, so they are sorted only here.
    rows, tied = presorted or sort_bootstraps(X, n_trees, seed)

    # A tree has fewer than two nodes per distinct row.
    most = 2 * len(boot)
    feature, left, right = (np.full(most, -1) for _ in range(3))
    threshold, decrease = np.full(most, np.nan), np.zeros(most)
    value, n_samples = np.empty(most), np.empty(most)
    depth, tree = np.zeros(most, dtype=np.int64), np.empty(most, dtype=np.int64)
    tree[:n_trees] = np.arange(n_trees)

    def describe(first_id: int, k: int, at: np.ndarray, node: np.ndarray, level: int):
        """Record the ``k`` nodes from ``first_id`` on, given each row's node; which may split,
        their numbers of distinct rows, and their sums."""
        w = wt[at]
        cnt = np.bincount(node, weights=w, minlength=k)
        first = np.full(k, len(boot))
        np.minimum.at(first, node, at)
        ref = ys[first]
        dev = ys[at] - ref[node]
        sdev = np.bincount(node, weights=w * dev, minlength=k)
        ssq = np.bincount(node, weights=w * dev * dev, minlength=k)
        value[first_id:first_id + k] = ref + sdev / cnt
        n_samples[first_id:first_id + k] = cnt
        may_split = ((cnt >= min_split) & (level < depth_limit)
                     & (ssq - sdev * sdev / cnt > _EPS * np.maximum(1.0, ssq)))
        total = np.bincount(node, weights=pair.real[at], minlength=k) + 1j * cnt
        return may_split, np.bincount(node, minlength=k), total, (sdev + ref * cnt) ** 2 / cnt

    n_nodes, level = n_trees, 0
    may_split, size, total, unsplit = describe(0, n_trees, np.arange(len(boot)), tree_of, 0)
    nodes = np.flatnonzero(may_split)
    rows = rows[:, may_split[tree_of]]      # every feature has a tree's rows at the same places
    size, total, unsplit = size[nodes], total[nodes], unsplit[nodes]
    while len(nodes):
        k = len(nodes)
        ends = np.cumsum(size)
        starts = ends - size
        seg = np.repeat(np.arange(k), size)
        # Sums left of each cut. Taking a node's total off at the next one starts it at zero.
        sums = pair.take(rows)
        sums[:, starts[1:]] -= total[:-1]
        np.cumsum(sums, axis=1, out=sums)
        ls, lc = sums.real, sums.imag
        rs, rc = total.real[seg] - ls, total.imag[seg] - lc
        gain = ls * ls
        gain /= lc
        with np.errstate(divide="ignore", invalid="ignore"):
            gain += np.divide(np.square(rs, out=rs), rc, out=rs)
        if min_samples_leaf > 1:
            np.copyto(gain, -np.inf, where=(lc < min_samples_leaf) | (rc < min_samples_leaf))
        for f, rank in tied.items():        # no cut between equal values
            r = rank.take(rows[f])
            gain[f, :-1][r[1:] == r[:-1]] = -np.inf
        gain[:, ends - 1] = -np.inf
        g_node = np.maximum.reduceat(gain, starts, axis=1)
        f_node = np.argmax(g_node, axis=0)                      # lowest feature wins ties
        g_top = g_node[f_node, np.arange(k)]
        split = np.isfinite(g_top)
        n_split = int(split.sum())
        if n_split == 0:
            break
        at = np.flatnonzero((gain[f_node[seg], np.arange(len(seg))] == g_top[seg]) & split[seg])
        cut = at[np.flatnonzero(np.diff(seg[at], prepend=-1))]  # lowest threshold wins ties
        f0 = f_node[split]
        lo, hi = X[boot[rows[f0, cut]], f0], X[boot[rows[f0, cut + 1]], f0]
        thr = (lo + hi) / 2.0
        thr = np.where(thr >= hi, lo, thr)
        # Children are numbered in the order of their parents' numbers.
        parents = nodes[split]
        slot = np.empty(n_split, dtype=np.int64)
        slot[np.argsort(parents, kind="stable")] = 2 * np.arange(n_split)
        feature[parents], threshold[parents] = f0, thr
        decrease[parents] = g_top[split] - unsplit[split]
        left[parents], right[parents] = n_nodes + slot, n_nodes + slot + 1
        level += 1
        depth[n_nodes:n_nodes + 2 * n_split] = level
        tree[left[parents]] = tree[right[parents]] = tree[parents]
        # Deal the rows of split nodes to the children; rows of finished ones leave.
        moves = split[seg]
        moving, parent = rows[0, moves], (np.cumsum(split) - 1)[seg[moves]]
        go_right = X[boot[moving], f0[parent]] > thr[parent]
        child = slot[parent] + go_right
        may_split, size, total, unsplit = describe(n_nodes, 2 * n_split, moving, child, level)
        side = np.zeros(len(boot), dtype=np.uint8)
        side[moving] = may_split[child] * (1 + go_right)
        sides = side.take(rows).ravel()
        rows = np.concatenate([rows.ravel().take(np.flatnonzero(sides == s)).reshape(p, -1)
                               for s in (1, 2)], axis=1)
        kept = np.concatenate([slot[may_split[slot]], slot[may_split[slot + 1]] + 1])
        nodes, size, total, unsplit = n_nodes + kept, size[kept], total[kept], unsplit[kept]
        n_nodes += 2 * n_split

    return Forest(roots=np.arange(n_trees), n_features=p, **{
        name: column[:n_nodes].copy() for name, column in {
            "feature": feature, "threshold": threshold, "left": left, "right": right,
            "value": value, "n_samples": n_samples, "depth": depth, "decrease": decrease,
            "tree": tree}.items()})


def tree_predictions(forest: Forest, X: np.ndarray, n_trees: int | None = None,
                     max_depth: int | None = None, min_samples_split: int = 2) -> np.ndarray:
    """(n_trees, rows) predictions, stopping early at ``max_depth`` or small nodes."""
    X = np.asarray(X, dtype=np.float64)
    t = forest.n_trees if n_trees is None else n_trees
    m = X.shape[0]
    cur = np.repeat(forest.roots[:t, None], m, axis=1)
    cols = np.broadcast_to(np.arange(m), cur.shape)
    limit = np.inf if max_depth is None else max_depth
    while True:
        f = forest.feature[cur]
        go_on = (f >= 0) & (forest.depth[cur] < limit) & (forest.n_samples[cur] >= min_samples_split)
        if not go_on.any():
            break
        xv = X[cols[go_on], f[go_on]]
        node = cur[go_on]
        cur[go_on] = np.where(xv <= forest.threshold[node], forest.left[node], forest.right[node])
    return forest.value[cur]


def leaves(forest: Forest, X: np.ndarray) -> np.ndarray:
    """(n_trees, rows) leaf that each row reaches in each tree."""
    X = np.asarray(X, dtype=np.float64)
    cur = np.repeat(forest.roots[:, None], X.shape[0], axis=1)
    tree, row = np.nonzero(forest.feature[cur] >= 0)
    while len(tree):
        node = cur[tree, row]
        node = np.where(X[row, forest.feature[node]] <= forest.threshold[node],
                        forest.left[node], forest.right[node])
        cur[tree, row] = node
        inner = forest.feature[node] >= 0
        tree, row = tree[inner], row[inner]
    return cur


def truncated_values(forest: Forest, max_depth: int | None, min_samples_split: int) -> np.ndarray:
    """Per node, the value predicted below it if trees stop at ``max_depth`` or small nodes."""
    value, limit = forest.value.copy(), np.inf if max_depth is None else max_depth
    stops = (forest.depth >= limit) | (forest.n_samples < min_samples_split)
    # Whatever lies below a node that stops is deeper and no larger, so it stops as well.
    parents = np.flatnonzero(stops & (forest.feature >= 0))
    for depth in np.unique(forest.depth[parents]):
        level = parents[forest.depth[parents] == depth]
        value[forest.left[level]] = value[forest.right[level]] = value[level]
    return value


def forest_mean(per_tree: np.ndarray) -> np.ndarray:
    """Mean over trees, exact when all trees agree (first tree as reference)."""
    ref = per_tree[0]
    return ref + (per_tree - ref).mean(axis=0)


def predict(forest: Forest, X: np.ndarray, **truncation) -> np.ndarray:
    """Forest prediction: the mean of the (optionally truncated) trees."""
    return forest_mean(tree_predictions(forest, X, **truncation))


def importances(forest: Forest) -> np.ndarray:
    """Impurity-decrease importance: per tree normalised to 1, averaged over trees that split.

    All zeros when no tree splits.
    """
    p = forest.n_features
    split = forest.feature >= 0
    per_tree = np.zeros((forest.n_trees, p))
    np.add.at(per_tree, (forest.tree[split], forest.feature[split]), forest.decrease[split])
    totals = per_tree.sum(axis=1)
    used = totals > 0
    if not used.any():
        return np.zeros(p)
    mean = (per_tree[used] / totals[used, None]).mean(axis=0)
    return mean / mean.sum()


def to_arrays(forest: Forest) -> dict:
    """Plain lists for a model-table row."""
    return {
        "tree_roots": forest.roots.astype(int).tolist(),
        "node_feature": forest.feature.astype(int).tolist(),
        "node_threshold": np.nan_to_num(forest.threshold, nan=0.0).tolist(),
        "node_left": forest.left.astype(int).tolist(),
        "node_right": forest.right.astype(int).tolist(),
        "node_value": forest.value.tolist(),
        "node_samples": forest.n_samples.astype(int).tolist(),
        "node_depth": forest.depth.astype(int).tolist(),
    }


def from_arrays(row, n_features: int) -> Forest:
    """Rebuild a forest from a model-table row."""
    feature = np.asarray(row["node_feature"], dtype=np.int64)
    roots = np.asarray(row["tree_roots"], dtype=np.int64)
    tree = np.zeros(len(feature), dtype=np.int64)
    return Forest(roots=roots, feature=feature,
                  threshold=np.asarray(row["node_threshold"], dtype=np.float64),
                  left=np.asarray(row["node_left"], dtype=np.int64),
                  right=np.asarray(row["node_right"], dtype=np.int64),
                  value=np.asarray(row["node_value"], dtype=np.float64),
                  n_samples=np.asarray(row["node_samples"], dtype=np.float64),
                  depth=np.asarray(row["node_depth"], dtype=np.int64),
                  decrease=np.zeros(len(feature)), tree=tree, n_features=n_features)
