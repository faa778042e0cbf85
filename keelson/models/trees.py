"""Level-wise growth of decision trees over weighted cells.

A cell is one distinct feature vector (with its label), carrying summed
statistics, weights or gradient sums. Spark
builds the cells (see :mod:`keelson.models.cells`); this module grows trees on
them with histogram arithmetic. Per tree level every node's statistics are
accumulated per (node, feature, value) with ``numpy.bincount``, the gain of
every candidate split is evaluated at once, and the best allowed split per
node is kept. Work per level grows with cells x features, never with rows.

Split thresholds sit halfway between neighbouring values present at the
node, so a fractional input (a fold average of 0/1 predictions) is routed by
which side it is closer to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Tree:
    """A binary tree as flat arrays; ``left[i] < 0`` marks a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    def apply(self, X: np.ndarray) -> np.ndarray:
        """Leaf index of every row."""
        node = np.zeros(len(X), dtype=np.int64)
        for _ in range(self.depth):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            f = self.feature[node]
            go_left = X[np.arange(len(X)), np.maximum(f, 0)] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
        return node

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.value[self.apply(X)]


@dataclass
class Binned:
    """Features as value indices, with the sorted distinct values per feature."""

    X: np.ndarray
    B: np.ndarray
    values: list[np.ndarray]
    nbins: int = field(init=False)

    def __post_init__(self):
        self.nbins = max(1, max(len(v) for v in self.values))

    @classmethod
    def of(cls, X: np.ndarray) -> Binned:
        X = np.asarray(X, dtype=np.float64)
        values, cols = [], []
        for j in range(X.shape[1]):
            u, inv = np.unique(X[:, j], return_inverse=True)
            values.append(u)
            cols.append(inv)
        B = np.stack(cols, axis=1) if cols else np.zeros((len(X), 0), dtype=np.int64)
        return cls(X, B.astype(np.int64), values)


# Criteria: the score of a node from its two statistics; gain = L + R - parent.
def gini_score(s1, s2, lam=0.0):
    """Weighted class purity: (P^2 + N^2) / W, with s1 = P and s2 = W."""
    with np.errstate(divide="ignore", invalid="ignore"):
        out = (s1 * s1 + (s2 - s1) ** 2) / s2
    return np.where(s2 > 0, out, 0.0)


def variance_score(s1, s2, lam=0.0):
    """Squared-error reduction: G^2 / W, with s1 = sum of residuals, s2 = W."""
    with np.errstate(divide="ignore", invalid="ignore"):
        out = s1 * s1 / s2
    return np.where(s2 > 0, out, 0.0)


def newton_score(s1, s2, lam=1.0):
    """Second-order gain: G^2 / (H + lambda), with s1 = G and s2 = H."""
    return s1 * s1 / (s2 + lam)


def histograms(B: np.ndarray, pos: np.ndarray, stats, L: int, nb: int) -> list[np.ndarray]:
    """Per (node position, feature, bin) sums of each statistic, shape (L, d, nb).

    Rows with a negative position (already in a leaf) are skipped.
    """
    d = B.shape[1]
    base = np.where(pos >= 0, pos, L) * nb
    size = (L + 1) * nb
    out = []
    for s in stats:
        h = np.empty((L + 1, d, nb))
        for j in range(d):
            h[:, j, :] = np.bincount(base + B[:, j], s, size).reshape(L + 1, nb)
        out.append(h[:L])
    return out


def select_splits(
    h1: np.ndarray,
    h2: np.ndarray,
    hc: np.ndarray,
    values: list[np.ndarray],
    *,
    score=gini_score,
    lam: float = 0.0,
    min_count: float = 1.0,
    min_s2: float = 0.0,
    min_gain: float = 1e-12,
    feature_mask: np.ndarray | None = None,
    bin_thresholds: list[np.ndarray] | None = None,
    tried: int | None = None,
    rng: np.random.Generator | None = None,
):
    """Best allowed split of every node from its histograms.

    Returns (split, feature, threshold, gain) per node. Thresholds fall
    halfway between neighbouring values present at the node, or, with
    ``bin_thresholds``, on the fixed upper edge of the chosen bin so that
    binned training rows and raw scoring rows are routed alike. With ``tried``
    each node looks at so many features only, drawn with ``rng`` from those that vary there.
    """
    L, d, nb = h1.shape
    allowed_f = np.ones(d, dtype=bool) if feature_mask is None else feature_mask.astype(bool)
    c1, c2, cc = h1.cumsum(2), h2.cumsum(2), hc.cumsum(2)
    t1, t2, tc = c1[:, :, -1:], c2[:, :, -1:], cc[:, :, -1:]
    gain = score(c1, c2, lam) + score(t1 - c1, t2 - c2, lam) - score(t1, t2, lam)
    ok = (cc >= min_count) & (tc - cc >= min_count)
    if min_s2 > 0:
        ok &= (c2 >= min_s2) & (t2 - c2 >= min_s2)
    present = hc > 0
    nonconst = (present.sum(2) >= 2) & allowed_f[None, :]
    if tried is not None:
        draws = np.where(nonconst, rng.random(nonconst.shape), np.inf)
        nonconst &= draws.argsort(axis=1).argsort(axis=1) < tried
    cand_full = np.where(ok & nonconst[:, :, None], gain, -np.inf)
    best_b = np.argmax(cand_full, axis=2)
    cand = np.take_along_axis(cand_full, best_b[:, :, None], 2)[:, :, 0]
    best_f = np.argmax(cand, axis=1)
    best_gain = cand[np.arange(L), best_f]
    split = np.isfinite(best_gain) & (best_gain > min_gain)
    thr = np.zeros(L)
    for li in np.nonzero(split)[0]:
        f = int(best_f[li])
        b = int(best_b[li, f])
        if bin_thresholds is not None:
            edges = bin_thresholds[f]
            thr[li] = float(edges[min(b, len(edges) - 1)])
        else:
            u = values[f]
            nxt = b + 1 + int(np.argmax(present[li, f, b + 1:])) if b + 1 < nb else b
            thr[li] = float((u[b] + u[min(nxt, len(u) - 1)]) / 2.0)
    return split, best_f, thr, best_gain


class TreeBuilder:
    """A tree grown one level at a time; the frontier is the deepest level."""

    def __init__(self):
        self.feats, self.thrs, self.lefts, self.rights, self.gains = [0], [0.0], [-1], [-1], [0.0]
        self.frontier = np.array([0], dtype=np.int64)
        self.depth = 0

    def split_frontier(self, split, best_f, thr, gain) -> tuple[np.ndarray, np.ndarray]:
        """Split the chosen frontier nodes; returns left and right child positions."""
        L = len(self.frontier)
        child_l = np.full(L, -1)
        child_r = np.full(L, -1)
        new_nodes = []
        for li in np.nonzero(split)[0]:
            node = int(self.frontier[li])
            self.feats[node], self.thrs[node], self.gains[node] = int(best_f[li]), float(thr[li]), float(gain[li])
            for _ in (0, 1):
                self.feats.append(0)
                self.thrs.append(0.0)
                self.lefts.append(-1)
                self.rights.append(-1)
                self.gains.append(0.0)
            self.lefts[node], self.rights[node] = len(self.feats) - 2, len(self.feats) - 1
            child_l[li], child_r[li] = len(new_nodes), len(new_nodes) + 1
            new_nodes += [self.lefts[node], self.rights[node]]
        if new_nodes:
            self.depth += 1
        self.frontier = np.array(new_nodes, dtype=np.int64)
        return child_l, child_r

    def tree(self) -> Tree:
        """The tree so far, in compact arrays (thresholds and values stay exact)."""
        feature_type = np.int8 if max(self.feats, default=0) < 128 else np.int32
        return Tree(
            feature=np.array(self.feats, dtype=feature_type),
            threshold=np.array(self.thrs, dtype=np.float64),
            left=np.array(self.lefts, dtype=np.int32),
            right=np.array(self.rights, dtype=np.int32),
            value=np.zeros(len(self.feats)),
            gain=np.array(self.gains, dtype=np.float32),
            depth=self.depth,
        )

    def frontier_positions(self, X: np.ndarray) -> np.ndarray:
        """Frontier position of each row, or -1 for rows already in a leaf."""
        node = self.tree().apply(X)
        lookup = np.full(len(self.feats), -1, dtype=np.int64)
        lookup[self.frontier] = np.arange(len(self.frontier))
        return lookup[node]


def grow(
    data: Binned,
    s1: np.ndarray,
    s2: np.ndarray,
    count: np.ndarray,
    *,
    max_depth: int,
    **select,
) -> tuple[Tree, np.ndarray]:
    """Grow one tree on local cells; returns it (values unset) and each row's leaf.

    ``count`` is the weight that ``min_count`` limits per child (records);
    ``min_s2`` limits the second statistic per child (hessian).
    """
    m, d = data.B.shape
    nb = data.nbins
    builder = TreeBuilder()
    row_node = np.zeros(m, dtype=np.int64)
    pos = np.zeros(m, dtype=np.int64)
    stats = (s1, s2, count)
    for _ in range(max_depth):
        if len(builder.frontier) == 0:
            break
        h1, h2, hc = histograms(data.B, pos, stats, len(builder.frontier), nb)
        split, best_f, thr, gain = select_splits(h1, h2, hc, data.values, **select)
        if not split.any():
            break
        parents = builder.frontier.copy()
        child_l, child_r = builder.split_frontier(split, best_f, thr, gain)
        moving = np.nonzero((pos >= 0) & split[np.maximum(pos, 0)])[0]
        mp = pos[moving]
        go_left = data.X[moving, best_f[mp]] <= thr[mp]
        lefts = np.asarray(builder.lefts)[parents[mp]]
        rights = np.asarray(builder.rights)[parents[mp]]
        row_node[moving] = np.where(go_left, lefts, rights)
        pos = np.full(m, -1, dtype=np.int64)
        pos[moving] = np.where(go_left, child_l[mp], child_r[mp])
    return builder.tree(), row_node


def leaf_values(leaf: np.ndarray, num: np.ndarray, den: np.ndarray, n_nodes: int, lam: float = 0.0, default: float = 0.0) -> np.ndarray:
    """Per-node ratio sum(num) / (sum(den) + lam) over the rows in each leaf."""
    a = np.bincount(leaf, num, n_nodes)
    b = np.bincount(leaf, den, n_nodes) + lam
    with np.errstate(divide="ignore", invalid="ignore"):
        v = a / b
    return np.where(b > 0, v, default)
