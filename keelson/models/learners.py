"""Boosted learners fitted on weighted cells.

Every learner takes ``X`` (distinct feature vectors, one row per cell and
label), ``y`` (0/1) and ``c`` (how many records share that vector and
label). Because all records of a cell are identical to the learner, fitting
on cells with their counts gives the same model as fitting on the records:
row subsampling becomes
binomial counts, and every sum over records becomes a weighted sum over
cells.

Models expose ``score(X)`` (a real-valued margin or probability) and
``predict(X)`` (a 0/1 label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from keelson.models.trees import (
    Binned,
    Tree,
    gini_score,
    grow,
    leaf_values,
    newton_score,
    variance_score,
)

EPS = np.finfo(np.float64).eps


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


@dataclass
class Additive:
    """A sum of trees plus a base margin; label 1 when the margin is positive."""

    base: float
    trees: list[Tree]

    def score(self, X: np.ndarray) -> np.ndarray:
        s = np.full(len(X), self.base)
        for t in self.trees:
            s += t.predict(X)
        return s

    def predict(self, X: np.ndarray) -> np.ndarray:
        return (self.score(X) > 0).astype(np.int64)

    def importances(self, n_features: int) -> np.ndarray:
        """Mean per-tree share of split gain per feature, summing to 1."""
        total = np.zeros(n_features)
        for t in self.trees:
            inner = t.left >= 0
            per = np.bincount(t.feature[inner], t.gain[inner].astype(np.float64), n_features)
            if per.sum() > 0:
                total += per / per.sum()
        return total / total.sum() if total.sum() > 0 else total


def fit_adaboost(
    X: np.ndarray, y: np.ndarray, c: np.ndarray, *, rounds: int, rate: float, seed: int = 0
) -> Additive:
    """Real AdaBoost with one-split stumps (Friedman, Hastie, Tibshirani 2000).

    With y in {-1, +1}, each stump's leaf scores f = 0.5 ln(p / (1 - p)) from
    its clipped weighted positive share p; records weigh exp(-rate * y * F),
    F the running sum, and the label is the sign of the final sum.
    """
    data = Binned.of(X)
    y = y.astype(np.float64)
    c = c.astype(np.float64)
    ys = 2.0 * y - 1.0
    F = np.zeros(len(X))
    stumps = []
    for _ in range(rounds):
        w = c * np.exp(-rate * ys * F)
        w = w / w.sum()
        pos = w * y
        tree, leaf = grow(data, pos, w, c, max_depth=1, score=gini_score, min_count=1.0)
        p = np.clip(leaf_values(leaf, pos, w, len(tree.feature), default=0.5), EPS, 1 - EPS)
        tree.value = 0.5 * np.log(p / (1 - p))
        F += tree.value[leaf]
        stumps.append(tree)
    return Additive(0.0, stumps)


def fit_gradient_boosting(
    X: np.ndarray,
    y: np.ndarray,
    c: np.ndarray,
    *,
    rounds: int,
    max_depth: int,
    min_leaf: float,
    rate: float,
    max_features: int | None = None,
    seed: int = 0,
) -> Additive:
    """Log-loss gradient boosting with Newton leaf values (Friedman 2001).

    Starts from the prior log-odds; each tree is fitted to the residuals
    y - p by squared-error reduction and its leaves take
    sum(residual) / sum(p (1 - p)), scaled by the learning rate. ``max_features``
    says how many random features a node tries (None: all).
    """
    data = Binned.of(X)
    y = y.astype(np.float64)
    c = c.astype(np.float64)
    p0 = float(np.clip((c * y).sum() / c.sum(), EPS, 1 - EPS))
    base = float(np.log(p0 / (1 - p0)))
    F = np.full(len(X), base)
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(rounds):
        p = _sigmoid(F)
        res = y - p
        tree, leaf = grow(
            data, c * res, c, c, max_depth=max_depth, score=variance_score, min_count=min_leaf, tried=max_features, rng=rng
        )
        tree.value = rate * leaf_values(leaf, c * res, c * p * (1 - p), len(tree.feature))
        F += tree.value[leaf]
        out.append(tree)
    return Additive(base, out)


def fit_regularized_boosting(
    X: np.ndarray,
    y: np.ndarray,
    c: np.ndarray,
    *,
    rounds: int,
    max_depth: int,
    min_child_weight: float,
    gamma: float,
    subsample: float,
    colsample: float,
    lam: float = 1.0,
    rate: float = 0.1,
    seed: int = 0,
) -> Additive:
    """Second-order logistic boosting (Chen and Guestrin 2016).

    Per round a binomial share of each cell's records is sampled and a
    subset of features chosen for the tree; with g = p - y and h = p(1 - p)
    a split needs G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)
    above gamma and a hessian sum of at least ``min_child_weight`` on both
    sides; a leaf is -rate * G / (H + lambda). Starts at probability 0.5.
    """
    data = Binned.of(X)
    y = y.astype(np.float64)
    c = c.astype(np.int64)
    d = X.shape[1]
    k = max(1, int(colsample * d))
    F = np.zeros(len(X))
    out = []
    for r in range(rounds):
        rng = np.random.default_rng([seed, r])
        cs = rng.binomial(c, subsample).astype(np.float64) if subsample < 1 else c.astype(np.float64)
        mask = np.zeros(d, dtype=bool)
        mask[rng.choice(d, size=k, replace=False)] = True
        p = _sigmoid(F)
        g = cs * (p - y)
        h = cs * p * (1 - p)
        tree, _ = grow(
            data,
            g,
            h,
            cs,
            max_depth=max_depth,
            score=newton_score,
            lam=lam,
            min_count=0.0,
            min_s2=min_child_weight,
            min_gain=gamma,
            feature_mask=mask,
        )
        leaf = tree.apply(X)
        tree.value = rate * leaf_values(leaf, -g, h, len(tree.feature), lam=lam)
        F += tree.value[leaf]
        out.append(tree)
    return Additive(0.0, out)
