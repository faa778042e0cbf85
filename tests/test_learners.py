"""Boosted learners on made-up cells, and hand-computed first steps."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.models import learners as L


def _cells(X, y):
    data = np.c_[X, y]
    u, counts = np.unique(data, axis=0, return_counts=True)
    return u[:, :-1], u[:, -1].astype(int), counts


def _and_of_three(n=2000, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 2, (n, 3)).astype(float)
    return X, (X.sum(1) == 3).astype(int)


def test_adaboost_first_stump_scores():
    X = np.array([[0.0], [0.0], [1.0], [1.0]])
    m = L.fit_adaboost(X, np.array([0, 1, 0, 1]), np.array([80, 20, 20, 80]), rounds=1, rate=0.75)
    leaves = m.trees[0].value[m.trees[0].left < 0]
    assert sorted(leaves) == pytest.approx([-0.693147, 0.693147], abs=1e-6)


def test_regularized_boosting_first_split():
    X = np.array([[0.0], [1.0]])
    m = L.fit_regularized_boosting(
        X, np.array([0, 1]), np.array([20, 20]), rounds=1, max_depth=1,
        min_child_weight=0, gamma=0, subsample=1, colsample=1,
    )
    t = m.trees[0]
    assert t.gain[0] == pytest.approx(33.333333, abs=1e-5)
    assert sorted(t.value[t.left < 0]) == pytest.approx([-0.166667, 0.166667], abs=1e-6)


@pytest.mark.parametrize("kind", ["gb", "booster"])
def test_depth_matters_for_interaction(kind):
    X, y = _and_of_three()
    Xc, yc, c = _cells(X, y)

    def fit(depth, many):
        if kind == "gb":
            return L.fit_gradient_boosting(Xc, yc, c, rounds=30 if many else 1, max_depth=depth, min_leaf=2, rate=0.5)
        return L.fit_regularized_boosting(
            Xc, yc, c, rounds=60 if many else 1, max_depth=depth, min_child_weight=2,
            gamma=0.9, subsample=1.0, colsample=1.0, rate=0.5,
        )

    shallow = (fit(1, False).predict(X) == y).mean()
    deep = (fit(3, True).predict(X) == y).mean()
    assert deep == 1.0
    assert shallow < 1.0
