"""Forests and linear SVMs fitted on Spark, on cells made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.models import forests
from keelson.models.forests import descend, fit_forests
from keelson.models.linear_svm import GAP, fit_linear_svms
from keelson.plans.features import FEATURES
from keelson.plans.models import linear_svc_objective

KINDS = {"rf": dict(bootstrap=True, random_thresholds=False), "et": dict(bootstrap=False, random_thresholds=True)}


def _cells(spark, x, y, folds=None):
    """Cells with ``n`` records each, from rows of features and their labels."""
    folds = np.zeros(len(x)) if folds is None else folds
    found, counts = np.unique(np.column_stack([folds, x, y]), axis=0, return_counts=True)
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [(int(r[0]), *map(float, r[1:-1]), int(r[-1]), int(n)) for r, n in zip(found, counts, strict=True)]
    return spark.createDataFrame(rows, f"fold int, {', '.join(f'{c} double' for c in names)}, label int, n long"), names


def _and_of_three(n=2000, seed=1):
    x = np.random.default_rng(seed).integers(0, 2, (n, 3)).astype(float)
    return x, (x.sum(axis=1) == 3).astype(int)


@pytest.mark.parametrize("kind", KINDS)
def test_depth_matters_for_interaction(spark, kind):
    x, y = _and_of_three()
    cells, names = _cells(spark, x, y)
    deep = fit_forests(cells, names, [-1], n_trees=30, max_depth=3, min_leaf=2, max_features=2, **KINDS[kind])[-1]
    shallow = fit_forests(cells, names, [-1], n_trees=1, max_depth=1, min_leaf=2, max_features=None, **KINDS[kind])[-1]
    assert (deep.predict(x) == y).all() and not (shallow.predict(x) == y).all()
    assert deep.importances().sum() == pytest.approx(1.0, abs=1e-12) and (deep.importances() > 0).all()


@pytest.mark.parametrize("kind", KINDS)
def test_every_node_holds_its_share_of_the_records(spark, kind):
    """Without a bootstrap, leaf sizes and shares can be counted from the rows."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 5, 900), rng.random(900)]).astype(float)
    y = (rng.random(900) < 0.2 + 0.6 * (x[:, 0] > 2) * x[:, 1]).astype(int)
    cells, names = _cells(spark, x, y)
    forest = fit_forests(cells, names, [-1], n_trees=5, max_depth=5, min_leaf=40, max_features=1, **KINDS[kind] | {"bootstrap": False})[-1]
    leaves = descend(forest.features, forest.thresholds, x)
    assert max(len(set(nodes)) for nodes in leaves) > 4
    for nodes, values in zip(leaves, forest.values, strict=True):
        for node in set(nodes):
            assert (nodes == node).sum() >= 40
            assert values[node] == pytest.approx(y[nodes == node].mean())


def test_the_first_split_is_the_purest(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(0, 6, (500, 3)).astype(float)
    y = (x[:, 1] + rng.normal(0, 1, 500) > 3).astype(int)
    cells, names = _cells(spark, x, y)
    forest = fit_forests(cells, names, [-1], n_trees=1, max_depth=1, min_leaf=1, max_features=None, bootstrap=False, random_thresholds=False)[-1]

    def impurity(j, t):
        return sum(len(part) * 2 * part.mean() * (1 - part.mean()) for part in (y[x[:, j] <= t], y[x[:, j] > t]) if len(part))

    best = min((impurity(j, t), j, t) for j in range(3) for t in np.arange(0.5, 5))
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == best[1:]
    assert forest.gains[0, 0] == pytest.approx(len(y) * 2 * y.mean() * (1 - y.mean()) - best[0])


def test_drawn_thresholds_lie_anywhere_between_the_values(spark):
    rng = np.random.default_rng(2)
    x = rng.random((3000, 2)) * [1.0, 1000.0]
    cells, names = _cells(spark, x, (x[:, 0] > 0.5).astype(int))
    forest = fit_forests(cells, names, [-1], n_trees=60, max_depth=4, min_leaf=2, max_features=2, **KINDS["et"])[-1]
    roots = forest.thresholds[forest.features[:, 0] == 0, 0]
    assert len(set(roots)) == len(roots) > 20 and roots.min() < 0.4 and roots.max() > 0.6
    assert (forest.predict(x) == (x[:, 0] > 0.5)).mean() > 0.95


def test_no_better_than_majority_on_random_labels(spark):
    rng = np.random.default_rng(7)
    (x, y), (other, truth) = ((rng.integers(0, 3, (4000, 4)).astype(float), (rng.random(4000) < 0.3).astype(int)) for _ in range(2))
    cells, names = _cells(spark, x, y)
    forest = fit_forests(cells, names, [-1], n_trees=30, max_depth=4, min_leaf=2, max_features=2, **KINDS["rf"])[-1]
    assert (forest.predict(other) == truth).mean() <= (truth == 0).mean() + 0.02


@pytest.mark.parametrize("kind", KINDS)
def test_a_held_out_fold_is_as_if_it_were_not_there(spark, monkeypatch, kind):
    """Also over several partitions of feature vectors."""
    monkeypatch.setattr(forests, "VECTORS", 10)
    x, y = _and_of_three()
    noisy = np.where(np.random.default_rng(4).random(len(y)) < 0.2, 1 - y, y)
    folds = np.arange(len(y)) % 3
    settings = dict(n_trees=30, max_depth=3, min_leaf=2, max_features=2, **KINDS[kind] | {"bootstrap": False})
    cells, names = _cells(spark, x, noisy, folds)
    both = fit_forests(cells, names, [1, -1], **settings)
    alone = fit_forests(cells.filter("fold <> 1"), names, [-1], **settings)[-1]
    assert (both[1].score(x) == alone.score(x)).all()
    assert (both[-1].score(x) != alone.score(x)).any()


def _loss(x, y, c, w, b):
    return 0.5 * w @ w + c * np.maximum(0, 1 - np.where(y == 1, 1, -1) * (x @ w + b)).sum()


def test_linear_svm_is_at_its_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, (3000, 3)).astype(float)
    y = ((x[:, 0] + rng.normal(0, 1, 3000)) > 1.5).astype(int)
    folds = np.arange(3000) % 2
    cells, names = _cells(spark, x, y, folds)
    for fold, model in fit_linear_svms(cells, names, [-1, 0], C=0.025).items():
        kept = folds != fold
        loss = _loss(x[kept], y[kept], 0.025, model.w, model.b)
        assert loss == pytest.approx(model.objective) and model.bound >= (1 - GAP) * loss
        for scale in (1e-3, 1e-2, 0.1):
            for step in rng.normal(0, scale, (100, 4)):
                other = _loss(x[kept], y[kept], 0.025, model.w + step[:3], model.b + step[3])
                assert other >= model.bound


def test_linear_svm_with_one_label(spark):
    cells, names = _cells(spark, np.ones((5, 2)), np.ones(5))
    assert fit_linear_svms(cells, names, [-1], C=1.0)[-1].predict(np.zeros((2, 2))).tolist() == [1, 1]


def test_weights_of_the_passenger_svm_are_optimal(spark, sf0001, monkeypatch):
    from keelson.plans import models

    seen = []
    fit = models.fit_models
    monkeypatch.setattr(models, "fit_models", lambda spark, cells, *rest: (seen.append(cells.toPandas()), fit(spark, cells, *rest))[1])
    weights = {r.term: r.weight for r in linear_svc_objective(spark, sf0001).collect()}
    rows = seen[0].loc[seen[0].index.repeat(seen[0]["n"])]
    x, y = rows[FEATURES].to_numpy(float), rows["label"].to_numpy()
    found = _loss(x, y, 0.025, np.array([weights[f] for f in FEATURES]), weights["intercept"])
    cells, names = _cells(spark, x, y)
    assert found <= (1 + 1e-4) * fit_linear_svms(cells, names, [-1], C=0.025)[-1].bound
