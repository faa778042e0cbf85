"""Level-wise learners on Spark for feature spaces without a cell bound.

The fits are forced onto the distributed path (a cell limit of zero) and
judged on held-out made-up rows with a planted, continuous signal.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.models import distributed as D
from keelson.models.cells import cells
from keelson.models.ensemble import LearnerSpec, fit_models, label_of, score_rows

SPECS = {
    "et": LearnerSpec("forest", dict(n_trees=8, max_depth=4, min_leaf=2, max_features=1, bootstrap=False, random_thresholds=True)),
    "rf": LearnerSpec("forest", dict(n_trees=8, max_depth=4, min_leaf=2, max_features=1, bootstrap=True, random_thresholds=False)),
    "ada": LearnerSpec("adaboost", dict(rounds=6, rate=0.75)),
    "gb": LearnerSpec("gradient_boosting", dict(rounds=6, max_depth=3, min_leaf=2, rate=0.5)),
    "svc": LearnerSpec("linear_svc", dict(C=0.025)),
    "booster": LearnerSpec("regularized_boosting", dict(
        rounds=6, max_depth=3, min_child_weight=2, gamma=0.0, subsample=0.8, colsample=1.0, lam=1.0, rate=0.5)),
}


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 4000
    x1, x2 = rng.random(n), rng.random(n)
    y = ((x1 + x2 > 1.0) ^ (rng.random(n) < 0.05)).astype(int)
    rows = [(int(i), float(a), float(b), int(c)) for i, a, b, c in zip(range(n), x1, x2, y)]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, survived int")
    train = df.filter(F.col("id") % 4 != 0).withColumn("fold", (F.col("id") % 5).cast("int"))
    return train, df.filter(F.col("id") % 4 == 0)


def test_binning_edges_route_like_bins(spark, planted):
    train, _ = planted
    b = D.fit_binning(train, ["x1", "x2"], max_bins=8)
    assert all(0 < len(e) <= 7 for e in b.edges)
    binned = train.select(*b.columns())
    assert binned.agg(F.max("x1")).first()[0] <= 7


@pytest.mark.parametrize("name", ["et", "rf", "ada", "gb", "svc", "booster"])
def test_distributed_fit_learns_the_signal(spark, planted, name):
    train, held = planted
    fc = cells(train, ["x1", "x2"], "survived", by=["fold"])
    models = fit_models(spark, fc, ["x1", "x2"], [(name, -1)], specs=SPECS, max_cells=0)
    scored = score_rows(held, ["x1", "x2"], {"_p": label_of(models[(name, -1)])})
    acc = scored.agg(F.avg((F.col("_p") == F.col("survived")).cast("double"))).first()[0]
    assert acc >= 0.8
