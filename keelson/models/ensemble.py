"""Fitting many models at once, out-of-fold prediction and stacking on Spark.

Training data arrive as cells per fold (see :mod:`keelson.models.cells`).
Forests and the linear SVM are fitted by Spark jobs over the cells, all held-out
folds in the same passes (:mod:`keelson.models.forests`,
:mod:`keelson.models.linear_svm`). The boosted learners, whose rounds follow one
another, are fitted by a grouped ``applyInPandas`` with one task per (learner,
held-out fold), each on a table bounded by the cell count. Fold -1 holds nothing
out. Only the fitted models come back to the driver.

Scoring is a lookup: the distinct feature vectors of the rows to score are
predicted once per model in ``mapInPandas`` with the models broadcast, and
the predictions are joined back on the vector. That join's small side is
bounded by the same cell count, which is checked before it is broadcast.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.models import learners as L
from keelson.models import distributed as D
from keelson.models.cells import MAX_CELLS, cell_bound
from keelson.models.forests import Forest, fit_forests
from keelson.models.linear_svm import fit_linear_svms
from keelson.session import ship_package
from keelson.sources.store import materialize

# Scoring tables up to this many distinct vectors are broadcast to the join.
BROADCAST_CELLS = 100_000


@dataclass(frozen=True)
class LearnerSpec:
    """How to fit one learner."""

    kind: str
    params: dict = field(default_factory=dict)


# The five base learners, the final booster and their settings.
LEARNERS: dict[str, LearnerSpec] = {
    "et": LearnerSpec(
        "forest",
        dict(n_trees=500, max_depth=8, min_leaf=2, max_features=2, bootstrap=False, random_thresholds=True),
    ),
    "rf": LearnerSpec(
        "forest",
        dict(n_trees=500, max_depth=6, min_leaf=2, max_features=2, bootstrap=True, random_thresholds=False),
    ),
    "ada": LearnerSpec("adaboost", dict(rounds=500, rate=0.75)),
    "gb": LearnerSpec("gradient_boosting", dict(rounds=500, max_depth=5, min_leaf=2, rate=0.1)),
    "svc": LearnerSpec("linear_svc", dict(C=0.025)),
    "booster": LearnerSpec(
        "regularized_boosting",
        dict(
            rounds=2000, max_depth=4, min_child_weight=2, gamma=0.9,
            subsample=0.8, colsample=0.8, lam=1.0, rate=0.1,
        ),
    ),
}
BASE_LEARNERS = ["et", "rf", "ada", "gb", "svc"]

# The same learners with fewer trees and rounds, for quick experiments.
QUICK_LEARNERS: dict[str, LearnerSpec] = {
    "et": LearnerSpec("forest", {**LEARNERS["et"].params, "n_trees": 20}),
    "rf": LearnerSpec("forest", {**LEARNERS["rf"].params, "n_trees": 20}),
    "ada": LearnerSpec("adaboost", {**LEARNERS["ada"].params, "rounds": 20}),
    "gb": LearnerSpec("gradient_boosting", {**LEARNERS["gb"].params, "rounds": 20}),
    "svc": LEARNERS["svc"],
    "booster": LearnerSpec("regularized_boosting", {**LEARNERS["booster"].params, "rounds": 50}),
}


# Learners whose every fit is one task's work.
ROUND_BY_ROUND: dict[str, Callable] = {
    "adaboost": L.fit_adaboost,
    "gradient_boosting": L.fit_gradient_boosting,
    "regularized_boosting": L.fit_regularized_boosting,
}


def fit_models(
    spark: SparkSession,
    fold_cells: DataFrame,
    features: Sequence[str],
    tasks: Sequence[tuple[str, int]],
    specs: dict[str, LearnerSpec] | None = None,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> dict[tuple[str, int], object]:
    """Fit every (learner, held-out fold) in ``tasks``.

    ``fold_cells`` has columns fold, features..., label, n. Held-out fold -1
    trains on all folds.
    """
    specs, features = specs or LEARNERS, list(features)
    cells = materialize(fold_cells)
    out: dict[tuple[str, int], object] = {}
    boosted = []
    for name in dict.fromkeys(name for name, _ in tasks):
        holdouts, spec = [int(h) for n, h in tasks if n == name], specs[name]
        if spec.kind == "forest":
            found = fit_forests(cells, features, holdouts, seed=seed, **spec.params)
        elif spec.kind == "linear_svc":
            found = fit_linear_svms(cells, features, holdouts, **spec.params)
        else:
            boosted += [(name, h) for h in holdouts]
            continue
        out |= {(name, h): model for h, model in found.items()}
    return out | (fit_boosted(spark, cells, features, boosted, specs, seed, max_cells) if boosted else {})


def fit_boosted(
    spark: SparkSession,
    fold_cells: DataFrame,
    features: list[str],
    tasks: Sequence[tuple[str, int]],
    specs: dict[str, LearnerSpec],
    seed: int,
    max_cells: int,
) -> dict[tuple[str, int], object]:
    """Fit boosted learners, each in a task of its own.

    When the distinct feature vectors are not provably
    fewer than ``max_cells``, every fit runs level-wise on Spark instead
    (:mod:`keelson.models.distributed`).
    """
    ship_package(spark)
    if cell_bound(fold_cells, features) > max_cells:
        return fit_boosted_distributed(fold_cells, features, tasks, specs, seed)
    hs = F.array(*[F.lit(h) for h in sorted({h for _, h in tasks})])
    train = (
        fold_cells.select("*", F.explode(hs).alias("holdout"))
        .filter(F.col("holdout") != F.col("fold"))
        .groupBy("holdout", *features, "label")
        .agg(F.sum("n").alias("n"))
    )
    rows = [(i, name, h) for i, (name, h) in enumerate(tasks)]
    jobs = spark.createDataFrame(rows, "_g int, learner string, holdout int").join(train, "holdout")
    spec_bytes = pickle.dumps({name: specs[name] for name, _ in tasks})

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(features + ["label"], kind="mergesort").reset_index(drop=True)
        name, h = pdf["learner"].iloc[0], int(pdf["holdout"].iloc[0])
        spec = pickle.loads(spec_bytes)[name]
        X = pdf[features].to_numpy(dtype=np.float64)
        model = ROUND_BY_ROUND[spec.kind](X, pdf["label"].to_numpy(), pdf["n"].to_numpy(), seed=seed, **spec.params)
        return pd.DataFrame({"learner": [name], "holdout": [h], "model": [pickle.dumps(model)]})

    # One partition per fit: range partitioning on the dense fit index puts
    # each fit in its own task (hashing would stack colliding fits), and the
    # grouping below reuses that partitioning without another shuffle.
    fitted = (
        jobs.repartitionByRange(len(rows), "_g")
        .groupBy("_g")
        .applyInPandas(fit_group, "learner string, holdout int, model binary")
        .collect()
    )
    out = {(r["learner"], r["holdout"]): pickle.loads(r["model"]) for r in fitted}
    if missing := [t for t in tasks if t not in out]:
        raise RuntimeError(f"no training cells for {missing}")
    return out


def fit_boosted_distributed(
    fold_cells: DataFrame,
    features: Sequence[str],
    tasks: Sequence[tuple[str, int]],
    specs: dict[str, LearnerSpec],
    seed: int = 0,
) -> dict[tuple[str, int], object]:
    """The same fits as :func:`fit_boosted`, each grown level-wise on Spark."""
    binning = D.fit_binning(fold_cells, features)
    out = {}
    for name, h in tasks:
        train = fold_cells if h < 0 else fold_cells.filter(F.col("fold") != h)
        binned = materialize(D.binned_cells(train, binning))
        out[(name, h)] = D.fit_additive_distributed(binned, binning, specs[name].kind, specs[name].params, seed)
    return out


def score_rows(
    df: DataFrame,
    features: Sequence[str],
    outputs: dict[str, Callable[[np.ndarray, pd.DataFrame], np.ndarray]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Append one double column per output, computed once per distinct vector.

    Each output is a function of the feature matrix (and the cell frame,
    for per-fold choices) that closes over fitted models.
    """
    spark = df.sparkSession
    ship_package(spark)
    keys = [*by, *features]
    bound = cell_bound(df, keys)
    payload = spark.sparkContext.broadcast(pickle.dumps(outputs))
    names = list(outputs)
    schema = ", ".join(
        [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + [f"`{n}` double" for n in names]
    )

    def predict(batches):
        fns = pickle.loads(payload.value)
        for pdf in batches:
            X = pdf[list(features)].to_numpy(dtype=np.float64)
            for n, fn in fns.items():
                pdf[n] = np.asarray(fn(X, pdf), dtype=np.float64)
            yield pdf

    if bound > MAX_CELLS:
        # Too many distinct vectors to share predictions: score every row.
        full = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + [f"`{n}` double" for n in names])
        return df.mapInPandas(predict, full)
    # Every scoring task unpickles all models, so the bounded set of vectors
    # is scored in few tasks (about 20,000 vectors each).
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), bound // 20_000))
    scored = df.select(*keys).distinct().repartition(tasks).mapInPandas(predict, schema)
    if bound <= BROADCAST_CELLS:
        scored = F.broadcast(scored)
    return df.join(scored, keys, "left")


class label_of:
    """Hard label of one model."""

    def __init__(self, model):
        self.model = model

    def __call__(self, X, pdf):
        return self.model.predict(X)


class fold_label_of:
    """Label from the model that held out the row's own fold."""

    def __init__(self, models: dict[int, object]):
        self.models = models

    def __call__(self, X, pdf):
        out = np.zeros(len(X))
        folds = pdf["fold"].to_numpy()
        for h, m in self.models.items():
            sel = folds == h
            if sel.any():
                out[sel] = m.predict(X[sel])
        return out


class fold_mean_of:
    """Mean of several models' hard 0/1 labels (0, 0.2, ..., 1 for five)."""

    def __init__(self, models: Sequence[object]):
        self.models = list(models)

    def __call__(self, X, pdf):
        return np.mean([m.predict(X) for m in self.models], axis=0)


def predict(model, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Hard 0/1 label of a fitted model for every row of ``df``."""
    return score_rows(df, features, {out: label_of(model)}).withColumn(out, F.col(out).cast("int"))


class probability_of:
    """Predicted probability of label 1 from a forest's votes or a boosted margin.

    ``margin_scale`` turns the margin into log-odds: 1 for log-loss and
    second-order boosting, 2 for real AdaBoost, whose stumps score half
    log-odds.
    """

    def __init__(self, model, margin_scale: float = 1.0):
        self.model, self.margin_scale = model, margin_scale

    def __call__(self, X, pdf):
        if isinstance(self.model, Forest):
            return self.model.score(X)
        return 1.0 / (1.0 + np.exp(-self.margin_scale * self.model.score(X)))
