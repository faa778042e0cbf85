"""Boosted trees for feature spaces too large to collapse into bounded cells.

When the distinct feature vectors are not provably few, the table is not
brought to one task. Features are binned (one bin per value for up to
``max_bins`` values, approximate-quantile bins otherwise) and trees grow one
level at a time: every level is one Spark pass in which each partition
routes its rows through the partial trees and accumulates statistics per
(tree, node, feature, bin) with ``numpy.bincount``; Spark sums the partial
histograms and the driver chooses the splits from a table whose size is set
by the model (trees x nodes x features x bins), never by the data. A final
pass sums the leaf statistics.

Row sampling is drawn
from a hash of the row's bins and label, so results do not depend on how the
table is partitioned. Boosting keeps its running margin as a column, and
the table is checkpointed every few rounds to cut the lineage.

The split search is the same as for local cells
(:func:`keelson.models.trees.select_splits`), with thresholds on the fixed bin
edges so that raw values are routed at scoring exactly as their bins were
routed in training.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.models.learners import EPS, Additive
from keelson.models.trees import (
    TreeBuilder,
    gini_score,
    histograms,
    newton_score,
    select_splits,
    variance_score,
)
from keelson.sources.store import materialize

MAX_BINS = 32
# Boosting checkpoints its margin column after this many rounds.
CHECKPOINT_EVERY = 10


@dataclass(frozen=True)
class Binning:
    """Per feature: sorted bin edges; bin b holds values in (e[b-1], e[b]]."""

    features: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]

    @property
    def nbins(self) -> int:
        return max(len(e) for e in self.edges) + 1

    def columns(self) -> list[Column]:
        """Bin index of each feature: the number of edges below the value."""
        out = []
        for f, e in zip(self.features, self.edges):
            x = F.col(f).cast("double")
            code = F.lit(len(e))
            for i in range(len(e) - 1, -1, -1):
                code = F.when(x <= F.lit(float(e[i])), F.lit(i)).otherwise(code)
            out.append(F.when(x.isNull(), F.lit(0)).otherwise(code).cast("int").alias(f))
        return out

    def representatives(self) -> list[np.ndarray]:
        """A raw value per bin that routes like the bin: its upper edge."""
        reps = []
        for e in self.edges:
            e = np.asarray(e, dtype=np.float64)
            last = e[-1] + 1.0 if len(e) else 0.0
            reps.append(np.append(e, last))
        return reps


def fit_binning(df: DataFrame, features: Sequence[str], max_bins: int = MAX_BINS) -> Binning:
    """Bin edges from the data: midpoints between values, or quantile edges."""
    counts = df.agg(*[F.approx_count_distinct(f).alias(f) for f in features]).first()
    edges = []
    for f in features:
        if counts[f] <= max_bins:
            vals = sorted(
                float(r[0]) for r in df.select(F.col(f).cast("double")).distinct().limit(4 * max_bins).collect()
                if r[0] is not None
            )
            if len(vals) <= 4 * max_bins - 1 and len(vals) <= max_bins:
                edges.append(tuple((a + b) / 2 for a, b in zip(vals, vals[1:])))
                continue
        probs = [i / max_bins for i in range(1, max_bins)]
        cuts = df.select(F.col(f).cast("double").alias(f)).approxQuantile(f, probs, 1.0 / (4 * max_bins))
        edges.append(tuple(sorted(set(c for c in cuts if c is not None))))
    return Binning(tuple(features), tuple(edges))


def binned_cells(df: DataFrame, binning: Binning, label: str = "label") -> DataFrame:
    """Rows (or weighted cells with ``n``) collapsed onto (bins..., label, n)."""
    weight = F.col("n").cast("double") if "n" in df.columns else F.lit(1.0)
    return (
        df.select(*binning.columns(), F.col(label).cast("int").alias("label"), weight.alias("n"))
        .groupBy(*binning.features, "label")
        .agg(F.sum("n").alias("n"))
    )


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def row_keys(B: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A 64-bit key per cell from its bins and label, independent of partitioning."""
    k = np.full(len(B), np.uint64(0x9E3779B97F4A7C15))
    with np.errstate(over="ignore"):
        for col in [*B.T, y]:
            k = _mix(k ^ np.asarray(col, dtype=np.int64).astype(np.uint64))
    return k


def uniforms(keys: np.ndarray, salt: int) -> np.ndarray:
    """Repeatable uniforms in (0, 1) per key and salt."""
    with np.errstate(over="ignore"):
        h = _mix(keys ^ _mix(np.full(len(keys), np.uint64(salt & 0xFFFFFFFFFFFFFFFF))))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def binomial(n: np.ndarray, q: float, keys: np.ndarray, salt: int) -> np.ndarray:
    """Binomial(n, q) draws: exact for n = 1, normal approximation otherwise."""
    u = uniforms(keys, salt)
    out = np.where(n == 1, (u < q).astype(np.float64), 0.0)
    many = n > 1
    if many.any():
        u2 = uniforms(keys[many], salt + 1)
        z = np.sqrt(-2 * np.log(u[many])) * np.cos(2 * np.pi * u2)
        mean, sd = n[many] * q, np.sqrt(n[many] * q * (1 - q))
        out[many] = np.clip(np.round(mean + sd * z), 0, n[many])
    return out


class _Pass:
    """What a histogram or leaf pass computes for one tree on one batch."""

    def __init__(self, features, reps, stats):
        self.features, self.reps, self.stats = list(features), reps, stats

    def matrices(self, pdf: pd.DataFrame):
        B = pdf[self.features].to_numpy(dtype=np.int64)
        X = np.stack([self.reps[j][np.minimum(B[:, j], len(self.reps[j]) - 1)] for j in range(B.shape[1])], 1)
        return B, X


def _histogram_pass(cells: DataFrame, features, reps, nb, builders: dict, stats) -> dict:
    """One Spark pass: summed (node, feature, bin) histograms for every tree."""
    spec = _Pass(features, reps, stats)
    payload = cells.sparkSession.sparkContext.broadcast(
        pickle.dumps((spec, {t: (b.tree(), b.frontier) for t, b in builders.items()}))
    )

    def partial(batches):
        p, trees = pickle.loads(payload.value)
        for pdf in batches:
            B, X = p.matrices(pdf)
            parts = []
            for t, (tree, frontier) in trees.items():
                lookup = np.full(len(tree.feature), -1, dtype=np.int64)
                lookup[frontier] = np.arange(len(frontier))
                pos = lookup[tree.apply(X)]
                rows = pos >= 0
                if not rows.any():
                    continue
                s1, s2, c = p.stats(t, pdf, B)
                hs = histograms(B[rows], pos[rows], (s1[rows], s2[rows], c[rows]), len(frontier), nb)
                flat = np.stack([h.ravel() for h in hs], 1)
                nz = np.nonzero(flat[:, 2] > 0)[0]
                parts.append(pd.DataFrame({"tree": t, "cell": nz, "s1": flat[nz, 0], "s2": flat[nz, 1], "c": flat[nz, 2]}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    rows = (
        cells.mapInPandas(partial, "tree int, cell long, s1 double, s2 double, c double")
        .groupBy("tree", "cell")
        .agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2"), F.sum("c").alias("c"))
        .collect()
    )
    d = len(features)
    out = {}
    for t, b in builders.items():
        size = len(b.frontier) * d * nb
        out[t] = [np.zeros(size), np.zeros(size), np.zeros(size)]
    for r in rows:
        for i, k in enumerate(("s1", "s2", "c")):
            out[r["tree"]][i][r["cell"]] = r[k]
    return {t: [a.reshape(len(builders[t].frontier), d, nb) for a in v] for t, v in out.items()}


def _leaf_pass(cells: DataFrame, features, reps, trees: dict, sums) -> dict:
    """One Spark pass: per tree and leaf, the sums of two row statistics."""
    spec = _Pass(features, reps, sums)
    payload = cells.sparkSession.sparkContext.broadcast(pickle.dumps((spec, trees)))

    def partial(batches):
        p, ts = pickle.loads(payload.value)
        for pdf in batches:
            B, X = p.matrices(pdf)
            parts = []
            for t, tree in ts.items():
                leaf = tree.apply(X)
                a, b = p.stats(t, pdf, B)
                n = len(tree.feature)
                parts.append(pd.DataFrame({
                    "tree": t, "node": np.arange(n),
                    "a": np.bincount(leaf, a, n), "b": np.bincount(leaf, b, n),
                }))
            yield pd.concat(parts, ignore_index=True)

    rows = (
        cells.mapInPandas(partial, "tree int, node long, a double, b double")
        .groupBy("tree", "node")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .collect()
    )
    out = {t: (np.zeros(len(tr.feature)), np.zeros(len(tr.feature))) for t, tr in trees.items()}
    for r in rows:
        out[r["tree"]][0][r["node"]] = r["a"]
        out[r["tree"]][1][r["node"]] = r["b"]
    return out


class _MarginStats:
    """Per-round row statistics of the boosting learners from the margin column."""

    def __init__(self, kind: str, params: dict, round_no: int, seed: int, shift: float = 0.0):
        self.kind, self.params, self.round_no, self.seed, self.shift = kind, params, round_no, seed, shift

    def __call__(self, t, pdf, B):
        y = pdf["label"].to_numpy(dtype=np.float64)
        n = pdf["n"].to_numpy(dtype=np.float64)
        Fm = pdf["_margin"].to_numpy(dtype=np.float64)
        p = 1.0 / (1.0 + np.exp(-Fm))
        if self.kind == "gradient_boosting":
            return n * (y - p), n, n
        if self.kind == "regularized_boosting":
            q = self.params["subsample"]
            ns = binomial(n, q, row_keys(B, y), self.seed * 100_003 + self.round_no) if q < 1 else n
            return ns * (p - y), ns * p * (1 - p), ns
        ys = 2 * y - 1
        w = n * np.exp(-self.params["rate"] * ys * Fm - self.shift)
        return w * y, w, n


class _LeafSums:
    def __init__(self, margin: _MarginStats):
        self.m = margin

    def __call__(self, t, pdf, B):
        s1, s2, _ = self.m(t, pdf, B)
        if self.m.kind == "gradient_boosting":
            y = pdf["label"].to_numpy(dtype=np.float64)
            n = pdf["n"].to_numpy(dtype=np.float64)
            p = 1.0 / (1.0 + np.exp(-pdf["_margin"].to_numpy(dtype=np.float64)))
            return n * (y - p), n * p * (1 - p)
        return s1, s2


def fit_additive_distributed(cells: DataFrame, binning: Binning, kind: str, params: dict, seed: int = 0) -> Additive:
    """Boosted trees grown level by level on Spark, the margin kept per row."""
    feats, reps, nb = list(binning.features), binning.representatives(), binning.nbins
    edges = [np.asarray(e) for e in binning.edges]
    d = len(feats)
    base = 0.0
    if kind == "gradient_boosting":
        tot = cells.agg(F.sum(F.col("n") * F.col("label")).alias("p"), F.sum("n").alias("n")).first()
        p0 = float(np.clip(tot["p"] / tot["n"], EPS, 1 - EPS))
        base = float(np.log(p0 / (1 - p0)))
    state = materialize(cells.withColumn("_margin", F.lit(base)))
    if kind == "adaboost":
        depth, select = 1, dict(score=gini_score, min_count=1.0)
    elif kind == "gradient_boosting":
        depth, select = params["max_depth"], dict(score=variance_score, min_count=params["min_leaf"])
        select |= dict(tried=params.get("max_features"), rng=np.random.default_rng(seed))
    else:
        depth = params["max_depth"]
        select = dict(score=newton_score, lam=params["lam"], min_count=0.0,
                      min_s2=params["min_child_weight"], min_gain=params["gamma"])
    trees = []
    for r in range(params["rounds"]):
        shift = 0.0
        if kind == "adaboost":
            shift = state.agg(F.max(-params["rate"] * (2 * F.col("label") - 1) * F.col("_margin"))).first()[0]
        stats = _MarginStats(kind, params, r, seed, shift)
        rng = np.random.default_rng([seed, r])
        mask = None
        if kind == "regularized_boosting":
            k = max(1, int(params["colsample"] * d))
            mask = np.zeros(d, dtype=bool)
            mask[rng.choice(d, size=k, replace=False)] = True
        builder = TreeBuilder()
        for _ in range(depth):
            hist = _histogram_pass(state, feats, reps, nb, {0: builder}, stats)[0]
            split, f, thr, gain = select_splits(*hist, reps, feature_mask=mask, bin_thresholds=edges, **select)
            if not split.any():
                break
            builder.split_frontier(split, f, thr, gain)
        tree = builder.tree()
        a, b = _leaf_pass(state, feats, reps, {0: tree}, _LeafSums(stats))[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            if kind == "adaboost":
                pr = np.clip(np.where(b > 0, a / b, 0.5), EPS, 1 - EPS)
                tree.value = 0.5 * np.log(pr / (1 - pr))
            elif kind == "gradient_boosting":
                tree.value = params["rate"] * np.where(b > 0, a / b, 0.0)
            else:
                tree.value = params["rate"] * (-a / (b + params["lam"]))
        trees.append(tree)
        state = _add_tree(state, feats, reps, tree)
        if (r + 1) % CHECKPOINT_EVERY == 0:
            state = materialize(state)
    return Additive(base, trees)


def _add_tree(state: DataFrame, feats, reps, tree) -> DataFrame:
    payload = state.sparkSession.sparkContext.broadcast(pickle.dumps((_Pass(feats, reps, None), tree)))

    def add(batches):
        p, tr = pickle.loads(payload.value)
        for pdf in batches:
            _, X = p.matrices(pdf)
            pdf["_margin"] = pdf["_margin"].to_numpy(dtype=np.float64) + tr.predict(X)
            yield pdf

    return state.mapInPandas(add, state.schema)
