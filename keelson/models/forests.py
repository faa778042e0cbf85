"""Random forests and extremely randomised trees, grown level by level on Spark.

All trees grow together, also those of several folds, and each level is one Spark job:

1. Every partition sends its feature vectors down the trees as far as they go and
   counts records and positive labels for each possible split of the nodes there.
2. The counts of a few trees meet in one task, which picks the best split of each node.
   The driver gets one row per split and sends the grown trees out again.

What is shuffled depends on trees, nodes and splits, not on the number of records. A held-out fold is
subtracted from the counts of all records, so a forest per fold costs no further pass over the table.

A random forest looks for the best threshold. One threshold lies between any two values of a feature, or
between quantiles where a feature has over ``MAX_VALUES`` values. Extremely randomised trees draw
one threshold between the least and the greatest value in the node; the counts of a split also say which
values its two sides span, from which the thresholds of the next level are drawn.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.quantiles import exact_quantiles
from keelson.session import ship_package
from keelson.sources.store import materialize

# Values of a feature between which a random forest tries every threshold.
MAX_VALUES = 256
# Trees whose counts meet in one task.
TOGETHER = 25
# Feature vectors to a partition; smaller tables are read by several tasks, each for a part of the trees.
VECTORS = 50_000
_SPLITS = "tree int, node int, feature int, threshold double, gain double, left double, right double, next_features array<int>, next_thresholds array<double>"


def descend(features: np.ndarray, thresholds: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The node where each row of ``x`` ends in each tree."""
    trees, rows = np.arange(len(features))[:, None], np.arange(len(x))
    node = np.zeros((len(features), len(x)), np.int64)
    while (inner := (feature := features[trees, node]) >= 0).any():
        right = x[rows, feature] > thresholds[trees, node]
        node = np.where(inner, 2 * node + 1 + right, node)
    return node


@dataclass
class Forest:
    """Trees in heap order: node i has the children 2i + 1 and 2i + 2, and leaves have the feature -1.

    ``values`` holds the share of label 1 among the records of a node.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    gains: np.ndarray
    n_features: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Mean share of label 1 over the trees."""
        total = np.zeros(len(x))
        for at in range(0, len(self.features), TOGETHER):
            some = slice(at, at + TOGETHER)
            total += np.take_along_axis(self.values[some], descend(self.features[some], self.thresholds[some], x), 1).sum(axis=0)
        return total / len(self.features)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (self.score(x) > 0.5).astype(np.int64)

    def importances(self) -> np.ndarray:
        """Mean share of each feature in a tree's decrease of Gini impurity, summing to 1."""
        by_feature = np.stack([np.where(self.features == j, self.gains, 0.0).sum(axis=1) for j in range(self.n_features)], axis=1)
        whole = by_feature.sum(axis=1, keepdims=True)
        shares = np.divide(by_feature, whole, out=np.zeros_like(by_feature), where=whole > 0).sum(axis=0)
        return shares / shares.sum() if shares.sum() else shares


@dataclass(frozen=True)
class _Growth:
    """What the tasks of one level need to know."""

    names: list[str]
    trees: int
    level: int
    features: np.ndarray
    thresholds: np.ndarray
    edges: list[np.ndarray]
    drawn: tuple[np.ndarray, np.ndarray] | None
    min_leaf: float
    tried: int
    bootstrap: bool
    seed: int
    groups: int

    @property
    def parts(self) -> int:
        """Parts of a forest whose counts meet in one task."""
        return -(-self.trees // TOGETHER)

    def of_part(self, part: int) -> tuple[int, slice]:
        """The forest that a part belongs to, and its trees among those of all forests."""
        forest, at = divmod(part, self.parts)
        return forest, slice(forest * self.trees + at * TOGETHER, forest * self.trees + min((at + 1) * TOGETHER, self.trees))


def _purity(positive: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Records times the chance that two of them have the same label; splits with a larger sum are purer."""
    return np.divide(positive**2 + (records - positive) ** 2, records, out=np.zeros_like(records), where=records > 0)


def _chosen(varies: np.ndarray, tried: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``tried`` random features of each node among those that vary there."""
    order = np.argsort(-(rng.random(varies.shape) + varies), axis=1)[:, :tried]
    return np.where(np.take_along_axis(varies, order, 1), order, -1)


def _draw(low: np.ndarray, high: np.ndarray, tried: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each node, random features that vary in it and a threshold within each one's values."""
    features = _chosen(high > low, tried, rng)
    least, greatest = np.take_along_axis(low, features, 1), np.take_along_axis(high, features, 1)
    width = np.where(features >= 0, greatest, 0.0) - np.where(features >= 0, least, 0.0)
    thresholds = np.where(features >= 0, least, 0.0) + rng.random(width.shape) * width
    return features, np.where(width > 0, np.minimum(thresholds, np.nextafter(greatest, -np.inf)), 0.0)


class _BestThreshold:
    """Counts by node, feature and value; the best threshold of some features splits a node."""

    @staticmethod
    def count(g: _Growth, x: np.ndarray, node: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trees: slice) -> list[np.ndarray]:
        nodes, values = len(node) * 2**g.level, max(map(len, g.edges)) + 1
        out = np.zeros((2, nodes, len(g.names), values))
        for j, edges in enumerate(g.edges):
            at = (node * values + np.searchsorted(edges, x[:, j])).ravel()
            for total, w in zip(out, weights, strict=True):
                total[:, j] = np.bincount(at, w.ravel(), nodes * values).reshape(nodes, values)
        return list(out)

    @staticmethod
    def merge(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        return [x + y for x, y in zip(a, b, strict=True)]

    @staticmethod
    def split(g: _Growth, counts: list[np.ndarray], trees: slice, rng: np.random.Generator) -> dict[str, np.ndarray]:
        values = max(map(len, g.edges)) + 1
        positive, records = (c.reshape(-1, len(g.names), values) for c in counts)
        chosen = _chosen((records > 0).sum(axis=2) > 1, g.tried, rng)
        positive, records = (np.take_along_axis(c, chosen[:, :, None], 1).cumsum(axis=2) for c in (positive, records))
        rest, others = records[:, :, -1:] - records, positive[:, :, -1:] - positive
        gain = _purity(positive, records) + _purity(others, rest) - _purity(positive[:, :, -1:], records[:, :, -1:])
        allowed = (records >= g.min_leaf) & (rest >= g.min_leaf) & (chosen >= 0)[:, :, None]
        gain = np.where(allowed, gain, 0.0).reshape(len(gain), -1)
        at, best = np.flatnonzero(gain.max(axis=1) > 1e-9), gain.argmax(axis=1)
        which, value = np.divmod(best[at], values)
        feature = chosen[at, which]
        return {
            "at": at,
            "feature": feature,
            "threshold": np.array([g.edges[f][v] for f, v in zip(feature, value, strict=True)], float),
            "gain": gain[at, best[at]],
            "left": positive[at, which, value] / records[at, which, value],
            "right": others[at, which, value] / rest[at, which, value],
        }


class _DrawnThreshold:
    """Counts on both sides of the thresholds drawn for a node, and the values that each side spans."""

    @staticmethod
    def count(g: _Growth, x: np.ndarray, node: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trees: slice) -> list[np.ndarray]:
        nodes, size = len(node) * 2**g.level, len(g.names)
        features, thresholds = (d[trees].reshape(nodes, g.tried) for d in g.drawn)
        out = [np.zeros((nodes, g.tried, 2)), np.zeros((nodes, g.tried, 2))]
        out += [np.full((nodes, g.tried, 2, size), np.inf), np.full((nodes, g.tried, 2, size), -np.inf)]
        row = np.broadcast_to(np.arange(len(x)), node.shape)
        held = (weights[1] > 0) & (features[node, 0] >= 0)
        node, row, weights = node[held], row[held], [w[held] for w in weights]
        for k in range(g.tried):
            side = 2 * node + (x[row, features[node, k]] > thresholds[node, k])
            for total, w in zip(out, weights, strict=False):
                total[:, k] = np.bincount(side, w, 2 * nodes).reshape(nodes, 2)
            order = np.argsort(side, kind="stable")
            first = np.flatnonzero(np.diff(side[order], prepend=-1))
            if len(first):
                sides = np.divmod(side[order[first]], 2)
                out[2][sides[0], k, sides[1]] = np.minimum.reduceat(x[row[order]], first, axis=0)
                out[3][sides[0], k, sides[1]] = np.maximum.reduceat(x[row[order]], first, axis=0)
        return out

    @staticmethod
    def merge(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        return [a[0] + b[0], a[1] + b[1], np.minimum(a[2], b[2]), np.maximum(a[3], b[3])]

    @staticmethod
    def split(g: _Growth, counts: list[np.ndarray], trees: slice, rng: np.random.Generator) -> dict[str, np.ndarray]:
        features, thresholds = (d[trees].reshape(-1, g.tried) for d in g.drawn)
        positive, records = (c.reshape(-1, g.tried, 2) for c in counts[:2])
        low, high = (c.reshape(-1, g.tried, 2, len(g.names)) for c in counts[2:])
        gain = _purity(positive, records).sum(axis=2) - _purity(positive.sum(axis=2), records.sum(axis=2))
        gain = np.where((records >= g.min_leaf).all(axis=2) & (features >= 0), gain, 0.0)
        at, best = np.flatnonzero(gain.max(axis=1) > 1e-9), gain.argmax(axis=1)
        k = best[at]
        spans = [c[at, k].reshape(2 * len(at), -1) for c in (low, high)]
        next_features, next_thresholds = _draw(*spans, g.tried, rng)
        share = positive[at, k] / records[at, k]
        return {
            "at": at,
            "feature": features[at, k],
            "threshold": thresholds[at, k],
            "gain": gain[at, k],
            "left": share[:, 0],
            "right": share[:, 1],
            "next_features": next_features.reshape(len(at), -1),
            "next_thresholds": next_thresholds.reshape(len(at), -1),
        }


def _count_level(payload, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one partition's vectors, one row for each part of the forests that it serves."""
    g: _Growth = pickle.loads(payload.value)
    kind = _DrawnThreshold if g.drawn else _BestThreshold
    found: dict[int, list[np.ndarray]] = {}
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        x = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in g.names])
        positive, records = (batch.column(c).flatten().to_numpy().reshape(len(x), -1) for c in ("_positive", "_records"))
        for part in range(batch.column("_group")[0].as_py(), g.parts * positive.shape[1], g.groups):
            forest, trees = g.of_part(part)
            one, rest = positive[:, forest], records[:, forest] - positive[:, forest]
            shape = (trees.stop - trees.start, len(x))
            if g.bootstrap:
                rng = np.random.default_rng([g.seed, part % g.parts, TaskContext.get().partitionId() // g.groups, number])
                one, rest = rng.poisson(one, shape).astype(float), rng.poisson(rest, shape).astype(float)
            node = descend(g.features[trees], g.thresholds[trees], x) - (2**g.level - 1)
            there = node >= 0
            node = np.where(there, node, 0) + np.arange(len(node))[:, None] * 2**g.level
            weights = np.where(there, one, 0.0), np.where(there, one + rest, 0.0)
            counted = kind.count(g, x, node, weights, trees)
            found[part] = kind.merge(found[part], counted) if part in found else counted
    for part, counts in found.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([[c.tobytes() for c in counts]], pa.list_(pa.binary()))})


def _split_level(payload, counted: pa.Table) -> pa.Table:
    """The splits of some trees' nodes from the counts of all partitions."""
    g: _Growth = pickle.loads(payload.value)
    kind = _DrawnThreshold if g.drawn else _BestThreshold
    part, counts = counted.column("part")[0].as_py(), None
    for row in counted.column("counts").to_pylist():
        flat = [np.frombuffer(c) for c in row]
        counts = kind.merge(counts, flat) if counts else flat
    _, trees = g.of_part(part)
    found = kind.split(g, counts, trees, np.random.default_rng([g.seed, part % g.parts, g.level]))
    tree, node = np.divmod(found.pop("at"), 2**g.level)
    none = np.empty((len(tree), 0))
    types = {"next_features": pa.list_(pa.int32()), "next_thresholds": pa.list_(pa.float64())}
    lists = {name: pa.array(list(found.pop(name, none)), of) for name, of in types.items()}
    whole = {"tree": tree + trees.start, "node": node + 2**g.level - 1, "feature": found.pop("feature")}
    return pa.table({k: pa.array(v.astype(np.int32)) for k, v in whole.items()} | {k: pa.array(v) for k, v in found.items()} | lists)


def _vectors(cells: DataFrame, names: list[str], holdouts: Sequence[int]) -> DataFrame:
    """Records and positive labels of each feature vector outside each held-out fold."""
    n, one = F.col("n").cast("double"), F.col("label") == 1
    sums = [F.sum(n).alias("n"), F.sum(F.when(one, n).otherwise(0.0)).alias("p")]
    for i, fold in enumerate(holdouts):
        held = F.col("fold") == fold
        sums += [F.sum(F.when(held, n).otherwise(0.0)).alias(f"n{i}"), F.sum(F.when(held & one, n).otherwise(0.0)).alias(f"p{i}")]
    summed = cells.groupBy(*[F.col(c).cast("double").alias(c) for c in names]).agg(*sums)
    without = {"_positive": "p", "_records": "n"}
    return summed.select(*names, *[F.array(*[F.col(c) - F.col(f"{c}{i}") for i in range(len(holdouts))]).alias(out) for out, c in without.items()])


def _edges(vectors: DataFrame, name: str) -> np.ndarray:
    """Thresholds between the values of a feature, or between its quantiles if it has many values."""
    values = sorted(r[0] for r in vectors.select(name).distinct().limit(MAX_VALUES + 1).collect())
    if len(values) > MAX_VALUES:
        return np.unique(exact_quantiles(vectors, name, [i / MAX_VALUES for i in range(1, MAX_VALUES)]))
    return (np.array(values[1:]) + np.array(values[:-1])) / 2


def fit_forests(
    cells: DataFrame,
    features: Sequence[str],
    holdouts: Sequence[int],
    *,
    n_trees: int,
    max_depth: int,
    min_leaf: float,
    max_features: int | None,
    bootstrap: bool,
    random_thresholds: bool,
    seed: int = 0,
) -> dict[int, Forest]:
    """A forest for each held-out fold; -1 holds nothing out.

    ``cells`` has ``fold``, the features, ``label`` (0 or 1) and ``n``, the number of records; a table of single records has ``n`` 1.
    ``min_leaf`` counts records, ``max_features`` says how many random features a node tries (None: all). Bootstrap samples are
    Poisson counts. Missing features must be filled.
    """
    spark = cells.sparkSession
    ship_package(spark)
    names, size = list(features), len(features)
    tried = min(max_features or size, size)
    vectors = materialize(_vectors(cells, names, holdouts))
    partitions = -(-vectors.count() // VECTORS) or 1
    groups = -(-spark.sparkContext.defaultParallelism // partitions)
    place = F.pmod(F.xxhash64(*names), F.lit(partitions)).cast("int") * groups + F.col("_group")
    table = materialize(
        vectors.withColumn("_group", F.explode(F.lit(list(range(groups)))))
        .repartitionById(partitions * groups, place)
        .sortWithinPartitions(*names)
    )
    of_fold = vectors.select(*names, F.posexplode("_records").alias("i", "n"), "_positive").filter("n > 0").groupBy("i")
    ends = of_fold.agg(F.sum("n").alias("n"), F.sum(F.col("_positive")[F.col("i")]).alias("p"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in names])
    whole = {r["i"]: r for r in ends.collect()}
    if len(whole) < len(holdouts):
        raise ValueError("a fold leaves no records to learn from")

    trees = n_trees * len(holdouts)
    forest = Forest(np.full((trees, 2 ** (max_depth + 1) - 1), -1, np.int16), *(np.zeros((trees, 2 ** (max_depth + 1) - 1)) for _ in range(3)), size)
    forest.values[:, 0] = np.repeat([whole[i]["p"] / whole[i]["n"] for i in range(len(holdouts))], n_trees)
    edges, drawn = [], None
    if random_thresholds:
        spans = [np.repeat([[whole[i][f"{side}_{c}"] for c in names] for i in range(len(holdouts))], n_trees, axis=0) for side in ("min", "max")]
        drawn = tuple(d[:, None] for d in _draw(*spans, tried, np.random.default_rng(seed)))
    else:
        edges = [_edges(vectors, c) for c in names]

    for level in range(max_depth):
        grown = slice(0, 2 ** (level + 1) - 1)
        growth = _Growth(names, n_trees, level, forest.features[:, grown], forest.thresholds[:, grown], edges, drawn, min_leaf, tried, bootstrap, seed, groups)
        payload = spark.sparkContext.broadcast(pickle.dumps(growth))
        counted = table.mapInArrow(partial(_count_level, payload), "part int, counts array<binary>")
        splits = counted.groupBy("part").applyInArrow(lambda rows: _split_level(payload, rows), _SPLITS).toArrow()
        payload.unpersist()
        if not splits.num_rows:
            break
        tree, node, feature, threshold, gain, left, right = (splits.column(c).to_numpy() for c in splits.column_names[:7])
        forest.features[tree, node], forest.thresholds[tree, node], forest.gains[tree, node] = feature, threshold, gain
        forest.values[tree, 2 * node + 1], forest.values[tree, 2 * node + 2] = left, right
        if random_thresholds:
            drawn = np.full((trees, 2 ** (level + 1), tried), -1), np.zeros((trees, 2 ** (level + 1), tried))
            child = 2 * (node - 2**level + 1)
            for d, name in zip(drawn, ("next_features", "next_thresholds"), strict=True):
                found = splits.column(name).combine_chunks().flatten().to_numpy().reshape(-1, 2, tried)
                d[tree, child], d[tree, child + 1] = found[:, 0], found[:, 1]
    parts = [slice(i * n_trees, (i + 1) * n_trees) for i in range(len(holdouts))]
    return {h: Forest(forest.features[p], forest.thresholds[p], forest.values[p], forest.gains[p], size) for h, p in zip(holdouts, parts, strict=True)}
