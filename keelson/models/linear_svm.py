"""Linear support vector machines, fitted by passes over the whole table.

Minimises 0.5|w|^2 + C sum max(0, 1 - y(w.x + b)) with y in {-1, +1} and an unpenalised intercept. The hinge is rounded off
near its corner, which makes Newton steps possible, and the rounding shrinks as the fit goes on. A pass is one Spark
aggregation: for some points (w, b) it sums loss, slope and curvature over all records, 82 numbers for seven features. The driver solves
an equation of eight unknowns for the next direction and tries several lengths of the step in one pass.

The same sums give a point of the dual problem, whose value no solution can go below. A fit ends when its
loss is that close to this bound; one that doesn't get there is an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import ship_package

# How far the loss may lie above its least possible value, as a share of it.
GAP = 2e-5
PASSES = 300
STEPS = 2.0 ** -np.arange(12)
SHARPER = 16


@dataclass
class Linear:
    """A linear margin w.x + b; label 1 when it is positive. No (w, b) has a loss below ``bound``."""

    w: np.ndarray
    b: float
    objective: float
    bound: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return x @ self.w + self.b

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (self.score(x) > 0).astype(np.int64)


def _sums(names: list[str], holdouts: list[int], points: np.ndarray, c: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each point (fit, rounding, w, b): loss, rounded loss, and by label the sums of the dual weights, alone and times x; curvature."""
    total = 0.0
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.column_stack([*(batch.column(name).to_numpy(zero_copy_only=False) for name in names), np.ones(batch.num_rows)]).astype(float)
        y = np.where(batch.column("label").to_numpy(zero_copy_only=False) == 1, 1.0, -1.0)
        fold, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("fold", "n"))
        rows = []
        for fit, rounding, *theta in points:
            u = np.where(fold == holdouts[int(fit)], 0.0, c * n)
            short = 1 - y * (x @ theta)
            a = np.clip(short / rounding, 0.0, 1.0)
            bent = np.where((short > 0) & (short < rounding), u / rounding, 0.0)
            rows.append(
                np.concatenate(
                    [
                        [(u * np.maximum(short, 0)).sum(), (u * (a * short - rounding * a**2 / 2)).sum()],
                        *((u * a * (y == side)) @ x for side in (1, -1)),
                        ((x * bent[:, None]).T @ x).ravel(),
                    ]
                )
            )
        total = total + np.array(rows)
    if not np.isscalar(total):
        point, at = np.divmod(np.arange(total.size), total.shape[1])
        yield pa.RecordBatch.from_pydict({"point": pa.array(point.astype(np.int32)), "at": pa.array(at.astype(np.int32)), "v": pa.array(total.ravel())})


class _Fit:
    """One fit on its way: the best point so far and the direction of the next step."""

    def __init__(self, size: int):
        self.theta = self.minimum = self.step = np.zeros(size + 1)
        self.rounding, self.rounded, self.pull = 2.0, np.inf, 1e-9
        self.best = Linear(self.theta[:-1], 0.0, np.inf, -np.inf)

    @property
    def done(self) -> bool:
        return self.best.bound >= (1 - GAP) * self.best.objective

    def trials(self) -> np.ndarray:
        return self.theta + STEPS[:, None] * self.step if self.step.any() else self.theta[None]

    def learn(self, trials: np.ndarray, sums: np.ndarray) -> None:
        size = len(self.theta)
        penalty = 0.5 * (trials[:, :-1] ** 2).sum(axis=1)
        self._certify(trials, penalty + sums[:, 0], sums[:, 2 : 2 + 2 * size])
        at = int(np.argmin(penalty + sums[:, 1]))
        rounded = float(penalty[at] + sums[at, 1])
        if rounded < self.rounded:
            self.theta, self.rounded, self.pull = trials[at], rounded, self.pull / 10
            plus, minus = sums[at, 2 : 2 + size], sums[at, 2 + size : 2 + 2 * size]
            self.slope = np.append(self.theta[:-1], 0.0) - plus + minus
            self.bend = sums[at, 2 + 2 * size :].reshape(size, size) + np.diag([*[1.0] * (size - 1), 0.0])
        else:
            self.pull = 1000 * self.pull
        self.pull = max(self.pull, 1e-9)
        self.step = -np.linalg.solve(self.bend + self.pull * np.trace(self.bend) * np.eye(size), self.slope)
        if np.abs(self.slope).sum() * (1 + np.abs(self.theta).sum()) <= GAP * self.rounded:
            # The rounded loss is at its minimum: go on from here with a sharper corner.
            # The minimum moves in proportion to the rounding, so the last move tells the next.
            self.step, self.minimum = (self.theta - self.minimum) / SHARPER, self.theta
            self.rounding, self.rounded, self.pull = self.rounding / SHARPER, np.inf, 1e-9

    def _certify(self, trials: np.ndarray, losses: np.ndarray, duals: np.ndarray) -> None:
        """Keep the least loss and the greatest lower bound seen."""
        at, size = int(np.argmin(losses)), len(self.theta)
        for plus, minus in zip(duals[:, :size], duals[:, size:], strict=True):
            both = min(plus[-1], minus[-1])
            if both > 0:
                # Dual weights of both labels must have equal sums, so the larger side shrinks.
                gap = plus[:-1] * both / plus[-1] - minus[:-1] * both / minus[-1]
                self.best.bound = max(self.best.bound, float(2 * both - 0.5 * gap @ gap))
        if losses[at] < self.best.objective:
            self.best = Linear(trials[at, :-1], float(trials[at, -1]), float(losses[at]), self.best.bound)


def fit_linear_svms(cells: DataFrame, features: Sequence[str], holdouts: Sequence[int], *, C: float) -> dict[int, Linear]:
    """The best linear margin for each held-out fold, all fitted in the same passes; -1 holds nothing out.

    ``cells`` has ``fold``, the features, ``label`` (0 or 1) and ``n``, the number of records. With records of one label only, every record
    is on the right side of a constant margin.
    """
    ship_package(cells.sparkSession)
    names, holdouts = list(features), list(holdouts)
    fits = {i: _Fit(len(names)) for i in range(len(holdouts))}
    present = cells.groupBy("fold", "label").count().collect()
    for i, fold in enumerate(holdouts):
        labels = {r["label"] for r in present if r["fold"] != fold}
        if len(labels) < 2:
            fits[i].best = Linear(np.zeros(len(names)), 1.0 if labels == {1} else -1.0, 0.0, 0.0)
    for _ in range(PASSES):
        running = {i: fit.trials() for i, fit in fits.items() if not fit.done}
        if not running:
            return {fold: fits[i].best for i, fold in enumerate(holdouts)}
        points = np.concatenate([np.column_stack([np.full(len(t), i), np.full(len(t), fits[i].rounding), t]) for i, t in running.items()])
        table = cells.select(*names, "fold", "label", "n").mapInArrow(partial(_sums, names, holdouts, points, C), "point int, at int, v double")
        sums = np.zeros((len(points), 2 + 2 * (len(names) + 1) + (len(names) + 1) ** 2))
        found = table.groupBy("point", "at").agg(F.sum("v").alias("v")).toArrow()
        sums[found.column("point").to_numpy(), found.column("at").to_numpy()] = found.column("v").to_numpy()
        for i, trials in running.items():
            fits[i].learn(trials, sums[points[:, 0] == i])
    raise RuntimeError(f"the support vector machine is not within {GAP} of its minimum after {PASSES} passes")
