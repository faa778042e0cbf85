"""Whole-table statistics that parameterise fills and bins.

Each statistic is one aggregate pass: every partition reduces its rows to a
small buffer, and only the buffers are shuffled. Exact quantiles are in
:mod:`keelson.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import known, nan_to_null


def known_values(c: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    return nan_to_null(c)


@dataclass(frozen=True)
class Spread:
    """Mean, sample deviation and counts of the known values of a column."""

    mean: float | None
    sd: float | None
    known: int
    missing: int


def spread(df: DataFrame, col: str) -> Spread:
    row = df.agg(
        F.avg(known_values(col)).alias("m"),
        F.stddev_samp(known_values(col)).alias("s"),
        F.count(known_values(col)).alias("k"),
        F.count_if(~known(col)).alias("miss"),
    ).first()
    return Spread(row["m"], row["s"], int(row["k"]), int(row["miss"]))


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], rank_error: float = 0.01
) -> list[float | None]:
    """Quantiles within a rank error, from one mergeable sketch per partition.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``rank_error * n`` of the target, in bounded memory per partition.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    row = df.agg(
        F.percentile_approx(known_values(col), list(probs), accuracy).alias("q")
    ).first()
    if row is None or row["q"] is None:
        return [None] * len(probs)
    return [float(v) for v in row["q"]]
