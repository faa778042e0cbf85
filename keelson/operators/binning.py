"""Right-closed binning: fixed edges, equal-frequency and equal-width.

Every bin is right-closed, (e_i, e_{i+1}], with the lowest bin closed on both
sides, so a value sitting on an edge belongs to the lower bin. Spark's
``Bucketizer`` and ``width_bucket`` are left-closed and would move those
values up; the codes here are plain CASE expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import nan_to_null, right_closed_code
from keelson.operators.quantiles import exact_quantiles

# Fixed thresholds of the passenger recipe: age (after truncation) and fare.
AGE_EDGES = (16.0, 32.0, 48.0, 64.0)
FARE_EDGES = (7.925, 14.5, 31.275)


@dataclass(frozen=True)
class Bins:
    """Outer edges e0 < e1 < ... < ek of k bins."""

    edges: tuple[float, ...]

    def code(self, c: str | Column) -> Column:
        """Bin index 0..k-1 on the inner edges; missing values give NULL."""
        return right_closed_code(c, self.edges[1:-1])

    def table(self, spark) -> DataFrame:
        """One row per bin: bin, lower, upper."""
        rows = [(i, self.edges[i], self.edges[i + 1]) for i in range(len(self.edges) - 1)]
        return spark.createDataFrame(rows, "bin int, lower double, upper double")


def bin_edges(df: DataFrame, col: str, edges: Sequence[float], out: str) -> DataFrame:
    """Ordinal code from fixed thresholds, unbounded at both ends."""
    return df.withColumn(out, right_closed_code(col, edges))


def quantile_bins(df: DataFrame, col: str, k: int = 4) -> Bins:
    """Equal-frequency bins on linearly interpolated quantiles of known values.

    Repeated edges make some bins empty by construction and are an error.
    """
    qs = exact_quantiles(df, col, [i / k for i in range(k + 1)])
    if qs[0] is None:
        raise ValueError(f"no known values in {col!r} to bin")
    if any(qs[i] >= qs[i + 1] for i in range(k)):
        raise ValueError(f"bin edges of {col!r} are not unique: {qs}")
    return Bins(tuple(qs))


def width_bins(df: DataFrame, col: str, k: int = 5) -> Bins:
    """k equal-width bins spanning the known values.

    The lowest edge moves down by a thousandth of the range so the minimum
    is inside bin 0; a constant column is widened by a thousandth of its
    magnitude each way (0.001 for zero).
    """
    row = df.agg(
        F.min(nan_to_null(col)).alias("lo"),
        F.max(nan_to_null(col)).alias("hi"),
    ).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        raise ValueError(f"no known values in {col!r} to bin")
    lo, hi = float(lo), float(hi)
    if hi == lo:
        pad_lo = abs(lo) / 1000 if lo != 0 else 0.001
        pad_hi = abs(hi) / 1000 if hi != 0 else 0.001
        a, b = lo - pad_lo, hi + pad_hi
        w = (b - a) / k
        return Bins(tuple([a] + [a + i * w for i in range(1, k)] + [b]))
    w = (hi - lo) / k
    return Bins(tuple([lo - (hi - lo) / 1000] + [lo + i * w for i in range(1, k)] + [hi]))


def bin_quantile(df: DataFrame, col: str, k: int, out: str) -> DataFrame:
    return df.withColumn(out, quantile_bins(df, col, k).code(col))


def bin_equal_width(df: DataFrame, col: str, k: int, out: str) -> DataFrame:
    return df.withColumn(out, width_bins(df, col, k).code(col))
