"""Missing-value fills, fitted on training rows and applied to any table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import known, nan_to_null, portable_hash
from keelson.operators.joins import attach_group_values
from keelson.operators.quantiles import exact_median, group_median
from keelson.operators.stats import Spread, spread


def fill_missing(c: str, value) -> Column:
    """The value where known, else ``value``; NaN counts as missing."""
    return F.when(known(c), F.col(c)).otherwise(F.lit(value))


def impute_median(train: DataFrame, df: DataFrame, col: str) -> DataFrame:
    """Fill ``df`` with the median of the training table's known values.

    Zeros are known values and stay; an even count averages the middle pair.
    """
    med = exact_median(train, col)
    if med is None:
        return df.withColumn(col, nan_to_null(col))
    return df.withColumn(col, fill_missing(col, med))


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


@dataclass(frozen=True)
class RandomFill:
    """Parameters of the uniform integer fill in [lo, hi)."""

    mean: float | None
    sd: float | None
    lo: int | None
    hi: int | None
    missing: int

    @classmethod
    def from_spread(cls, s: Spread) -> RandomFill:
        if s.mean is None:
            return cls(None, s.sd, None, None, s.missing)
        if s.sd is None or math.isnan(s.sd):
            return cls(s.mean, None, math.trunc(s.mean), math.trunc(s.mean), s.missing)
        return cls(
            s.mean, s.sd, math.trunc(s.mean - s.sd), math.trunc(s.mean + s.sd), s.missing
        )

    def draw(self, key: str | Column, seed: int | str) -> Column:
        """A repeatable integer per key: lo + h(seed, key) mod (hi - lo).

        When the range is empty or the deviation undefined the draw is the
        truncated mean; with no known value at all it is NULL.
        """
        if self.mean is None:
            return F.lit(None).cast("int")
        if self.sd is None or self.hi <= self.lo:
            return F.lit(math.trunc(self.mean)).cast("int")
        span = self.hi - self.lo
        return (F.lit(self.lo) + F.pmod(portable_hash(str(seed), key), F.lit(span))).cast("int")


def fit_random_fill(df: DataFrame, col: str) -> RandomFill:
    return RandomFill.from_spread(spread(df, col))


def impute_random(
    df: DataFrame,
    col: str,
    key: str,
    seed: int | str = 0,
    stats_from: DataFrame | None = None,
    fill: RandomFill | None = None,
) -> DataFrame:
    """Fill a numeric column with integers drawn around its mean, then truncate.

    Known values are truncated toward zero; a missing one (NULL or NaN) gets
    a uniform integer in [trunc(mean - sd), trunc(mean + sd)), repeatable per
    key. The statistics come from ``df`` itself unless ``stats_from`` or a
    fitted ``fill`` is given.
    """
    fill = fill or fit_random_fill(stats_from if stats_from is not None else df, col)
    value = F.when(known(col), F.col(col).cast("int")).otherwise(fill.draw(key, seed))
    return df.withColumn(col, value)


def group_medians(
    train: DataFrame, col: str, by: Sequence[str], exclude_value=None
) -> DataFrame:
    """Median of the valid training values per group (one row per group)."""
    valid = known(col)
    if exclude_value is not None:
        valid = valid & (F.col(col) != F.lit(exclude_value))
    rows = train.filter(reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by], valid))
    return group_median(rows, by, col).withColumnRenamed("median", "_group_median")


def impute_group_median(
    train: DataFrame, df: DataFrame, col: str, by: Sequence[str], sentinel=None
) -> DataFrame:
    """Replace missing (and ``sentinel``) values with the group's training median.

    The medians are one row per group and are attached without shuffling
    ``df`` (see :func:`attach_group_values`). Rows without a group median
    keep their value, with NaN turned into NULL.
    """
    medians = group_medians(train, col, by, sentinel)
    bad = ~known(col)
    if sentinel is not None:
        bad = bad | (F.col(col) == F.lit(sentinel))
    joined = attach_group_values(df, medians, by, ["_group_median"])
    value = F.when(bad & F.col("_group_median").isNotNull(), F.col("_group_median")).otherwise(
        nan_to_null(col)
    )
    return joined.withColumn(col, value).drop("_group_median").select(*df.columns)
