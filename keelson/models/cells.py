"""Sufficient statistics for the learners: records collapsed into cells.

A cell is a distinct (feature vector, label) pair with the number of records
that share it. For categorical codes the number of cells is bounded by the
product of the features' value counts (3 x 2 x 5 x 4 x 3 x 2 x 6 = 4,320 for
the passenger codes, times two labels), whatever the number of records. The
collapse is one ``groupBy`` that Spark pre-aggregates on every partition, so
a table of any size shuffles at most one row per cell per partition.

The bound is checked before anything is collected or broadcast: when the
product of the per-feature distinct counts exceeds :data:`MAX_CELLS`, the
boosted learners switch to level-wise growth on Spark (:mod:`keelson.models.distributed`)
and scoring predicts row by row instead of per distinct vector. Forests and the linear SVM
are fitted on Spark in any case.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of distinct feature vectors fitted as local cells.
MAX_CELLS = 250_000
# Code given to a missing feature value, so that it forms its own category.
MISSING_CODE = -1


def with_missing_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NULL feature codes by :data:`MISSING_CODE`."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(MISSING_CODE)).alias(c) if c in features else F.col(c) for c in df.columns]
    )


def cell_bound(df: DataFrame, features: Sequence[str]) -> int:
    """Upper bound on distinct feature vectors: product of per-feature counts."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in features]).first()
    return prod(max(1, int(row[c])) for c in features)


def cells(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., features..., label, n): records per distinct vector and label."""
    return (
        df.groupBy(*by, *features, F.col(label).cast("int").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
