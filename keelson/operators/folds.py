"""Contiguous cross-validation folds in key order, without a global sort task.

A window with no partition key would rank every row in one task. Instead the
key space is cut into ranges on approximate quantiles (one pass), the rows
of each range are counted (a second pass returning one number per range),
and a row's position is its range's offset plus its rank inside the range.
Ranges are balanced by construction, so no task sees more than about
1/ranges of the rows, and the result does not depend on the partitioning.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold_of_position(p: Column, n: int, k: int) -> Column:
    """Fold of position p among n rows in k contiguous folds.

    With q, r = divmod(n, k) the first r folds hold q + 1 rows and the others
    q: fold = p div (q+1) if p < r(q+1), else r + (p - r(q+1)) div q.
    """
    q, r = divmod(n, k)
    big = r * (q + 1)
    first = F.floor(p / F.lit(q + 1))
    rest = F.lit(r) + F.floor((p - F.lit(big)) / F.lit(max(q, 1)))
    return F.when(p < F.lit(big), first).otherwise(rest).cast("int")


def key_positions(df: DataFrame, key: str, ranges: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_pos``, the 0-based position of each row in ascending key order.

    Keys must be unique and non-NULL. Returns the table and its row count.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kd = F.col(key).cast("double")
    splits = [float("-inf"), float("inf")]
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = df.select(kd.alias("_kd")).approxQuantile("_kd", probs, 1.0 / (4 * ranges))
        inner = sorted(set(c for c in cuts if c is not None))
        splits = [float("-inf")] + inner + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_kd", outputCol="_range").transform(
        df.withColumn("_kd", kd)
    )
    bucketed = bucketed.withColumn("_range", F.col("_range").cast("int")).drop("_kd")
    counts = dict(bucketed.groupBy("_range").count().collect())
    sizes = [counts.get(i, 0) for i in range(len(splits) - 1)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1)
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return bucketed.withColumn("_pos", offset + rank - 1).drop("_range"), sum(sizes)


def assign_folds(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Add ``fold`` (0..k-1): contiguous, unshuffled folds in ascending key order.

    Folds ignore the label; the first n mod k folds get one extra row. The
    key must be unique and non-NULL.
    """
    positioned, n = key_positions(df, key)
    return positioned.withColumn("fold", fold_of_position(F.col("_pos"), n, k)).drop("_pos")
