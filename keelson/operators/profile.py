"""Profiling aggregates: label rates, group statistics, crosstabs, schemas.

All of these are one scan and one partial/final aggregation. Reports over
several attributes unpivot each row into (attribute, value) pairs and
aggregate once, instead of scanning the table once per attribute. Groups
are few (classes, ports, titles) and heavy groups are harmless: each
partition pre-aggregates its rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import known, nan_to_null
from keelson.operators.binning import Bins
from keelson.operators.quantiles import exact_quantiles, group_median


def target_rate(df: DataFrame, by: str | Column, label: str, name: str | None = None) -> DataFrame:
    """Rows and mean label per non-NULL value of one grouping column."""
    key = F.col(by) if isinstance(by, str) else by
    name = name or (by if isinstance(by, str) else "value")
    return (
        df.select(key.alias(name), F.col(label))
        .filter(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate"))
    )


def target_rate_long(df: DataFrame, attributes: Mapping[str, Column], label: str) -> DataFrame:
    """Label rate for several attributes at once, as (attribute, value) rows.

    Values are rendered as text; NULL values are left out.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), c.cast("string").alias("value"))
            for a, c in attributes.items()
        ]
    )
    return (
        df.select(F.col(label), F.explode(pairs).alias("p"))
        .select("p.attribute", "p.value", label)
        .filter(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate"))
    )


def target_rate_by_bin(spark, df: DataFrame, col: str, label: str, bins: Bins) -> DataFrame:
    """Label rate per bin with its edges; empty bins appear with rows 0."""
    stats = (
        df.select(bins.code(col).alias("bin"), F.col(label))
        .filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate"))
    )
    return (
        bins.table(spark)
        .join(stats, "bin", "left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "rate",
        )
    )


def group_means(df: DataFrame, by: str, cols: Mapping[str, Column]) -> DataFrame:
    """Rows and the mean of several expressions per non-NULL group."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(n) for n, c in cols.items()])
    )


def group_counts(df: DataFrame, by: str, cols: Sequence[str], prefix: str = "n_") -> DataFrame:
    """Non-missing count of every listed column per non-NULL group.

    NaN counts as missing in floating columns.
    """
    def present(c: str) -> Column:
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            return nan_to_null(c)
        return F.col(c)

    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[F.count(present(c)).alias(f"{prefix}{c}") for c in cols])
    )


def crosstab(df: DataFrame, row: str, col: str, values: Mapping[str, object]) -> DataFrame:
    """Zero-filled frequency table: one count column per listed value."""
    return df.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).alias(name) for name, v in values.items()]
    )


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, sample deviation, median, min and missing count per column.

    NULL and NaN are missing. One aggregate pass covers the moments of all
    columns; each exact median comes from
    :func:`keelson.operators.quantiles.exact_quantiles`, bounded in memory
    whatever the number of distinct values.
    """
    medians = {c: exact_quantiles(df, c, [0.5])[0] for c in cols}
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [
            F.struct(
                F.lit(c).alias("column"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.lit(medians[c]).cast("double").alias("median"),
                F.min(v).alias("min"),
                F.count_if(~known(c)).alias("missing"),
            ).alias(c)
        ]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select("s.*")


def group_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Rows, median, max, mean and min of the known values per non-NULL group.

    The exact median comes from :func:`keelson.operators.quantiles.group_median`,
    which stays bounded per task even when one group holds most rows.
    """
    v = nan_to_null(col)
    grouped = df.filter(F.col(by).isNotNull())
    rest = grouped.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
    )
    medians = group_median(grouped, [by], col)
    return rest.join(medians, by, "left").select(by, "rows", "median", "max", "mean", "min")


def schema_profile(df: DataFrame) -> DataFrame:
    """Type, present and missing count of every column; NaN is missing."""
    aggs = []
    for f in df.schema.fields:
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        miss = (F.col(f.name).isNull() | F.isnan(f.name)) if floating else F.col(f.name).isNull()
        aggs.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.count_if(~miss).alias("present"),
                F.count_if(miss).alias("missing"),
            ).alias(f.name)
        )
    one = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    return one.select(F.explode(F.array(*[F.col(n) for n in names])).alias("s")).select("s.*")
