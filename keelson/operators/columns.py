"""Projections, derived columns, row listings and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import is_missing


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error, unlike ``df.drop``."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*cols)


def derive_sum(df: DataFrame, cols: Sequence[str], offset: int, out: str) -> DataFrame:
    """Row-wise sum plus a constant; any missing input gives a missing result."""
    total = F.lit(offset)
    for c in cols:
        total = total + F.col(c)
    return df.withColumn(out, total.cast("int"))


def flag_where(df: DataFrame, predicate: Column, out: str) -> DataFrame:
    """1 where the predicate holds, otherwise 0 (also when it is NULL)."""
    return df.withColumn(out, F.when(predicate, 1).otherwise(0))


def family_features(df: DataFrame) -> DataFrame:
    """Family size (sibsp + parch + 1) and the travelling-alone flag."""
    df = derive_sum(df, ["sibsp", "parch"], 1, "family_size")
    return flag_where(df, F.col("family_size") == 1, "is_alone")


def _floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing_rows(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """One (key, column) row per missing value; NaN counts as missing."""
    flags = [F.when(is_missing(c, _floating(df, c)), F.lit(c)) for c in cols]
    return df.select(F.col(key), F.explode(F.array(*flags)).alias("column")).filter(
        F.col("column").isNotNull()
    )


def sentinel_rows(df: DataFrame, col: str, value, keep: Sequence[str]) -> DataFrame:
    """Rows holding a placeholder value (a zero fare); NULL and NaN never match."""
    return df.filter(F.col(col) == F.lit(value)).select(*keep)


def preview(df: DataFrame, n: int, key: str) -> DataFrame:
    """The first n rows in key order, as a distributed top-k."""
    return df.orderBy(key).limit(n)


def exclude_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not listed in ``keys``."""
    return df.join(keys.select(key), key, "left_anti")


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Many-to-one replacement of whole values; other values pass through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.try_element_at(m, F.col(col)), F.col(col)))
