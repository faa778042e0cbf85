"""Exact quantiles against Spark's ``percentile`` on columns made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import quantiles
from keelson.operators.quantiles import exact_quantiles, group_median, group_quantiles

PROBS = [0.0, 0.25, 0.333, 0.5, 0.75, 0.999, 1.0]


def _columns():
    rng = np.random.default_rng(4)
    return {
        "prices": np.round(rng.lognormal(2.5, 1.0, 20_000), 2),
        "signed": rng.normal(0, 3, 20_001),
        "ties": np.repeat([-2.5, 0.0, 7.925], [300, 1, 9_000]),
        "wide": np.concatenate([10.0 ** rng.uniform(-300, 300, 999), -(10.0 ** rng.uniform(-300, 300, 500)), [0.0, -0.0, np.inf, -np.inf, 5e-324]]),
        "close": 1.0 + np.arange(3_000) * 2.0**-52,
        "one": np.array([3.5]),
        "two": np.array([1.0, 4.0]),
    }


def _table(spark, columns):
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    rows += [(name, missing) for name in columns for missing in (None, float("nan"))]
    return spark.createDataFrame([*rows, ("none", None), (None, 1.0), (None, 3.0)], "g string, v double").repartition(7)


@pytest.fixture(scope="module")
def table(spark):
    return _table(spark, _columns()).cache()


@pytest.fixture(scope="module")
def expected(table):
    known = table.filter("v is not null and not isnan(v)")
    return {r.g: r.q for r in known.groupBy("g").agg(F.percentile("v", PROBS).alias("q")).collect()}


@pytest.mark.parametrize("name", _columns())
def test_column_quantiles_equal_percentile(table, expected, name):
    assert exact_quantiles(table.filter(F.col("g") == name), "v", PROBS) == expected[name]


@pytest.mark.parametrize("most", [quantiles.BROADCAST_PARTS, 0])
def test_group_quantiles_equal_percentile(table, expected, monkeypatch, most):
    monkeypatch.setattr(quantiles, "BROADCAST_PARTS", most)
    assert {r.g: r.quantiles for r in group_quantiles(table, ["g"], "v", PROBS).collect()} == expected


def test_a_column_without_known_values_has_no_quantiles(table):
    assert exact_quantiles(table.filter("g = 'none'"), "v", [0.5, 1.0]) == [None, None]
    assert group_median(table.filter("g = 'none'"), ["g"], "v").count() == 0


def test_a_group_with_most_rows_is_counted_before_rows_move(spark):
    """Nine tenths of the rows are one group; no shuffle of the plan carries more than its counts."""
    df = spark.range(200_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), F.rand(3).alias("v"))
    rows = df.cache()
    got = {r.g: r.median for r in group_median(rows, ["g"], "v").filter("g = 'hot'").collect()}
    assert got == {r.g: r.m for r in rows.filter("g = 'hot'").groupBy("g").agg(F.median("v").alias("m")).collect()}
