"""Edge rows of the cleaning, encoding, filling and binning operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.functions import right_closed_code, title_token, truncate_int
from keelson.operators import columns, profile
from keelson.operators.binning import AGE_EDGES, FARE_EDGES, quantile_bins, width_bins
from keelson.operators.folds import assign_folds
from keelson.operators.impute import impute_group_median, impute_median, impute_random
from keelson.operators.records import current_records
from keelson.operators.text import consolidate, port_code, sex_code, title_code


def test_family_size_and_alone_flag(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (None, 0)], "sibsp int, parch int")
    rows = columns.family_features(df).collect()
    assert [(r.family_size, r.is_alone) for r in rows] == [(1, 1), (4, 0), (None, 0)]


def test_title_token(spark):
    names = ["Doe, Mr. J. Al", "St. Roe, Mrs. Bo", "No title", None, "Zé, Miss. Ann", "  Lee, Dr. X"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.t for r in df.select(title_token("name").alias("t")).collect()]
    assert got == ["Mr", "St", "", None, "Miss", "Dr"]


def test_title_consolidation_and_codes(spark):
    titles = ["Dr", "Master", "Dona", "Mme", "Don", "Prof", "mr"]
    df = spark.createDataFrame([(f"X, {t}. Y",) for t in titles], "name string")
    got = [r.c for r in df.select(title_code("name").alias("c")).collect()]
    assert got == [1, 2, 3, 4, 5, 0, 0]
    merged = df.select(consolidate(title_token("name")).alias("t")).collect()
    assert [r.t for r in merged] == ["BigPotato", "Master", "Miss", "Mrs", "Mr", "Prof", "mr"]


def test_sex_codes_and_unknown_port_fails(spark):
    df = spark.createDataFrame([(" Male", "s "), ("FEMALE", None), ("m", "Q")], "sex string, embarked string")
    got = df.select(sex_code("sex").alias("s"), port_code("embarked").alias("e")).collect()
    assert [(r.s, r.e) for r in got] == [(1, 0), (0, 2), (None, 1)]
    bad = spark.createDataFrame([("X",)], "embarked string")
    with pytest.raises(Exception, match="unknown embarked value: 'X'"):
        bad.select(port_code("embarked")).collect()


def test_age_codes_truncate_then_bin(spark):
    ages = [0.5, 16.0, 16.9, 17.0, 32.5, 48.0, 64.0, 65.0, float("nan"), None]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r.c for r in df.select(right_closed_code(truncate_int("age"), AGE_EDGES).alias("c")).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 3, 4, None, None]


def test_fare_codes_on_edges(spark):
    fares = [0.0, 7.925, 7.926, 14.5, 31.275, 31.276, None, float("nan")]
    df = spark.createDataFrame([(f,) for f in fares], "fare double")
    got = [r.c for r in df.select(right_closed_code("fare", FARE_EDGES).alias("c")).collect()]
    assert got == [0, 0, 1, 1, 2, 3, None, None]


def test_median_fill_uses_training_median_and_keeps_zero(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,), (None,)], "fare double")
    test = spark.createDataFrame([(0.0,), (None,), (float("nan"),)], "fare double")
    got = [r.fare for r in impute_median(train, test, "fare").collect()]
    assert got == [0.0, 6.0, 6.0]


def test_random_fill_range_and_repeatability(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, None)], "id long, age double")
    a = impute_random(df, "age", "id").collect()
    b = impute_random(df.repartition(3), "age", "id").collect()
    fill = [r.age for r in a if r.id == 4][0]
    assert 10 <= fill < 29
    assert sorted(a) == sorted(b)


def test_random_fill_is_uniform(spark):
    # 40,000 missing ages over a known spread of [10, 30): every integer in
    # [lo, hi) must get 0.85 to 1.15 of its even share.
    known = [(i, float(v)) for i, v in enumerate([10.0, 30.0] * 50)]
    miss = [(1000 + i, None) for i in range(40_000)]
    df = spark.createDataFrame(known + miss, "id long, age double")
    m, s = 20.0, float(__import__("statistics").stdev([10.0, 30.0] * 50))
    lo, hi = math.trunc(m - s), math.trunc(m + s)
    counts = dict(
        impute_random(df, "age", "id").filter(F.col("id") >= 1000).groupBy("age").count().collect()
    )
    assert set(counts) == set(range(lo, hi))
    share = 40_000 / (hi - lo)
    assert all(0.85 * share <= c <= 1.15 * share for c in counts.values())


def test_quantile_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [(None,)], "x double")
    bins = quantile_bins(df, "x", 4)
    assert bins.edges[1:4] == (3.0, 5.0, 7.0)
    got = [r.b for r in df.select(bins.code("x").alias("b")).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2, 3, 3, None]
    repeated = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "x double")
    with pytest.raises(ValueError, match="not unique"):
        quantile_bins(repeated, "x", 4)


def test_width_bins_and_rates(spark):
    df = spark.createDataFrame(
        [(0.0, 1), (16.0, 0), (17.0, 1), (32.0, 1), (80.0, 0)], "age double, survived int"
    )
    bins = width_bins(df, "age", 5)
    assert bins.edges == pytest.approx((-0.08, 16.0, 32.0, 48.0, 64.0, 80.0))
    rates = profile.target_rate_by_bin(spark, df, "age", "survived", bins).orderBy("bin").collect()
    assert [r.rate for r in rates] == [0.5, 1.0, None, None, 0.0]
    assert [r.rows for r in rates] == [2, 2, 0, 0, 1]


def test_group_counts_drop_null_group(spark):
    df = spark.createDataFrame([("b", 1), (None, 1), ("a", 0), ("a", None)], "g string, v int")
    got = sorted(profile.group_counts(df, "g", ["v"]).collect())
    assert [(r.g, r.n_v) for r in got] == [("a", 1), ("b", 1)]


def test_group_median_fill_replaces_missing_and_zero(spark):
    train = spark.createDataFrame(
        [(1, 10.0), (1, 30.0), (1, 0.0), (2, 5.0), (3, float("nan"))], "pclass int, fare double"
    )
    df = spark.createDataFrame(
        [(1, 0.0), (1, None), (2, float("nan")), (3, 0.0), (None, None), (2, 7.0)], "pclass int, fare double"
    )
    got = [r.fare for r in impute_group_median(train, df, "fare", ["pclass"], sentinel=0.0).collect()]
    assert got == [20.0, 20.0, 5.0, 0.0, None, 7.0]


def test_contiguous_folds_of_891(spark):
    df = spark.range(1000, 1891).withColumnRenamed("id", "pid")
    sizes = dict(assign_folds(df, "pid", 5).groupBy("fold").count().collect())
    assert [sizes[i] for i in range(5)] == [179, 178, 178, 178, 178]


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "pid")
    a = sorted(assign_folds(df, "pid").collect())
    b = sorted(assign_folds(df.repartition(13), "pid").collect())
    c = sorted(assign_folds(df.coalesce(1), "pid").collect())
    assert a == b == c
    folds = [r.fold for r in sorted(a, key=lambda r: r.pid)]
    assert folds == sorted(folds)


def test_current_records_pick_latest_then_file_then_line(spark):
    # Made-up landing metadata: three versions of passenger 1, a copy of passenger 2.
    rows = [
        (1, "a", "2026-03-01 00:00:00", "f1", 5),
        (1, "b", "2026-03-02 00:00:00", "f0", 1),
        (1, "c", "2026-03-02 00:00:00", "f2", 1),
        (2, "d", "2026-03-01 00:00:00", "f1", 2),
        (2, "d", "2026-03-01 00:00:00", "f1", 2),
    ]
    df = spark.createDataFrame(rows, "passenger_id long, v string, ts string, source_file string, line_no long")
    df = df.withColumn("recorded_at", F.to_timestamp("ts")).drop("ts")
    got = sorted((r.passenger_id, r.v) for r in current_records(df).collect())
    assert got == [(1, "c"), (2, "d")]
