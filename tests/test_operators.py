"""The column, join, fill and binning operators of the public API."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import binning, columns, impute
from keelson.operators.joins import align_columns, attach_group_values
from keelson.sources.csv_files import csv_scan
from keelson.sources.sinks import write_prediction_file


def test_select_and_checked_drop(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id long, s string, x double")
    assert columns.select_columns(df, ["x", "id"]).columns == ["x", "id"]
    assert columns.drop_columns(df, ["s"]).columns == ["id", "x"]
    with pytest.raises(ValueError, match="unknown"):
        columns.drop_columns(df, ["nope"])


def test_exclude_rows_and_replace_values(spark):
    df = spark.createDataFrame([(1, "Mlle"), (2, "Dr"), (3, "Mr")], "id long, t string")
    keep = columns.exclude_rows(df, spark.createDataFrame([(2,)], "id long"), "id")
    assert sorted(r.id for r in keep.collect()) == [1, 3]
    got = columns.replace_values(df, "t", {"Mlle": "Miss", "Dr": "BigPotato"}).orderBy("id").collect()
    assert [r.t for r in got] == ["Miss", "BigPotato", "Mr"]


def test_constant_fill(spark):
    df = spark.createDataFrame([("S",), (None,)], "embarked string")
    assert [r.embarked for r in impute.impute_constant(df, "embarked", "C").collect()] == ["S", "C"]


def test_bin_helpers(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 7.925, 8, 15, 40]], "fare double")
    assert [r.b for r in binning.bin_edges(df, "fare", binning.FARE_EDGES, "b").collect()] == [0, 0, 1, 2, 3]
    q = binning.bin_quantile(df, "fare", 4, "q").collect()
    assert [r.q for r in q] == [0, 0, 1, 2, 3]
    w = binning.bin_equal_width(df, "fare", 5, "w").collect()
    assert [r.w for r in w] == [0, 0, 0, 1, 4]


def test_align_rejects_differing_keys(spark):
    a = spark.createDataFrame([(1, 0), (2, 1)], "k long, a int")
    b = spark.createDataFrame([(1, 1), (2, 1)], "k long, b int")
    c = spark.createDataFrame([(1, 1)], "k long, c int")
    assert align_columns([a, b], "k").count() == 2
    with pytest.raises(ValueError, match="differ"):
        align_columns([a, b, c], "k")


def test_group_values_inline_or_joined(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "g int")
    table = spark.createDataFrame([(1, 10.0), (2, 20.0)], "g int, v double")
    inline = attach_group_values(df, table, ["g"], ["v"]).collect()
    joined = attach_group_values(df, table, ["g"], ["v"], limit=1).collect()
    assert sorted(inline, key=str) == sorted(joined, key=str)
    assert [r.v for r in inline] == [10.0, 20.0, None, None]


def test_csv_scan_reads_quotes_and_crlf(spark, tmp_path):
    # Made-up two-line file with CRLF endings and doubled quotes in a name.
    path = tmp_path / "passengers.csv"
    path.write_bytes(b'PassengerId,Name,Age\r\n7,"Doe, Mr. Al ""Bud""",22\r\n8,"Roe, Mrs. Bo",\r\n')
    schema = T.StructType([
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.DoubleType()),
    ])
    rows = csv_scan(spark, str(path), schema).orderBy("PassengerId").collect()
    assert [(r.PassengerId, r.Name, r.Age) for r in rows] == [(7, 'Doe, Mr. Al "Bud"', 22.0), (8, "Roe, Mrs. Bo", None)]


def test_prediction_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(892, 0), (893, 1)], "PassengerId long, Survived int")
    back = write_prediction_file(spark, df, str(tmp_path / "pred"), "PassengerId", "Survived")
    assert sorted(back.collect()) == sorted(df.collect())
    again = write_prediction_file(spark, df, str(tmp_path / "pred"), "PassengerId", "Survived")
    assert sorted(again.collect()) == sorted(df.collect())
    files = [p for p in (tmp_path / "pred").rglob("part-*.csv")]
    assert len(files) == 2
    assert files[0].read_text().splitlines()[0] == "PassengerId,Survived"


def test_assemble_features_keeps_order_and_codes(spark):
    from pyspark.ml.functions import vector_to_array

    from keelson.plans.features import FEATURES, assemble_features

    row = dict(zip(FEATURES, [3, 1, 2, 0, 2, 1, 5]))
    df = spark.createDataFrame([{**row, "survived": 1}])
    out = assemble_features(df).select(vector_to_array("features").alias("a"), "label").first()
    assert out.a == [3.0, 1.0, 2.0, 0.0, 2.0, 1.0, 5.0] and out.label == 1.0


def test_predict_labels_every_row(spark):
    import numpy as np

    from keelson.models.ensemble import predict
    from keelson.models.learners import fit_adaboost

    model = fit_adaboost(np.array([[0.0], [1.0]]), np.array([0, 1]), np.array([10, 10]), rounds=3, rate=0.75)
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(10)], "id long, x double")
    got = {r.id: r.prediction for r in predict(model, df, ["x"]).collect()}
    assert got == {i: i % 2 for i in range(10)}


def test_key_filter_passes_the_reduction_and_join_reuses_it(spark, sf0001):
    from keelson.operators.records import current_records
    from keelson.sources import tables

    cur = current_records(tables.manifest(spark, sf0001), keep=["survived"])
    plan = cur.filter("passenger_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(passenger_id,5)" in plan
    other = current_records(tables.boarding(spark, sf0001), keep=["fare"])
    joined = cur.hint("merge").join(other, "passenger_id")._jdf.queryExecution().executedPlan().toString()
    assert joined.count("Exchange hashpartitioning") == 2
