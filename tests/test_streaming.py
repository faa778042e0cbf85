"""Streaming jobs: rows arriving in several files, in any order, with restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keelson.operators.predictions import effective_predictions
from keelson.operators.records import current_records
from keelson.operators import profile
from keelson.plans.ingest import ingest_manifest_files
from keelson.plans.profiling import survival_report
from keelson.sources import tables
from keelson.streaming import jobs as S
from keelson.streaming.changelog import BUCKETS, ChangeLog
from oracle import rows_of


def _land_in_parts(df, root: str, name: str, parts: int, seed: int):
    """Write a table as several files of shuffled rows, newest-first order lost."""
    folder = os.path.join(root, f"{name}.parquet")
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts)
    shuffled.write.parquet(folder)
    return folder


def _stream_root(spark, sf0001, name: str, parts: int = 4, seed: int = 3):
    root = tempfile.mkdtemp(prefix="run-stream-")
    _land_in_parts(tables.read_table(spark, sf0001, name), root, name, parts, seed)
    return root


def test_current_manifest_stream_restarts_without_change(spark, sf0001):
    root = _stream_root(spark, sf0001, "manifest")
    expected = rows_of(current_records(tables.manifest(spark, sf0001)))
    # One file per batch and a snapshot every two batches.
    spark.conf.set("spark.keelson.stream.maxFiles", "1")
    spark.conf.set("spark.keelson.stream.compactEvery", "2")
    first = rows_of(S.stream_current_manifest(spark, root))
    again = rows_of(S.stream_current_manifest(spark, root))
    spark.conf.unset("spark.keelson.stream.maxFiles")
    spark.conf.unset("spark.keelson.stream.compactEvery")
    assert first == expected
    assert again == expected


def test_class_rate_stream_counts_current_records_once(spark, sf0001):
    root = _stream_root(spark, sf0001, "manifest", parts=3, seed=5)
    expected = rows_of(profile.target_rate(current_records(tables.manifest(spark, sf0001)), "pclass", "survived"))
    spark.conf.set("spark.keelson.stream.maxFiles", "1")
    spark.conf.set("spark.keelson.stream.compactEvery", "2")
    assert rows_of(S.stream_survival_rate_by_class(spark, root)) == expected
    assert rows_of(S.stream_survival_rate_by_class(spark, root)) == expected
    spark.conf.unset("spark.keelson.stream.maxFiles")
    spark.conf.unset("spark.keelson.stream.compactEvery")


def test_survival_report_stream_equals_the_batch_report(spark, sf0001):
    root = _stream_root(spark, sf0001, "manifest", parts=2, seed=11)
    spark.conf.set("spark.keelson.stream.maxFiles", "1")
    out = rows_of(S.stream_survival_report(spark, root))
    spark.conf.unset("spark.keelson.stream.maxFiles")
    assert out == rows_of(survival_report(spark, sf0001))


def test_ingest_stream_equals_the_batch_parse_and_repeats_no_line(spark, sf0001):
    root = _stream_root(spark, sf0001, "manifest_lines", parts=3, seed=13)
    spark.conf.set("spark.keelson.stream.maxFiles", "1")
    first = rows_of(S.stream_ingest_manifest_files(spark, root))
    again = rows_of(S.stream_ingest_manifest_files(spark, root))
    spark.conf.unset("spark.keelson.stream.maxFiles")
    assert first == again == rows_of(ingest_manifest_files(spark, sf0001))


def test_latest_run_predictions_stream(spark, sf0001):
    root = _stream_root(spark, sf0001, "submissions", parts=5, seed=7)
    expected = sorted(effective_predictions(tables.submissions(spark, sf0001)).collect())
    assert sorted(S.stream_latest_run_predictions(spark, root).collect()) == expected


def test_score_boarding_stream_one_label_per_passenger(spark, sf0001, monkeypatch):
    root = _stream_root(spark, sf0001, "boarding", parts=3, seed=9)
    for name in ("manifest",):
        _land_in_parts(tables.read_table(spark, sf0001, name), root, name, 1, 1)
    out = S.stream_score_boarding(spark, root)
    n = tables.boarding(spark, sf0001).select("passenger_id").distinct().count()
    assert out.count() == n == out.select("passenger_id").distinct().count()
    assert out.filter(~F.col("survived").isin(0, 1)).count() == 0
    # A restarted stream neither fits again nor changes its predictions.
    monkeypatch.setattr(S, "fit_models", None)
    assert sorted(S.stream_score_boarding(spark, root).collect()) == sorted(out.collect())


def test_a_lookup_opens_only_the_buckets_of_its_keys(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), lambda df: df.distinct(), compact_every=2, bucket_by="id")
    for batch in range(5):
        log.append(spark.range(batch * 1000, batch * 1000 + 1500), batch)
    log.append(spark.range(7), 4)  # a replay
    # The snapshot after the fourth batch, and the fifth.
    assert [p.rsplit("/", 1)[1][0] for p in log.committed()] == ["s", "b"]
    assert log.read("id long").distinct().count() == 5500
    keys = spark.createDataFrame([(3,), (4100,), (99_999,)], "id long")
    found = log.read_buckets_of(keys, "id long")
    assert found.join(keys, "id", "left_semi").distinct().count() == 2
    assert found.count() < 5500 * 6 / BUCKETS
    assert len({f.rsplit("/", 2)[1] for f in found.inputFiles()}) <= 3
