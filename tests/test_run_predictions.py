"""Predictions of several runs per passenger: how they are spread over tasks, and the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators import predictions as P


def submissions(spark, passengers: int):
    """Made-up submissions: every run predicts 1 for odd passengers, after an older, opposite prediction."""
    runs = F.explode(F.array(*[F.lit(r) for r in P.RUN_IDS]))
    versions = F.explode(F.array(F.lit(1), F.lit(2), F.lit(2)))
    return (
        spark.range(passengers)
        .select(runs.alias("run_id"), F.col("id").alias("passenger_id"))
        .select("*", versions.alias("version"))
        .select(
            "run_id",
            "passenger_id",
            ((F.col("passenger_id") + F.col("version")) % 2).cast("int").alias("survived"),
            F.timestamp_seconds("version").alias("submitted_at"),
        )
    )


def test_aligned_runs_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_TASK", 1_000, raising=False)
    aligned = P.align_runs(P.effective_predictions(submissions(spark, 2_000)))
    rows = aligned.select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == [(i, *[i % 2] * 5) for i in range(2_000)]
    assert len({r.task for r in rows}) > 25


def test_predictions_without_a_time_are_oldest(spark):
    rows = [("forest_a", 1, 0, None), ("forest_a", 1, 1, -5), ("forest_a", 2, 0, None)]
    subs = spark.createDataFrame(rows, "run_id string, passenger_id bigint, survived int, at int").select(
        "run_id", "passenger_id", "survived", F.timestamp_seconds("at").alias("submitted_at")
    )
    latest = P.effective_predictions(subs).select("passenger_id", "survived").collect()
    assert sorted(tuple(r) for r in latest) == [(1, 1), (2, 0)]


def test_run_means_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_TASK", 1_000, raising=False)
    means = P.mean_predictions(P.effective_predictions(submissions(spark, 2_000)))
    rows = means.select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == [(i, 5, float(i % 2)) for i in range(2_000)]
    assert len({r.task for r in rows}) > 25


def test_many_rows_are_dealt_out_without_sorting_them_in_memory(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_TASK", 100)
    means = P.mean_predictions(P.effective_predictions(submissions(spark, 2_000)))
    rows = means.select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == [(i, 5, float(i % 2)) for i in range(2_000)]
    assert 100 < len({r.task for r in rows}) <= 200
