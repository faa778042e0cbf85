"""Out-of-fold prediction, leakage, stacking and scoring on Spark.

These use the quick learner preset so the suite stays fast; the registered
jobs use the full settings.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.models.ensemble import QUICK_LEARNERS
from keelson.plans import models as M
from keelson.plans.common import current_boarding_records, current_manifest_records


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return M.prepared_tables(
        current_manifest_records(spark, sf0001), current_boarding_records(spark, sf0001)
    )


def test_every_record_once_with_its_fold(spark, prepared):
    train, _ = prepared
    oof, _ = M.out_of_fold(spark, train, ["rf", "svc"], QUICK_LEARNERS)
    assert oof.count() == train.count() == oof.select("passenger_id").distinct().count()
    assert oof.join(train.select("passenger_id", F.col("fold").alias("f0")), "passenger_id").filter(
        F.col("fold") != F.col("f0")
    ).count() == 0
    assert oof.filter(~F.col("rf").isin(0.0, 1.0)).count() == 0


def test_changing_one_folds_labels_leaves_its_predictions(spark, prepared):
    train, _ = prepared
    learners = ["et", "rf", "ada", "gb", "svc"]
    before, _ = M.out_of_fold(spark, train, learners, QUICK_LEARNERS)
    flipped = train.withColumn(
        "survived", F.when(F.col("fold") == 2, 1 - F.col("survived")).otherwise(F.col("survived"))
    )
    after, _ = M.out_of_fold(spark, flipped, learners, QUICK_LEARNERS)
    cols = ["passenger_id", *learners]
    a = sorted(before.filter("fold = 2").select(*cols).collect())
    b = sorted(after.filter("fold = 2").select(*cols).collect())
    assert a == b
    others_a = before.filter("fold != 2").select(*cols).collect()
    others_b = after.filter("fold != 2").select(*cols).collect()
    assert sorted(others_a) != sorted(others_b)


def test_stacked_table_and_second_level(spark, prepared):
    train, score = prepared
    stacked = M.materialize(M.stacked_tables(spark, train, score, QUICK_LEARNERS))
    score_rows = stacked.filter("split = 'score'")
    assert score_rows.count() == score.count()
    vals = {round(v, 6) for r in score_rows.select(*M.STACK_COLUMNS).collect() for v in r}
    assert vals <= {0.0, 0.2, 0.4, 0.6, 0.8, 1.0}
    pred = M.second_level(spark, stacked, QUICK_LEARNERS)
    joined = pred.join(score_rows.drop("survived"), "passenger_id")
    per_vector = joined.groupBy(*M.STACK_COLUMNS).agg(F.countDistinct("survived").alias("k"))
    assert per_vector.filter("k > 1").count() == 0
    assert pred.count() == pred.select("passenger_id").distinct().count() == score.count()


def test_holdout_accuracy_beats_the_female_rule(spark, sf001):
    cur = current_manifest_records(spark, sf001)
    held = cur.filter(F.col("passenger_id") % 3 == 0)
    out = M.holdout_accuracy(cur.filter(F.col("passenger_id") % 3 != 0), held, QUICK_LEARNERS)
    rows = out.collect()
    assert len(rows) == 7
    bar = M.female_rule_accuracy(held) - 0.03
    assert all(r.rows == held.count() and r.accuracy >= bar for r in rows)


def test_importance_by_learner_sums_to_one(spark, sf0001):
    out = M.importance_by_learner(spark, sf0001).collect()
    by = {}
    for r in out:
        by.setdefault(r.learner, []).append(r.importance)
    assert sorted(by) == ["ada", "et", "gb", "rf"]
    assert all(len(v) == 7 and min(v) >= 0 and abs(sum(v) - 1) < 1e-9 for v in by.values())


def test_calibration_bands_cover_held_out_rows(spark, sf001):
    cur = current_manifest_records(spark, sf001)
    held_n = cur.filter(F.col("passenger_id") % 3 == 0).count()
    rows = M.calibration_by_learner(spark, sf001).collect()
    per = {}
    for r in rows:
        assert 0 <= r.band <= 9 and 0.0 <= r.mean_predicted <= 1.0 and 0.0 <= r.observed_rate <= 1.0
        assert r.band / 10 <= r.mean_predicted <= (r.band + 1) / 10 + 1e-12
        per[r.learner] = per.get(r.learner, 0) + r.rows
    assert per == {n: held_n for n in ["et", "rf", "ada", "gb", "booster"]}


def test_train_and_score_writes_one_prediction_file(spark, sf0001):
    import glob

    from keelson.sources import tables
    from keelson.sources.store import job_table_path

    out = M.train_and_score(spark, sf0001)
    n = tables.boarding(spark, sf0001).select("passenger_id").distinct().count()
    assert out.count() == n == out.select("passenger_id").distinct().count()
    assert out.filter(~F.col("survived").isin(0, 1)).count() == 0
    folder = job_table_path(spark, "train_and_score", sf0001, "predictions").replace("file:", "")
    parts = sorted(glob.glob(f"{folder}/v*/part-*.csv"))
    assert len(parts) >= 1
    latest = [p for p in parts if p.startswith(sorted({p.rsplit("/", 2)[0] + "/" + p.rsplit("/", 2)[1] for p in parts})[-1])]
    assert len(latest) == 1
    with open(latest[0]) as fh:
        assert fh.readline().strip() == "PassengerId,Survived"


def test_settings_are_compared_on_held_out_folds(spark, prepared):
    train, _ = prepared
    settings = [("gb", "all", {}), ("gb", "one", {"max_features": 1}), ("gb", "every", {"max_features": 7})]
    rows = {r.setting: r for r in M.settings_accuracy(train, settings, QUICK_LEARNERS).collect()}
    assert {r.rows for r in rows.values()} == {train.count()}
    assert all(0.6 < r.accuracy < 1 for r in rows.values())
    assert rows["all"].accuracy == rows["every"].accuracy != rows["one"].accuracy
