"""A saved model gives the same rows in a later session that never sees the training records."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from keelson.plans.common import current_boarding_records, current_manifest_records
from keelson.plans.features import FEATURES, SCORE_COLUMNS, TRAIN_COLUMNS, prepare_features
from keelson.plans.models import female_rule_accuracy
from keelson.plans.saved_model import fit_saved_model, score_with_saved_model


def test_saved_model_scores_held_out_records_in_a_new_session(spark, sf001, tmp_path):
    records = current_manifest_records(spark, sf001, *TRAIN_COLUMNS)
    held = records.filter("passenger_id % 3 = 0")
    fit_saved_model(records.filter("passenger_id % 3 <> 0"), str(tmp_path / "model"))
    found = PipelineModel.load(str(tmp_path / "model")).transform(held.drop("survived"))
    judged = found.join(held.select("passenger_id", F.col("survived").alias("truth")), "passenger_id")
    assert judged.count() == held.count()
    assert judged.agg(F.avg((F.col("survived") == F.col("truth")).cast("int"))).first()[0] >= female_rule_accuracy(held) - 0.03

    later = spark.newSession()
    again = PipelineModel.load(str(tmp_path / "model")).transform(
        current_manifest_records(later, sf001, *SCORE_COLUMNS).filter("passenger_id % 3 = 0")
    )
    assert sorted(again.collect()) == sorted(found.collect())


def test_codes_follow_the_recipe(spark, sf0001):
    """Codes equal those of the preparation job with training statistics; equal codes get equal labels."""
    got = score_with_saved_model(spark, sf0001).collect()
    tables = (f(spark, sf0001) for f in (current_manifest_records, current_boarding_records))
    want = prepare_features(*tables, age_stats="train")[0].filter("not labelled").select("passenger_id", *FEATURES)
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(map(str, map(tuple, want.collect())))
    assert len({tuple(r)[1:] for r in got}) == len({tuple(r)[1:-1] for r in got})
    assert {r.survived for r in got} == {0, 1}
