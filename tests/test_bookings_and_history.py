"""Companions on a ticket, record history, blended runs and scoring from landed files."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keelson.models.ensemble import QUICK_LEARNERS
from keelson.operators.joins import attach_group_totals
from keelson.operators.records import current_records
from keelson.plans import landed_scoring
from keelson.plans.companions import companion_rates
from keelson.plans.history import merge_history, records_at
from keelson.plans.models import ensemble_labels
from keelson.plans.runs import blend_votes
from keelson.sources import tables
from keelson.sources.landed_csv import parse_lines, typed_rows
from oracle import rows_of


def test_companions_leave_out_the_passenger_and_scoring_records(spark):
    labelled = spark.createDataFrame([(1, "A", 1), (2, "A", 0), (3, "A", 1), (4, "B", 1), (5, "a", 0)], "passenger_id long, ticket string, survived int")
    scoring = spark.createDataFrame([(1, "A"), (2, "B"), (9, "A"), (8, "C")], "passenger_id long, ticket string")
    got = {(r.passenger_id, r.labelled): (r.companions, r.companion_rate) for r in companion_rates(labelled, scoring).collect()}
    assert got == {
        (1, True): (2, 0.5), (2, True): (2, 1.0), (3, True): (2, 0.5), (4, True): (0, None), (5, True): (0, None),
        (1, False): (2, 0.5), (2, False): (1, 1.0), (9, False): (3, pytest.approx(2 / 3)), (8, False): (0, None),
    }


def test_totals_reach_rows_of_large_and_small_groups(spark):
    rows = spark.range(5000).select(F.col("id"), F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"))
    totals = rows.groupBy("k").agg(F.count("*").alias("n"))
    got = attach_group_totals(rows, totals, "k", "n")
    assert sorted(map(tuple, got.groupBy("n").count().collect())) == [(1, 2000), (3000, 3000)]


def test_history_is_the_same_for_any_order_of_batches(spark, sf0001, tmp_path):
    manifest = tables.manifest(spark, sf0001)
    whole = merge_history(spark, str(tmp_path / "whole"), manifest)
    for part in (2, 0, 1, 2):
        pieces = merge_history(spark, str(tmp_path / "parts"), manifest.filter(F.crc32("source_file") % 3 == part))
    assert rows_of(pieces) == rows_of(whole)
    moment = datetime(2026, 5, 1)
    before = current_records(manifest.filter(F.col("recorded_at") <= F.lit(moment)))
    assert rows_of(records_at(whole, moment)) == rows_of(before)


def test_the_most_accurate_voter_settles_a_tie(spark):
    votes = [("a", 1, 0), ("b", 1, 1), ("a", 2, 1), ("c", 2, 0), ("c", 3, 1), ("d", 3, 0), ("a", 4, None), ("b", 4, 2), ("b", 5, 0), ("c", 5, 1), ("d", 5, 1)]
    effective = spark.createDataFrame(votes, "run_id string, passenger_id long, survived int")
    accuracies = spark.createDataFrame([("a", 0.7), ("b", 0.8), ("c", 0.7), ("d", None)], "run_id string, accuracy double")
    assert rows_of(blend_votes(effective, accuracies)) == [("1", "1", "2"), ("2", "1", "2"), ("3", "1", "2"), ("5", "1", "3")]


def test_landed_files_alone_train_a_useful_ensemble(spark, sf001):
    rows = typed_rows(parse_lines(tables.manifest_lines(spark, sf001)))
    people = landed_scoring.landed_passengers(rows, True)
    held = people.filter("passenger_id % 3 = 0")
    labels = ensemble_labels(people.filter("passenger_id % 3 != 0"), held.drop("survived"), QUICK_LEARNERS)
    scored = held.join(labels.withColumnRenamed("survived", "p"), "passenger_id")
    right, rule, n = scored.agg(
        F.avg((F.col("p") == F.col("survived")).cast("int")),
        F.avg(((F.lower(F.trim("sex")) == "female").cast("int") == F.col("survived")).cast("int")),
        F.count("*"),
    ).first()
    assert n == held.count() and right >= rule - 0.03
