"""Approximate quantiles within their rank error, and reports over filled ages and fares."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from keelson.operators.records import current_records
from keelson.plans import models, preparation, profiling
from keelson.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def people(request, spark, sf0001, odd):
    """A table folder and its current records, labelled and to score."""
    root = sf0001 if request.param == "sf0.001" else odd
    return root, *(current_records(t(spark, root)).collect() for t in (tables.manifest, tables.boarding))


def _known(rows, column):
    return [r[column] for r in rows if r[column] is not None and not math.isnan(r[column])]


def _in_rank(value, values, q, error=0.01):
    below, upto = sum(v < value for v in values), sum(v <= value for v in values)
    return value in values and below <= (q + error) * len(values) and upto >= (q - error) * len(values)


def test_approximate_quantiles_keep_their_rank_error(spark, people):
    root, manifest, boarding = people
    edges = {r.quantile: r.value for r in preparation.approx_fare_quartile_edges(spark, root).collect()}
    assert sorted(edges) == [0.25, 0.5, 0.75] and sorted(edges.values()) == [edges[q] for q in sorted(edges)]
    assert all(_in_rank(v, _known(manifest, "fare"), q) for q, v in edges.items())
    medians = {(r.table_name, r.column): r.median for r in preparation.approx_column_medians(spark, root).collect()}
    assert len(medians) == 4
    for (table, column), median in medians.items():
        assert _in_rank(median, _known(manifest if table == "manifest" else boarding, column), 0.5)


def test_every_record_has_an_age_in_the_survival_rates(spark, people):
    root, manifest, _ = people
    rates = {r.age: r for r in profiling.survival_rate_by_age(spark, root).collect()}
    ages = _known(manifest, "age")
    known, mean, deviation = Counter(int(a) for a in ages), statistics.fmean(ages), statistics.stdev(ages)
    assert sum(r.rows for r in rates.values()) == len(manifest)
    assert round(sum(r.rows * r.rate for r in rates.values())) == sum(r.survived for r in manifest)
    assert all(rates[a].rows >= n for a, n in known.items())
    outside = [a for a in rates if not mean - deviation - 1 <= a <= mean + deviation + 1]
    assert outside and all(rates[a].rows == known[a] for a in outside)


def test_mean_class_of_each_fare_after_the_median_fill(spark, people):
    root, manifest, boarding = people
    median, classes = statistics.median(_known(manifest, "fare")), defaultdict(list)
    for r in boarding:
        classes[median if r.fare is None or math.isnan(r.fare) else r.fare].append(r.pclass)
    got = {r.fare: (r.rows, r.mean_pclass) for r in profiling.mean_class_by_fare(spark, root).collect()}
    want = {}
    for fare, all_of in classes.items():
        known = [c for c in all_of if c is not None]
        want[fare] = (len(all_of), pytest.approx(statistics.fmean(known)) if known else None)
    assert got == want


def test_importance_and_training_accuracy_of_whole_table_fits(spark, sf0001):
    importance = {r.feature: r.importance for r in models.feature_importance(spark, sf0001).collect()}
    assert len(importance) == 7 and sum(importance.values()) == pytest.approx(1)
    assert {"sex", "title"} == set(sorted(importance, key=importance.get)[-2:])
    row = models.final_training_accuracy(spark, sf0001).first()
    labelled = current_records(tables.manifest(spark, sf0001))
    assert (row.split, row.rows) == ("training", labelled.count())
    assert models.female_rule_accuracy(labelled) < row.accuracy < 1
