"""Prediction files of model runs: effective predictions, checks, accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The named runs that are compared side by side, in display order.
RUN_IDS = ["sex_rule", "class_sex_rule", "forest_a", "boost_b", "stack_c"]
# Submitted rows per task, on average. A row takes a few bytes in storage but over a hundred while it is grouped.
ROWS_PER_TASK = 500_000
# To at most this many tasks, Spark deals rows out as they come (spark.shuffle.sort.bypassMergeThreshold). For more tasks
# it first sorts them in memory, and one reading task may hold tens of millions of rows.
MOST_TASKS = 200


def effective_predictions(submissions: DataFrame) -> DataFrame:
    """Latest submitted prediction per (run_id, passenger_id); copies count once.

    The rows are counted, then dealt out by passenger to more tasks the more rows there are, up to
    ``MOST_TASKS``: a task's memory grows only beyond 100 million rows, and then no faster than the table.
    Grouping the result by passenger needs no further shuffle. Only plain numbers are aggregated, which
    Spark does by hashing, so copies take no memory.
    """
    tasks = min(submissions.count() // ROWS_PER_TASK + 1, MOST_TASKS)
    # A row without a time counts as older than any other.
    time = F.coalesce(F.unix_micros("submitted_at"), F.lit(-(2**63)))
    return (
        submissions.repartition(tasks, "passenger_id")
        .groupBy("run_id", "passenger_id")
        .agg(F.max_by("survived", time).alias("survived"), F.max("submitted_at").alias("submitted_at"))
    )


def valid_label(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(0, 1) & c.isNotNull()


def correct(prediction: str | Column, label: str | Column) -> Column:
    """1.0 when the prediction equals the label; a NULL either side is wrong."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col(label) if isinstance(label, str) else label
    return F.coalesce((p == y), F.lit(False)).cast("double")


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: rows and the share of rows predicted right (NULL when empty)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(correct(prediction, label)).alias("accuracy")
    )


def align_runs(effective: DataFrame, runs: Sequence[str] = RUN_IDS) -> DataFrame:
    """One column per run, for passengers with a prediction in every run.

    A run's prediction is taken as stored, NULL included; other runs are
    ignored. Conditional aggregates keep this a single hash aggregation.
    """
    present = [F.count_if(F.col("run_id") == r).alias(f"_has_{r}") for r in runs]
    values = [F.max(F.when(F.col("run_id") == r, F.col("survived"))).alias(r) for r in runs]
    wide = (
        effective.filter(F.col("run_id").isin(*runs))
        .groupBy("passenger_id")
        .agg(*present, *values)
    )
    every = None
    for r in runs:
        cond = F.col(f"_has_{r}") > 0
        every = cond if every is None else (every & cond)
    return wide.filter(every).select("passenger_id", *runs)


def run_accuracy_table(effective: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy of every run against labelled records, optionally per group."""
    matched = effective.select("run_id", "passenger_id", F.col("survived").alias("_pred")).join(
        labels.select("passenger_id", F.col("survived").alias("_label"), *by), "passenger_id"
    )
    return matched.groupBy("run_id", *by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(correct("_pred", "_label")).alias("accuracy")
    )


def mean_predictions(effective: DataFrame) -> DataFrame:
    """Per passenger: count of runs with a valid 0/1 prediction and their mean."""
    return (
        effective.filter(valid_label("survived"))
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("runs"),
            F.avg("survived").alias("mean_prediction"),
        )
    )
