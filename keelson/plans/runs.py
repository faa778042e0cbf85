"""Jobs over the prediction files of named model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import clean_lower
from keelson.operators import predictions as P
from keelson.operators.joins import attach_group_values
from keelson.operators.records import SUBMISSION_ORDER, upsert_latest
from keelson.plans.common import CURRENT_MANIFEST_CTE, current_manifest_records
from keelson.plans.models import write_labels
from keelson.sources import sinks, tables
from keelson.sources.store import job_table_path, write_table

# Effective predictions in DuckDB: the latest submission per run and passenger.
EFFECTIVE_CTE = """eff AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY run_id, passenger_id ORDER BY submitted_at DESC) = 1
)"""


def latest_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert submissions into the prediction table keyed by run and passenger."""
    path = job_table_path(spark, "latest_run_predictions", root)
    return upsert_latest(
        spark, path, tables.submissions(spark, root), ["run_id", "passenger_id"], SUBMISSION_ORDER
    )


LATEST_RUN_PREDICTIONS_SQL = f"WITH {EFFECTIVE_CTE} SELECT * FROM eff"


def align_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The five runs' predictions side by side, for passengers in all five."""
    return P.align_runs(P.effective_predictions(tables.submissions(spark, root)))


ALIGN_RUN_PREDICTIONS_SQL = f"""WITH {EFFECTIVE_CTE}
SELECT passenger_id,
  max(survived) FILTER (WHERE run_id = 'sex_rule') AS sex_rule,
  max(survived) FILTER (WHERE run_id = 'class_sex_rule') AS class_sex_rule,
  max(survived) FILTER (WHERE run_id = 'forest_a') AS forest_a,
  max(survived) FILTER (WHERE run_id = 'boost_b') AS boost_b,
  max(survived) FILTER (WHERE run_id = 'stack_c') AS stack_c
FROM eff WHERE run_id IN ('sex_rule', 'class_sex_rule', 'forest_a', 'boost_b', 'stack_c')
GROUP BY passenger_id
HAVING count(DISTINCT run_id) = 5"""


def run_accuracy(spark: SparkSession, root: str, run: str = "stack_c") -> DataFrame:
    """Accuracy of one run against the labels of current labelled records."""
    eff = P.effective_predictions(tables.submissions(spark, root).filter(F.col("run_id") == run))
    labels = current_manifest_records(spark, root, "survived").select("passenger_id", "survived")
    matched = eff.select("passenger_id", F.col("survived").alias("_pred")).join(
        labels.withColumnRenamed("survived", "_label"), "passenger_id"
    )
    return P.accuracy(matched, "_pred", "_label").select(F.lit(run).alias("run_id"), "rows", "accuracy")


RUN_ACCURACY_SQL = f"""WITH {EFFECTIVE_CTE}, {CURRENT_MANIFEST_CTE}
SELECT 'stack_c' AS run_id, count(*) AS rows,
       avg(CASE WHEN eff.survived = cur.survived THEN 1.0 ELSE 0.0 END) AS accuracy
FROM eff JOIN cur USING (passenger_id) WHERE eff.run_id = 'stack_c'"""


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every run in the submissions, one row per run."""
    eff = P.effective_predictions(tables.submissions(spark, root))
    labels = current_manifest_records(spark, root, "survived")
    stats = P.run_accuracy_table(eff, labels)
    runs = eff.select("run_id").distinct()
    return runs.join(stats, "run_id", "left").select(
        "run_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "accuracy"
    )


COMPARE_RUNS_SQL = f"""WITH {EFFECTIVE_CTE}, {CURRENT_MANIFEST_CTE}
SELECT eff.run_id, count(cur.passenger_id) AS rows,
       avg(CASE WHEN cur.passenger_id IS NULL THEN NULL
                WHEN eff.survived = cur.survived THEN 1.0 ELSE 0.0 END) AS accuracy
FROM eff LEFT JOIN cur USING (passenger_id)
GROUP BY eff.run_id"""


def run_accuracy_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every run per ticket class and sex (female or male)."""
    eff = P.effective_predictions(tables.submissions(spark, root))
    sex = clean_lower("sex")
    labels = (
        current_manifest_records(spark, root, "survived", "pclass", "sex")
        .withColumn("sex", sex)
        .filter(F.col("pclass").isNotNull() & F.col("sex").isin("female", "male"))
    )
    return P.run_accuracy_table(eff, labels, by=["pclass", "sex"])


RUN_ACCURACY_BY_GROUP_SQL = f"""WITH {EFFECTIVE_CTE}, {CURRENT_MANIFEST_CTE}
SELECT eff.run_id, cur.pclass, lower(trim(cur.sex)) AS sex, count(*) AS rows,
       avg(CASE WHEN eff.survived = cur.survived THEN 1.0 ELSE 0.0 END) AS accuracy
FROM eff JOIN cur USING (passenger_id)
WHERE cur.pclass IS NOT NULL AND lower(trim(cur.sex)) IN ('female', 'male')
GROUP BY 1, 2, 3"""


def validate_submission(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unknown, repeated and invalid-label keys per run, as a table.

    One aggregation per passenger over the raw submissions gives the runs it
    appears in, its copies per run and its latest label per run; a single
    full join with the passenger keys then yields every problem, without
    pairing runs and passengers.
    """
    subs = tables.submissions(spark, root)
    boarding_ids = tables.boarding(spark, root).select("passenger_id").distinct()
    manifest_ids = tables.manifest(spark, root).select("passenger_id").distinct()
    known_ids = (
        boarding_ids.withColumn("_boarding", F.lit(True))
        .join(manifest_ids.withColumn("_manifest", F.lit(True)), "passenger_id", "full")
    )
    per_run = subs.groupBy("run_id", "passenger_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max_by(F.col("survived"), F.col("submitted_at")).alias("_latest"),
    )
    runs = [r["run_id"] for r in subs.select("run_id").distinct().collect()]
    problems = per_run.join(known_ids, "passenger_id", "left").select(
        "run_id",
        "passenger_id",
        F.explode(
            F.array(
                F.when(F.col("_boarding").isNull() & F.col("_manifest").isNull(), F.lit("unknown")),
                F.when(F.col("_copies") > 1, F.lit("repeated")),
                F.when(~P.valid_label("_latest"), F.lit("invalid_label")),
            )
        ).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    seen = per_run.groupBy("passenger_id").agg(F.collect_set("run_id").alias("_runs"))
    missing = (
        boarding_ids.join(seen, "passenger_id", "left")
        .select(
            "passenger_id",
            F.explode(
                F.array_except(
                    F.array(*[F.lit(r) for r in runs]).cast("array<string>"),
                    F.coalesce(F.col("_runs"), F.array().cast("array<string>")),
                )
            ).alias("run_id"),
        )
        .select("run_id", "passenger_id", F.lit("missing").alias("problem"))
    )
    out = problems.unionByName(missing)
    return write_table(spark, out, job_table_path(spark, "validate_submission", root))


VALIDATE_SUBMISSION_SQL = """WITH runs AS (SELECT DISTINCT run_id FROM submissions),
ids AS (SELECT passenger_id FROM boarding UNION SELECT passenger_id FROM manifest),
per AS (SELECT run_id, passenger_id, count(*) AS copies FROM submissions GROUP BY 1, 2),
lat AS (
  SELECT run_id, passenger_id, survived AS latest FROM submissions
  QUALIFY row_number() OVER (PARTITION BY run_id, passenger_id ORDER BY submitted_at DESC) = 1
)
SELECT run_id, passenger_id, 'unknown' AS problem FROM per
  WHERE passenger_id NOT IN (SELECT passenger_id FROM ids)
UNION ALL SELECT run_id, passenger_id, 'repeated' FROM per WHERE copies > 1
UNION ALL SELECT run_id, passenger_id, 'invalid_label' FROM lat
  WHERE latest IS NULL OR latest NOT IN (0, 1)
UNION ALL SELECT r.run_id, b.passenger_id, 'missing'
  FROM runs r, (SELECT DISTINCT passenger_id FROM boarding) b
  WHERE NOT EXISTS (SELECT 1 FROM per WHERE per.run_id = r.run_id AND per.passenger_id = b.passenger_id)"""


def run_prediction_means(spark: SparkSession, root: str) -> DataFrame:
    """Vote share of the runs' valid hard labels per passenger."""
    return P.mean_predictions(P.effective_predictions(tables.submissions(spark, root)))


RUN_PREDICTION_MEANS_SQL = f"""WITH {EFFECTIVE_CTE}
SELECT passenger_id, CAST(count(*) AS INTEGER) AS runs, avg(survived) AS mean_prediction
FROM eff WHERE survived IN (0, 1) GROUP BY passenger_id"""


def export_submission(spark: SparkSession, root: str, run: str = "stack_c") -> DataFrame:
    """One run's valid latest predictions for boarding passengers, as a CSV file."""
    subs = tables.submissions(spark, root).filter(F.col("run_id") == run)
    ids = tables.boarding(spark, root).select("passenger_id").distinct()
    eff = P.effective_predictions(subs).join(ids, "passenger_id", "left_semi")
    out = eff.filter(P.valid_label("survived")).select(
        F.col("passenger_id").alias("PassengerId"), F.col("survived").alias("Survived")
    )
    path = job_table_path(spark, "export_submission", root, run)
    return sinks.write_prediction_file(spark, out, path, "PassengerId", "Survived")


EXPORT_SUBMISSION_SQL = """WITH s AS (
  SELECT * FROM submissions
  WHERE run_id = 'stack_c' AND passenger_id IN (SELECT passenger_id FROM boarding)
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY submitted_at DESC) = 1
)
SELECT passenger_id AS PassengerId, survived AS Survived FROM s WHERE survived IN (0, 1)"""


def run_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How alike the valid predictions of each two runs are, over the passengers they share.

    Passengers with the same predictions in the same runs are counted together
    first, so runs are paired once per such pattern and not once per passenger.
    """
    eff = P.effective_predictions(tables.submissions(spark, root)).filter(P.valid_label("survived"))
    votes = F.sort_array(F.collect_list(F.struct("run_id", "survived"))).alias("votes")
    patterns = eff.groupBy("passenger_id").agg(votes).groupBy("votes").agg(F.count("*").alias("n"))
    pairs = (
        patterns.select("n", "votes", F.explode("votes").alias("a"))
        .select("n", "a", F.explode(F.filter("votes", lambda v: v["run_id"] > F.col("a.run_id"))).alias("b"))
        .groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("a.survived") == F.col("b.survived"), F.col("n")).otherwise(0)).alias("equal"),
            F.sum(F.col("n") * F.col("a.survived")).cast("double").alias("a"),
            F.sum(F.col("n") * F.col("b.survived")).cast("double").alias("b"),
            F.sum(F.col("n") * F.col("a.survived") * F.col("b.survived")).alias("both"),
        )
    )
    n, a, b = F.col("rows"), F.col("a"), F.col("b")
    spread = F.sqrt(a * (n - a)) * F.sqrt(b * (n - b))
    correlation = F.when(spread > 0, (n * F.col("both") - a * b) / spread).alias("correlation")
    return pairs.select("run_a", "run_b", "rows", (F.col("equal") / n).alias("agreement"), correlation)


RUN_AGREEMENT_SQL = f"""WITH {EFFECTIVE_CTE},
v AS (SELECT run_id, passenger_id, survived FROM eff WHERE survived IN (0, 1))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS rows,
       avg(CASE WHEN a.survived = b.survived THEN 1.0 ELSE 0.0 END) AS agreement,
       CASE WHEN min(a.survived) < max(a.survived) AND min(b.survived) < max(b.survived)
            THEN corr(a.survived, b.survived) END AS correlation
FROM v a JOIN v b ON a.passenger_id = b.passenger_id AND a.run_id < b.run_id
GROUP BY 1, 2"""


def blend_votes(effective: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Majority label of each passenger's valid predictions, and how many there are.

    If both labels have equally many, the most accurate run that voted on the passenger decides;
    a run of unknown accuracy comes last, and equally accurate runs go by ``run_id``.
    """
    votes = attach_group_values(effective.filter(P.valid_label("survived")), accuracies, ["run_id"], ["accuracy"])
    standing = F.struct(F.coalesce(-F.col("accuracy"), F.lit(1.0)), F.col("run_id"))
    counted = votes.groupBy("passenger_id").agg(
        F.count("*").cast("int").alias("votes"),
        F.sum("survived").alias("_ones"),
        F.min_by("survived", standing).alias("_best"),
    )
    lead = 2 * F.col("_ones") - F.col("votes")
    return counted.select("passenger_id", F.when(lead > 0, 1).when(lead < 0, 0).otherwise(F.col("_best")).alias("survived"), "votes")


def blend_runs(spark: SparkSession, root: str) -> DataFrame:
    """One final prediction file from the files of all runs, by majority vote.

    Scoring passengers on whom no run voted are reported in the job's table ``without_vote``.
    """
    ids = tables.boarding(spark, root).select("passenger_id").distinct()
    eff = P.effective_predictions(tables.submissions(spark, root)).join(ids, "passenger_id", "left_semi")
    votes = blend_votes(eff, compare_runs(spark, root))
    blended = write_table(spark, ids.join(votes, "passenger_id", "left"), job_table_path(spark, "blend_runs", root, "votes"))
    without = blended.filter("votes is null").select("passenger_id")
    write_table(spark, without, job_table_path(spark, "blend_runs", root, "without_vote"))
    final = blended.filter("votes is not null")
    write_labels(final, job_table_path(spark, "blend_runs", root, "predictions"))
    return final


BLEND_RUNS_SQL = f"""WITH {EFFECTIVE_CTE}, {CURRENT_MANIFEST_CTE},
acc AS (
  SELECT eff.run_id, avg(CASE WHEN eff.survived = cur.survived THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM eff JOIN cur USING (passenger_id) GROUP BY eff.run_id
)
SELECT passenger_id,
       CASE WHEN 2 * sum(survived) > count(*) THEN 1 WHEN 2 * sum(survived) < count(*) THEN 0
            ELSE first(survived ORDER BY accuracy DESC NULLS LAST, run_id) END AS survived,
       CAST(count(*) AS INTEGER) AS votes
FROM eff LEFT JOIN acc USING (run_id)
WHERE survived IN (0, 1) AND passenger_id IN (SELECT passenger_id FROM boarding)
GROUP BY passenger_id"""
