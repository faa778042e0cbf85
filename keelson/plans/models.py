"""Training, out-of-fold prediction, stacking and evaluation jobs.

Every job starts from current passenger records, prepares the seven codes
with training statistics, and then works on cells (distinct code vectors
with record counts). The folds are five contiguous ranges of passenger_id.
The two-level ensemble:

    level 1  et, rf, ada, gb, svc; each fitted five times, once per held-out
             fold, giving an out-of-fold 0/1 prediction per training record
             and a five-model mean label per scoring record
    level 2  the regularised booster, trained on the five out-of-fold
             columns only and applied to the five fold-mean columns
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import clean_lower, known, right_closed_code
from keelson.models.cells import cells, with_missing_codes
from keelson.models.ensemble import (
    BASE_LEARNERS,
    LEARNERS,
    LearnerSpec,
    fit_models,
    fold_label_of,
    fold_mean_of,
    label_of,
    probability_of,
    score_rows,
)
from keelson.operators.binning import AGE_EDGES, FARE_EDGES
from keelson.operators.folds import assign_folds
from keelson.operators.predictions import accuracy, correct
from keelson.operators.text import PORT_CODES, encode, port_value, sex_code, title_code
from keelson.plans.common import current_boarding_records, current_manifest_records
from keelson.plans.features import (
    FEATURES,
    SCORE_COLUMNS,
    SEED,
    TRAIN_COLUMNS,
    fit_preparation,
    prepare_score,
    prepare_train,
)
from keelson.sources import sinks
from keelson.sources.store import job_table_path, materialize, write_table

FOLDS = 5
# The second level learns from these columns, one per base learner.
STACK_COLUMNS = list(BASE_LEARNERS)
# Learner, name of the setting, and what it changes; 'reference' is the learner as it is used everywhere else.
SETTINGS = [
    ("et", "reference", {}),
    ("et", "max_features=0.5", {"max_features": len(FEATURES) // 2}),
    ("gb", "reference", {}),
    ("gb", "max_features=0.2", {"max_features": len(FEATURES) // 5}),
    ("booster", "reference", {}),
    ("booster", "gamma=1", {"gamma": 1.0}),
    ("booster", "learning_rate=0.02", {"rate": 0.02}),
]


def prepared_tables(
    train_records: DataFrame, score_records: DataFrame | None, age_stats: str = "own", folds: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Codes of training (with fold) and scoring records; NULL codes become -1.

    The records are materialised first, so the fill statistics, the fold
    ranges and the codes all read one reduced copy instead of repeating the
    current-records shuffle.
    """
    train_records = materialize(train_records)
    if score_records is not None:
        score_records = materialize(score_records)
    prep = fit_preparation(train_records, score_records, age_stats, SEED)
    train = with_missing_codes(prepare_train(train_records, prep), FEATURES)
    if folds:
        train = materialize(assign_folds(train, "passenger_id", FOLDS))
    score = None
    if score_records is not None:
        score = with_missing_codes(prepare_score(score_records, prep), FEATURES)
    return train, score


def fold_cells(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(fold, features..., label, n): training records collapsed per fold."""
    by = ["fold"] if "fold" in train.columns else []
    out = cells(train, features, "survived", by)
    return out if by else out.withColumn("fold", F.lit(0))


def _manifest_and_boarding(spark: SparkSession, root: str, age_stats: str = "own", folds: bool = True):
    return prepared_tables(
        current_manifest_records(spark, root, *TRAIN_COLUMNS),
        current_boarding_records(spark, root, *SCORE_COLUMNS),
        age_stats,
        folds,
    )


def predict_boarding(spark: SparkSession, root: str, learner: str) -> DataFrame:
    """Fit one learner on all current labelled records; label every scoring record."""
    train, score = _manifest_and_boarding(spark, root, folds=False)
    models = fit_models(spark, fold_cells(train), FEATURES, [(learner, -1)])
    out = score_rows(score, FEATURES, {"_p": label_of(models[(learner, -1)])})
    return out.select("passenger_id", F.col("_p").cast("int").alias("survived"))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (500 bootstrap trees, depth 6, 2 features per split)."""
    return predict_boarding(spark, root, "rf")


def extra_trees(spark: SparkSession, root: str) -> DataFrame:
    """Extremely randomised trees (500 trees, depth 8, random thresholds)."""
    return predict_boarding(spark, root, "et")


def adaboost(spark: SparkSession, root: str) -> DataFrame:
    """Real AdaBoost over 500 stumps, learning rate 0.75."""
    return predict_boarding(spark, root, "ada")


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Log-loss gradient boosting, 500 trees of depth 5."""
    return predict_boarding(spark, root, "gb")


def linear_svc(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM with C = 0.025 on the unscaled codes."""
    return predict_boarding(spark, root, "svc")


def regularized_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Second-order boosting, 2000 rounds of depth 4, sampled rows and features."""
    return predict_boarding(spark, root, "booster")


def out_of_fold(
    spark: SparkSession, train: DataFrame, learners: Sequence[str], specs: dict | None = None
) -> tuple[DataFrame, dict]:
    """Per training record, each learner's prediction by the model that held out its fold."""
    tasks = [(name, h) for name in learners for h in range(FOLDS)]
    models = fit_models(spark, fold_cells(train), FEATURES, tasks, specs)
    outputs = {name: fold_label_of({h: models[(name, h)] for h in range(FOLDS)}) for name in learners}
    return score_rows(train, FEATURES, outputs, by=["fold"]), models


def _oof_job(spark: SparkSession, root: str, learner: str) -> DataFrame:
    train, _ = _manifest_and_boarding(spark, root)
    scored, _ = out_of_fold(spark, train, [learner])
    return scored.select("passenger_id", "fold", F.col(learner).cast("int").alias("prediction"))


def oof_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _oof_job(spark, root, "rf")


def oof_extra_trees(spark: SparkSession, root: str) -> DataFrame:
    return _oof_job(spark, root, "et")


def oof_adaboost(spark: SparkSession, root: str) -> DataFrame:
    return _oof_job(spark, root, "ada")


def oof_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _oof_job(spark, root, "gb")


def oof_linear_svc(spark: SparkSession, root: str) -> DataFrame:
    return _oof_job(spark, root, "svc")


def stacked_tables(
    spark: SparkSession, train: DataFrame, score: DataFrame, specs: dict | None = None
) -> DataFrame:
    """Second-level input: out-of-fold labels (train) and fold-mean labels (score)."""
    oof, models = out_of_fold(spark, train, STACK_COLUMNS, specs)
    means = {
        name: fold_mean_of([models[(name, h)] for h in range(FOLDS)]) for name in STACK_COLUMNS
    }
    scored = score_rows(score, FEATURES, means)
    cols = [F.col(c).cast("double").alias(c) for c in STACK_COLUMNS]
    return oof.select("passenger_id", F.lit("train").alias("split"), "survived", *cols).unionByName(
        scored.select("passenger_id", F.lit("score").alias("split"), "survived", *cols)
    )


def fold_average_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring record, the mean hard label of each learner's five fold models."""
    train, score = _manifest_and_boarding(spark, root)
    tasks = [(name, h) for name in STACK_COLUMNS for h in range(FOLDS)]
    models = fit_models(spark, fold_cells(train), FEATURES, tasks)
    means = {n: fold_mean_of([models[(n, h)] for h in range(FOLDS)]) for n in STACK_COLUMNS}
    return score_rows(score, FEATURES, means).select("passenger_id", *STACK_COLUMNS)


def stacked_features(spark: SparkSession, root: str) -> DataFrame:
    """The stacked second-level table, written for the second level to read."""
    train, score = _manifest_and_boarding(spark, root)
    stacked = stacked_tables(spark, train, score)
    return write_table(spark, stacked, job_table_path(spark, "stacked_features", root))


def second_level(spark: SparkSession, stacked: DataFrame, specs: dict | None = None) -> DataFrame:
    """Train the booster on the five base columns of train rows; label score rows.

    The second level sees the base columns and nothing else.
    """
    train = stacked.filter(F.col("split") == "train")
    score = stacked.filter(F.col("split") == "score")
    models = fit_models(spark, fold_cells(train, STACK_COLUMNS), STACK_COLUMNS, [("booster", -1)], specs)
    out = score_rows(score, STACK_COLUMNS, {"_p": label_of(models[("booster", -1)])})
    return out.select("passenger_id", F.col("_p").cast("int").alias("survived"))


def ensemble_labels(train_records: DataFrame, score_records: DataFrame, specs: dict | None = None) -> DataFrame:
    """Labels of the scoring records by the two-level ensemble, trained on the labelled ones."""
    spark = train_records.sparkSession
    train, score = prepared_tables(train_records, score_records)
    return second_level(spark, materialize(stacked_tables(spark, train, score, specs)), specs)


def stacked_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Two-level ensemble predictions for every current scoring record."""
    return ensemble_labels(
        current_manifest_records(spark, root, *TRAIN_COLUMNS), current_boarding_records(spark, root, *SCORE_COLUMNS)
    )


def write_labels(predictions: DataFrame, path: str) -> DataFrame:
    """Write ``passenger_id`` and ``survived`` as a prediction file and read them back."""
    out = predictions.select(F.col("passenger_id").alias("PassengerId"), F.col("survived").alias("Survived"))
    written = sinks.write_prediction_file(predictions.sparkSession, out, path, "PassengerId", "Survived")
    return written.select(F.col("PassengerId").alias("passenger_id"), F.col("Survived").alias("survived"))


def train_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Raw records to a prediction file through the stacked ensemble."""
    return write_labels(stacked_ensemble(spark, root), job_table_path(spark, "train_and_score", root, "predictions"))


def oof_accuracy_by_learner(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold accuracy of each base learner, plus the SVM's training accuracy."""
    train, _ = _manifest_and_boarding(spark, root)
    tasks = [(n, h) for n in STACK_COLUMNS for h in range(FOLDS)] + [("svc", -1)]
    models = fit_models(spark, fold_cells(train), FEATURES, tasks)
    outputs = {n: fold_label_of({h: models[(n, h)] for h in range(FOLDS)}) for n in STACK_COLUMNS}
    outputs["svc_training"] = label_of(models[("svc", -1)])
    scored = score_rows(train, FEATURES, outputs, by=["fold"])
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(correct(F.col(n).cast("int"), "survived")).alias(n) for n in outputs]
    one = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n if n != "svc_training" else "svc").alias("learner"),
            F.lit("training" if n == "svc_training" else "out_of_fold").alias("split"),
            F.col("rows"),
            F.col(n).alias("accuracy"),
        )
        for n in outputs
    ]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def settings_accuracy(train: DataFrame, settings: Sequence[tuple[str, str, dict]], specs: dict = LEARNERS) -> DataFrame:
    """Out-of-fold accuracy of learners with changed settings, one row each; every fold model is fitted in one go."""
    changed = {f"setting_{i}": LearnerSpec(specs[n].kind, specs[n].params | change) for i, (n, _, change) in enumerate(settings)}
    scored, _ = out_of_fold(train.sparkSession, train, list(changed), changed)
    accuracies = [F.avg(correct(F.col(c).cast("int"), "survived")).alias(c) for c in changed]
    rows = [
        F.struct(F.lit(n).alias("learner"), F.lit(s).alias("setting"), F.col("rows"), F.col(c).alias("accuracy"))
        for c, (n, s, _) in zip(changed, settings, strict=True)
    ]
    return scored.agg(F.count("*").alias("rows"), *accuracies).select(F.inline(F.array(*rows)))


def compare_settings(spark: SparkSession, root: str) -> DataFrame:
    """Which learner settings predict held-out folds best, among those in use and their alternatives."""
    train, _ = prepared_tables(current_manifest_records(spark, root, *TRAIN_COLUMNS), None)
    return settings_accuracy(train, SETTINGS)


def holdout_accuracy(
    train_records: DataFrame, held_records: DataFrame, specs: dict | None = None
) -> DataFrame:
    """Accuracy on held-out records of every learner, the booster and the stack.

    Fill statistics, folds and models all come from the training records.
    """
    spark = train_records.sparkSession
    train, held = prepared_tables(train_records, held_records, age_stats="train")
    held = held.drop("survived").join(
        held_records.select("passenger_id", F.col("survived").alias("_label")), "passenger_id"
    )
    singles = STACK_COLUMNS + ["booster"]
    tasks = [(n, -1) for n in singles] + [(n, h) for n in STACK_COLUMNS for h in range(FOLDS)]
    models = fit_models(spark, fold_cells(train), FEATURES, tasks, specs)
    outputs = {n: label_of(models[(n, -1)]) for n in singles}
    outputs.update(
        {f"_mean_{n}": fold_mean_of([models[(n, h)] for h in range(FOLDS)]) for n in STACK_COLUMNS}
    )
    scored_held = materialize(score_rows(held, FEATURES, outputs))
    oof = score_rows(
        train,
        FEATURES,
        {n: fold_label_of({h: models[(n, h)] for h in range(FOLDS)}) for n in STACK_COLUMNS},
        by=["fold"],
    )
    stack_train = oof.select(
        "passenger_id", F.lit("train").alias("split"), "survived",
        *[F.col(n).cast("double").alias(n) for n in STACK_COLUMNS],
    )
    stack_score = scored_held.select(
        "passenger_id", F.lit("score").alias("split"), F.lit(None).cast("int").alias("survived"),
        *[F.col(f"_mean_{n}").alias(n) for n in STACK_COLUMNS],
    )
    stacked = materialize(stack_train.unionByName(stack_score))
    stack_pred = second_level(spark, stacked, specs).withColumnRenamed("survived", "stack")
    judged = scored_held.join(stack_pred, "passenger_id")
    names = singles + ["stack"]
    one = judged.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(correct(F.col(n).cast("int"), "_label")).alias(n) for n in names],
    )
    rows = [
        F.struct(F.lit(n).alias("learner"), F.lit("holdout").alias("split"), F.col("rows"), F.col(n).alias("accuracy"))
        for n in names
    ]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def holdout_accuracy_by_learner(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy: passenger_id mod 3 not 0 trains, mod 3 = 0 is held out."""
    cur = current_manifest_records(spark, root, *TRAIN_COLUMNS)
    return holdout_accuracy(cur.filter(F.col("passenger_id") % 3 != 0), cur.filter(F.col("passenger_id") % 3 == 0))


def linear_svc_objective(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the optimal linear SVM on records whose codes need no fill."""
    cur = current_manifest_records(spark, root, *TRAIN_COLUMNS)
    codes = cur.select(
        F.col("pclass").alias("pclass"),
        sex_code("sex").alias("sex"),
        right_closed_code(F.when(known("age"), F.col("age").cast("int")), AGE_EDGES).alias("age"),
        right_closed_code("fare", FARE_EDGES).alias("fare"),
        encode(port_value("embarked"), PORT_CODES).alias("embarked"),
        F.when((F.col("sibsp") + F.col("parch")) == 0, 1).otherwise(0).alias("is_alone"),
        title_code("name").alias("title"),
        F.col("survived"),
    ).dropna(subset=FEATURES)
    models = fit_models(spark, fold_cells(codes), FEATURES, [("svc", -1)])
    m = models[("svc", -1)]
    rows = [(f, float(w)) for f, w in zip(FEATURES, m.w)] + [("intercept", float(m.b))]
    return spark.createDataFrame(rows, "term string, weight double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of each code in the random forest, summing to 1."""
    train, _ = prepared_tables(current_manifest_records(spark, root, *TRAIN_COLUMNS), None, folds=False)
    models = fit_models(spark, fold_cells(train), FEATURES, [("rf", -1)])
    imp = models[("rf", -1)].importances()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, imp)], "feature string, importance double")


def importance_by_learner(spark: SparkSession, root: str) -> DataFrame:
    """Split-gain importance of each code in every tree learner, each summing to 1.

    Forests and extra trees weigh Gini decreases, boosted stumps and trees
    their own split gains; each tree's shares are averaged over the trees.
    """
    train, _ = prepared_tables(current_manifest_records(spark, root, *TRAIN_COLUMNS), None, folds=False)
    names = ["et", "rf", "ada", "gb"]
    models = fit_models(spark, fold_cells(train), FEATURES, [(n, -1) for n in names])
    rows = []
    for n in names:
        m = models[(n, -1)]
        imp = m.importances() if hasattr(m, "n_features") else m.importances(len(FEATURES))
        rows += [(n, f, float(v)) for f, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "learner string, feature string, importance double")


CALIBRATION_BANDS = 10


def calibration(train_records: DataFrame, held_records: DataFrame) -> DataFrame:
    """Predicted survival probability in ten equal bands against the observed rate.

    Fitted on the training records (fill statistics included) and judged on
    held-out records with their labels. One row per learner and non-empty
    band: rows, mean predicted probability, observed survival rate.
    """
    spark = train_records.sparkSession
    train, held = prepared_tables(train_records, held_records, age_stats="train", folds=False)
    held = held.drop("survived").join(
        held_records.select("passenger_id", F.col("survived").alias("_label")), "passenger_id"
    )
    scales = {"et": 1.0, "rf": 1.0, "ada": 2.0, "gb": 1.0, "booster": 1.0}
    models = fit_models(spark, fold_cells(train), FEATURES, [(n, -1) for n in scales])
    outputs = {n: probability_of(models[(n, -1)], k) for n, k in scales.items()}
    scored = score_rows(held, FEATURES, outputs)
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("learner"), F.col(n).alias("p")) for n in scales]))
    long = scored.select("_label", pairs.alias("s")).select("s.learner", "s.p", "_label")
    band = F.least(F.floor(F.col("p") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)).cast("int")
    return long.withColumn("band", band).groupBy("learner", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_predicted"),
        F.avg(F.col("_label").cast("double")).alias("observed_rate"),
    )


def calibration_by_learner(spark: SparkSession, root: str) -> DataFrame:
    """Calibration on held-out records: passenger_id mod 3 not 0 trains, mod 3 = 0 is judged."""
    cur = current_manifest_records(spark, root, *TRAIN_COLUMNS)
    return calibration(cur.filter(F.col("passenger_id") % 3 != 0), cur.filter(F.col("passenger_id") % 3 == 0))


def final_training_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """The booster's accuracy on its own training records, labelled as such."""
    train, _ = prepared_tables(current_manifest_records(spark, root, *TRAIN_COLUMNS), None, folds=False)
    models = fit_models(spark, fold_cells(train), FEATURES, [("booster", -1)])
    scored = score_rows(train, FEATURES, {"_p": label_of(models[("booster", -1)])})
    return accuracy(scored.withColumn("_p", F.col("_p").cast("int")), "_p", "survived").select(
        F.lit("training").alias("split"), "rows", "accuracy"
    )


def female_rule_accuracy(df: DataFrame, label: str = "survived") -> float | None:
    """Accuracy of predicting 1 exactly for female records: the baseline to beat."""
    rule = F.when(clean_lower("sex") == "female", 1).otherwise(0)
    return df.agg(F.avg(correct(rule, label))).first()[0]

