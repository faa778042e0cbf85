"""The passenger recipe: raw records to seven integer feature codes.

Fill statistics are fitted once (a few scalars reach the driver) and the
codes are then a single projection over each table, with no shuffle:

    pclass    kept as is
    sex       trimmed, lower-cased; female 0, male 1, anything else NULL
    age       missing filled by a repeatable draw in [trunc(m-s), trunc(m+s)),
              truncated, then right-closed edges 16, 32, 48, 64 (codes 0-4)
    fare      missing filled by the training median, then edges 7.925, 14.5,
              31.275 (codes 0-3)
    embarked  trimmed, upper-cased, NULL becomes C; S 0, Q 1, C 2, other
              values fail the job
    is_alone  1 when sibsp + parch is 0
    title     consolidated honorific; BigPotato 1, Master 2, Miss 3, Mrs 4,
              Mr 5, anything else 0

By default each table draws missing ages from its own age statistics and
fares from the training median; ``age_stats="train"`` takes both from the
training table, as a scoring job fixed before its input arrives must.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import known, nan_to_null, right_closed_code
from keelson.operators.binning import AGE_EDGES, FARE_EDGES
from keelson.operators.impute import RandomFill
from keelson.operators.quantiles import exact_median
from keelson.operators.stats import Spread
from keelson.operators.text import port_code, sex_code, title_code

# Feature columns in model order.
FEATURES = ["pclass", "sex", "age", "fare", "embarked", "is_alone", "title"]
# Raw columns the recipe reads from scoring and training records.
SCORE_COLUMNS = ["pclass", "name", "sex", "age", "sibsp", "parch", "fare", "embarked"]
TRAIN_COLUMNS = [*SCORE_COLUMNS, "survived"]
# Seed of the age draw and of every learner.
SEED = 0


@dataclass(frozen=True)
class Preparation:
    """Fitted fill statistics of the passenger recipe."""

    fare_median: float | None
    train_age: RandomFill
    score_age: RandomFill | None
    seed: int = SEED


def _fit_table(df: DataFrame, with_fare: bool) -> tuple[float | None, RandomFill]:
    """Age spread of one table in one aggregate pass, and the fare median."""
    age = nan_to_null("age")
    aggs = [
        F.avg(age).alias("m"),
        F.stddev_samp(age).alias("s"),
        F.count(age).alias("k"),
        F.count_if(~known("age")).alias("miss"),
    ]
    row = df.agg(*aggs).first()
    fill = RandomFill.from_spread(Spread(row["m"], row["s"], int(row["k"]), int(row["miss"])))
    return (exact_median(df, "fare") if with_fare else None), fill


def fit_preparation(
    train: DataFrame, score: DataFrame | None = None, age_stats: str = "own", seed: int = SEED
) -> Preparation:
    """Fit the fills on current training records (and scoring ages if 'own')."""
    fare_median, train_age = _fit_table(train, with_fare=True)
    score_age = None
    if score is not None and age_stats == "own":
        _, score_age = _fit_table(score, with_fare=False)
    return Preparation(fare_median, train_age, score_age, seed)


def stored_preparation(parameters: DataFrame, seed: int = SEED) -> Preparation:
    """The fills of a stored parameter table, for scoring with the training table's statistics."""
    values = {r["statistic"]: r["value"] for r in parameters.collect()}
    mean, sd, lo, hi, missing = (values[f"age_{k}_manifest"] for k in ("mean", "sd", "lo", "hi", "missing"))
    age = RandomFill(mean, sd, None if lo is None else int(lo), None if hi is None else int(hi), int(missing))
    return Preparation(values["fare_median"], age, None, seed)


def feature_codes(df: DataFrame, fare_median: float | None, age_fill: RandomFill, seed: int) -> DataFrame:
    """Append the seven codes to a table of current passenger records."""
    age = F.when(known("age"), F.col("age").cast("int")).otherwise(age_fill.draw("passenger_id", seed))
    fare = F.when(known("fare"), F.col("fare"))
    if fare_median is not None:
        fare = fare.otherwise(F.lit(fare_median))
    return df.select(
        "*",
        F.col("pclass").alias("_pclass"),
        sex_code("sex").alias("_sex"),
        right_closed_code(age, AGE_EDGES).alias("_age"),
        right_closed_code(fare, FARE_EDGES).alias("_fare"),
        port_code("embarked").alias("_embarked"),
        F.when((F.col("sibsp") + F.col("parch")) == 0, 1).otherwise(0).alias("_is_alone"),
        title_code("name").alias("_title"),
    )


def _codes_only(df: DataFrame, labelled: bool) -> DataFrame:
    survived = F.col("survived") if labelled else F.lit(None).cast("int")
    return df.select(
        "passenger_id",
        F.lit(labelled).alias("labelled"),
        survived.alias("survived"),
        *[F.col(f"_{c}").cast("int").alias(c) for c in FEATURES],
    )


def prepare_train(train: DataFrame, prep: Preparation) -> DataFrame:
    """Codes of the training records, keyed, with their label."""
    return _codes_only(feature_codes(train, prep.fare_median, prep.train_age, prep.seed), True)


def prepare_score(score: DataFrame, prep: Preparation) -> DataFrame:
    """Codes of scoring records with the fitted training statistics."""
    fill = prep.score_age if prep.score_age is not None else prep.train_age
    return _codes_only(feature_codes(score, prep.fare_median, fill, prep.seed), False)


def prepare_features(
    train: DataFrame, score: DataFrame, age_stats: str = "own", seed: int = SEED
) -> tuple[DataFrame, Preparation]:
    """Both tables' codes in one frame, plus the fitted statistics."""
    prep = fit_preparation(train, score, age_stats, seed)
    return prepare_train(train, prep).unionByName(prepare_score(score, prep)), prep


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose seven codes are all known."""
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return df.filter(cond)


def assemble_features(df: DataFrame, cols: list[str] = FEATURES, label: str | None = "survived") -> DataFrame:
    """Pack feature columns, in order, into one ``features`` vector; label as double.

    The codes go in as plain numbers (no one-hot encoding, no scaling, no
    category metadata), ready for any Spark ML estimator.
    """
    from pyspark.ml.feature import VectorAssembler

    packed = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep").transform(df)
    if label is not None:
        packed = packed.withColumn("label", F.col(label).cast("double"))
    return packed
