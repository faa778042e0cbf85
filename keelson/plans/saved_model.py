"""The passenger recipe and its linear SVM as Spark ML stages, so that both are fitted once and saved as one model."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.models.cells import MISSING_CODE, cells, with_missing_codes
from keelson.models.linear_svm import fit_linear_svms
from keelson.operators.impute import RandomFill
from keelson.operators.stats import Spread
from keelson.plans.common import current_boarding_records, current_manifest_records
from keelson.plans.features import FEATURES, SCORE_COLUMNS, SEED, TRAIN_COLUMNS, feature_codes, fit_preparation
from keelson.sources.store import VersionedTable, job_table_path, materialize

_ANY = TypeConverters.identity


class PassengerCodesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Turns current passenger records into their seven codes with stored fill statistics.

    Keeps ``passenger_id`` and, where there is one, the label ``survived``. Missing ages are drawn around the
    stored mean, so a row depends on nothing but the model and itself.
    """

    fareMedian = Param(Params._dummy(), "fareMedian", "median fare of the training records", _ANY)
    ageMean = Param(Params._dummy(), "ageMean", "mean age of the training records", _ANY)
    ageDeviation = Param(Params._dummy(), "ageDeviation", "sample deviation of their ages", _ANY)
    seed = Param(Params._dummy(), "seed", "seed of the age draw", TypeConverters.toInt)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        age = RandomFill.from_spread(Spread(self.getOrDefault("ageMean"), self.getOrDefault("ageDeviation"), 0, 0))
        coded = feature_codes(dataset, self.getOrDefault("fareMedian"), age, self.getOrDefault("seed"))
        label = ["survived"] if "survived" in dataset.columns else []
        return coded.select("passenger_id", *label, *[F.col(f"_{c}").cast("int").alias(c) for c in FEATURES])


class PassengerCodes(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the fill statistics of the passenger recipe."""

    def _fit(self, dataset: DataFrame) -> PassengerCodesModel:
        fitted = fit_preparation(dataset)
        stored = {"fareMedian": fitted.fare_median, "ageMean": fitted.train_age.mean, "ageDeviation": fitted.train_age.sd, "seed": SEED}
        model = PassengerCodesModel()
        for name, value in stored.items():
            model.set(model.getParam(name), value)
        return model


class SurvivalSvmModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts ``survived`` from the codes: 1 where the weighted sum and the intercept exceed 0."""

    weights = Param(Params._dummy(), "weights", "one weight per code", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "added to the weighted sum", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.lit(self.getOrDefault("intercept"))
        for code, weight in zip(FEATURES, self.getOrDefault("weights"), strict=True):
            margin = margin + F.coalesce(code, F.lit(MISSING_CODE)) * F.lit(weight)
        return dataset.withColumn("survived", (margin > 0).cast("int"))


class SurvivalSvm(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the linear SVM on the codes and ``survived``."""

    C = Param(Params._dummy(), "C", "cost of a record on the wrong side", TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(C=0.025)

    def _fit(self, dataset: DataFrame) -> SurvivalSvmModel:
        counted = cells(with_missing_codes(dataset, FEATURES), FEATURES, "survived").withColumn("fold", F.lit(0))
        fitted = fit_linear_svms(materialize(counted), FEATURES, [-1], C=self.getOrDefault("C"))[-1]
        model = SurvivalSvmModel()
        model.set(model.weights, fitted.w.tolist())
        model.set(model.intercept, fitted.b)
        return model


def fit_saved_model(records: DataFrame, path: str) -> None:
    """Fit recipe and learner on current labelled records and save them under ``path``."""
    Pipeline(stages=[PassengerCodes(), SurvivalSvm()]).fit(records).save(path)


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Codes and prediction of every current scoring record by a model that is fitted, saved and loaded again.

    ``PipelineModel.load`` does the same in any later session, without the training records.
    """
    path = VersionedTable(spark, job_table_path(spark, "score_with_saved_model", root, "model")).next_path()
    fit_saved_model(current_manifest_records(spark, root, *TRAIN_COLUMNS), path)
    scored = PipelineModel.load(path).transform(current_boarding_records(spark, root, *SCORE_COLUMNS))
    return scored.select("passenger_id", *FEATURES, "survived")
