"""Streaming jobs: current records, survival rates, run predictions, scoring, ingest.

Each micro-batch is reduced to its newest row per key and appended to a change
log; the current table is the log reduced newest-wins. A batch so costs work in
proportion to itself, nothing is kept in executor memory between batches, and
the log and the stream's checkpoint together survive restarts without loss or
double counting.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.models.cells import with_missing_codes
from keelson.models.ensemble import fit_models, label_of, score_rows
from keelson.operators.records import RECORD_ORDER, SUBMISSION_ORDER, latest_per_key
from keelson.plans.common import current_manifest_records
from keelson.plans.features import FEATURES, TRAIN_COLUMNS, prepare_score, prepare_train, stored_preparation
from keelson.plans.models import fold_cells
from keelson.plans.preparation import imputation_parameters
from keelson.plans.profiling import passenger_attributes
from keelson.sources import tables
from keelson.sources.landed_csv import OUTPUT_TYPES, parse_lines, quarantined_lines, typed_rows
from keelson.sources.store import VersionedTable, stream_path
from keelson.streaming.changelog import ChangeLog
from keelson.streaming.common import read_stream, run_until_caught_up

# The learner that scores arriving boarding records.
SCORING_LEARNER = "rf"
LINE_KEY = ["source_file", "line_no"]


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a table used several times within a batch, and let it go afterwards."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _log(spark: SparkSession, path: str, reduce, bucket_by: str | None = None) -> ChangeLog:
    """A change log snapshotted every ``spark.keelson.stream.compactEvery`` batches."""
    every = int(spark.conf.get("spark.keelson.stream.compactEvery", "20") or 20)
    return ChangeLog(spark, path, reduce, max(1, every), bucket_by)


def _newest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["passenger_id"], RECORD_ORDER)


def _keyed_stream(spark: SparkSession, root: str, job: str, name: str, keys, order) -> DataFrame:
    """Run a newest-wins stream into a change log; return the current table."""
    base = stream_path(spark, job, root)

    def newest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, order)

    log = _log(spark, f"{base}/changes", newest)

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(newest(batch), batch_id)

    run_until_caught_up(read_stream(spark, root, name), append, f"{base}/_checkpoint")
    return newest(log.read(tables.SCHEMAS[name]))


def stream_current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The current passenger table, kept up to date from arriving manifest rows."""
    return _keyed_stream(spark, root, "stream_current_manifest", "manifest", ["passenger_id"], RECORD_ORDER)


def stream_latest_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Latest prediction per run and passenger while prediction files arrive.

    A resubmission arriving late with an older time never replaces a newer one.
    """
    return _keyed_stream(
        spark, root, "stream_latest_run_predictions", "submissions", ["run_id", "passenger_id"], SUBMISSION_ORDER
    )


_TOTALS = "attribute string, value string, rows bigint, labelled bigint, survived bigint"


def _counted(df: DataFrame, attributes: Mapping[str, Column], sign: int) -> DataFrame:
    """What each record adds to (or, with sign -1, takes from) the totals of its values."""
    pairs = [F.struct(F.lit(a).alias("attribute"), c.cast("string").alias("value")) for a, c in attributes.items()]
    return df.select("survived", F.explode(F.array(*pairs)).alias("p")).filter("p.value is not null").select(
        "p.*",
        F.lit(sign).alias("rows"),
        F.when(F.col("survived").isNotNull(), sign).otherwise(0).alias("labelled"),
        (sign * F.coalesce("survived", F.lit(0))).alias("survived"),
    )


def _totals(df: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("rows", "labelled", "survived")]
    return df.groupBy("attribute", "value").agg(*sums)


def _survival_rates(spark: SparkSession, root: str, job: str, attributes: Mapping[str, Column], columns) -> DataFrame:
    """Survival rate per value of each attribute, written anew after every batch.

    A batch is compared with the current records of its own passengers: what a
    newer version replaces is taken from the totals and what it says is added, so copies and
    late older versions change nothing. The changes are logged before the
    records, so that a batch repeated after a failure finds the same records as before.
    """
    base = stream_path(spark, job, root)
    stream = read_stream(spark, root, "manifest").select("passenger_id", *RECORD_ORDER, *columns, "survived")
    records = _log(spark, f"{base}/records", _newest, "passenger_id")
    changes = _log(spark, f"{base}/changes", _totals)
    rates = VersionedTable(spark, f"{base}/rates")

    def current_rates() -> DataFrame:
        rate = (F.col("survived") / F.col("labelled")).alias("rate")
        return _totals(changes.read(_TOTALS)).filter("rows > 0").select("attribute", "value", "rows", rate)

    def update(batch: DataFrame, batch_id: int) -> None:
        with held(_newest(batch)) as fresh:
            stored = records.read_buckets_of(fresh, stream.schema)
            with held(_newest(stored.join(fresh.select("passenger_id"), "passenger_id", "left_semi"))) as before:
                after = _newest(before.unionByName(fresh))
                changed = _counted(after, attributes, 1).unionByName(_counted(before, attributes, -1))
                changes.append(_totals(changed), batch_id)
            records.append(fresh, batch_id)
        rates.write(current_rates())

    run_until_caught_up(stream, update, f"{base}/_checkpoint")
    written = rates.read()
    return current_rates() if written is None else written


def stream_survival_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per ticket class, kept up to date from arriving manifest rows."""
    rates = _survival_rates(spark, root, "stream_survival_rate_by_class", {"pclass": F.col("pclass")}, ["pclass"])
    return rates.select(F.col("value").cast("int").alias("pclass"), "rows", "rate")


def stream_survival_report(spark: SparkSession, root: str) -> DataFrame:
    """The long survival report, kept up to date from arriving manifest rows."""
    columns = ["pclass", "sex", "sibsp", "parch"]
    return _survival_rates(spark, root, "stream_survival_report", passenger_attributes(), columns)


def _fitted(spark: SparkSession, root: str, base: str) -> tuple:
    """Fill statistics and model, fitted when the stream first starts and read back ever after."""
    table = VersionedTable(spark, f"{base}/fitted")
    stored = table.read()
    if stored is None:
        prep = stored_preparation(imputation_parameters(spark, root))
        train = prepare_train(current_manifest_records(spark, root, *TRAIN_COLUMNS), prep)
        cells = fold_cells(with_missing_codes(train, FEATURES))
        model = fit_models(spark, cells, FEATURES, [(SCORING_LEARNER, -1)])[(SCORING_LEARNER, -1)]
        stored = table.write(spark.createDataFrame([(bytearray(pickle.dumps((prep, model))),)], "fitted binary"))
    return pickle.loads(stored.first()["fitted"])


def stream_score_boarding(spark: SparkSession, root: str) -> DataFrame:
    """Score arriving boarding records with a model fitted before the stream.

    The model and the fill statistics (the age spread included) come from
    manifest records as they were when the stream first started. The newest version
    of each passenger in a batch is scored and its prediction appended with the version's
    ordering, so a late older version never replaces it.
    """
    base = stream_path(spark, "stream_score_boarding", root)
    log = _log(spark, f"{base}/predictions", _newest)
    prep, model = _fitted(spark, root, base)

    def append(batch: DataFrame, batch_id: int) -> None:
        with held(_newest(batch)) as fresh:
            codes = with_missing_codes(prepare_score(fresh, prep), FEATURES)
            scored = score_rows(codes, FEATURES, {"_p": label_of(model)}).join(
                fresh.select("passenger_id", *RECORD_ORDER), "passenger_id"
            )
            log.append(scored.select("passenger_id", F.col("_p").cast("int").alias("survived"), *RECORD_ORDER), batch_id)

    run_until_caught_up(read_stream(spark, root, "boarding"), append, f"{base}/_checkpoint")
    schema = "passenger_id bigint, survived int, recorded_at timestamp, source_file string, line_no bigint"
    return _newest(log.read(schema)).select("passenger_id", "survived")


_TYPED_SCHEMA = ", ".join(
    ["source_file string", "line_no bigint", "labelled boolean", *[f"{c} {t}" for c, t in OUTPUT_TYPES.items()]]
)


def stream_ingest_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse arriving raw lines; a header may arrive after its data lines.

    Each batch parses its new lines of files whose header is known, and the earlier
    lines of files whose header it brings; lines lie in buckets of their file name, and only those of
    the batch's files are read. Typed rows are appended to the tables
    ``labelled`` and ``unlabelled``, other lines to ``quarantine``, each line once. Lines
    are logged last, so that a batch repeated after a failure parses the same lines.
    """
    base = stream_path(spark, "stream_ingest_manifest_files", root)
    seen = _log(spark, f"{base}/lines", lambda lines: lines, "source_file")
    parsed_tables = {kind: ChangeLog(spark, f"{base}/{kind}") for kind in ("labelled", "unlabelled", "quarantine")}

    def append(batch: DataFrame, batch_id: int) -> None:
        earlier = seen.read_buckets_of(batch, tables.MANIFEST_LINES_SCHEMA)
        touched = earlier.join(batch.select("source_file").distinct(), "source_file", "left_semi")
        with held(batch.dropDuplicates(LINE_KEY).join(touched.select(*LINE_KEY), LINE_KEY, "left_anti")) as fresh:
            waiting = earlier.join(fresh.filter("line_no = 1").select("source_file"), "source_file", "left_semi")
            headers = touched.filter("line_no = 1")
            with held(fresh.unionByName(waiting).unionByName(headers)) as lines:
                ready = lines.join(lines.filter("line_no = 1").select("source_file"), "source_file", "left_semi")
                with held(parse_lines(ready)) as parsed:
                    for kind in ("labelled", "unlabelled"):
                        parsed_tables[kind].append(typed_rows(parsed, kind), batch_id)
                    parsed_tables["quarantine"].append(quarantined_lines(parsed), batch_id)
            seen.append(fresh, batch_id)

    run_until_caught_up(read_stream(spark, root, "manifest_lines"), append, f"{base}/_checkpoint")
    return parsed_tables["labelled"].read(_TYPED_SCHEMA).unionByName(parsed_tables["unlabelled"].read(_TYPED_SCHEMA))
