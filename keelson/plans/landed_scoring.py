"""From landed CSV lines to a prediction file, without any other table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.records import latest_per_key
from keelson.plans.features import SCORE_COLUMNS, TRAIN_COLUMNS
from keelson.plans.ingest import write_ingested
from keelson.plans.models import ensemble_labels, write_labels
from keelson.sources import tables
from keelson.sources.landed_csv import parse_lines
from keelson.sources.store import VersionedTable, job_table_path


def landed_passengers(rows: DataFrame, labelled: bool) -> DataFrame:
    """The last landed line of each passenger, of labelled or of unlabelled files."""
    kept = TRAIN_COLUMNS if labelled else SCORE_COLUMNS
    return latest_per_key(rows.filter("labelled" if labelled else "not labelled"), ["passenger_id"], ["source_file", "line_no"], kept)


def score_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed files, train on the labelled ones and label every passenger of the others.

    Typed rows and quarantined lines are stored by kind; the predictions are written as a CSV file.
    """
    parsed = parse_lines(tables.manifest_lines(spark, root))
    rows = write_ingested(spark, parsed, VersionedTable(spark, job_table_path(spark, "score_landed_files", root, "lines")).next_path())
    predictions = ensemble_labels(landed_passengers(rows, True), landed_passengers(rows, False))
    return write_labels(predictions, job_table_path(spark, "score_landed_files", root, "predictions"))
