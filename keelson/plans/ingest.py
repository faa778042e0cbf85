"""Ingesting landed raw CSV files into typed passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.sources import tables
from keelson.sources.landed_csv import parse_lines, typed_rows
from keelson.sources.store import VersionedTable, job_table_path


def write_ingested(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Write the parse once, one folder per kind: labelled and unlabelled typed
    tables and the quarantine. Returns the valid rows read back."""
    parsed.write.mode("errorifexists").partitionBy("kind").parquet(path)
    stored = spark.read.parquet(path)
    return typed_rows(stored)


def ingest_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed line by the fixed file layouts; quarantine misfits.

    Returns one row per distinct valid (source_file, line_no); the labelled
    rows, unlabelled rows and quarantined lines are the folders
    ``kind=labelled``, ``kind=unlabelled`` and ``kind=quarantine`` of the
    job's table.
    """
    parsed = parse_lines(tables.manifest_lines(spark, root))
    table = VersionedTable(spark, job_table_path(spark, "ingest_manifest_files", root))
    return write_ingested(spark, parsed, table.next_path())
