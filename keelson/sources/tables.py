"""Readers for the passenger tables, always with their fixed schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
The schema is given, never inferred, so a badly typed file fails at the
scan instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PASSENGER_FIELDS = [
    T.StructField("passenger_id", T.LongType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
]
_LANDING_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
]

MANIFEST_SCHEMA = T.StructType(
    _PASSENGER_FIELDS + [T.StructField("survived", T.IntegerType())] + _LANDING_FIELDS
)
BOARDING_SCHEMA = T.StructType(_PASSENGER_FIELDS + _LANDING_FIELDS)
MANIFEST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "manifest": MANIFEST_SCHEMA,
    "boarding": BOARDING_SCHEMA,
    "manifest_lines": MANIFEST_LINES_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
}

# Columns of a passenger record, in table order, without landing metadata.
PASSENGER_COLUMNS = [f.name for f in _PASSENGER_FIELDS]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root``; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest")


def boarding(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boarding")


def manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest_lines")


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")
