"""Reading CSV files with a header, as passenger files are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; empty fields are missing.

    Quoted fields may hold commas and doubled quotes (a doubled quote inside
    a quoted field is one quote), and lines may end in CRLF. Pass a schema in production; without one the
    types are inferred from the data, which costs an extra pass.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
