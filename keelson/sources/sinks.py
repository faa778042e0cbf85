"""Writers for files handed to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.sources.store import VersionedTable


def write_prediction_file(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: str,
    prediction: str,
    single_file: bool = True,
) -> DataFrame:
    """Write a two-column prediction file with a header and read it back.

    ``path`` is the file's table folder; each write is a new numbered
    version inside it.

    The submission format is one CSV file, so by default the rows are moved
    to one writer with ``repartition(1)``, a shuffle of two small integer
    columns that leaves every earlier stage parallel (``coalesce(1)`` would
    not). ``single_file=False`` writes one part per partition instead.
    """
    out = df.select(key, prediction)
    if single_file:
        out = out.repartition(1).sortWithinPartitions(key)
    target = VersionedTable(spark, path).next_path()
    out.write.mode("errorifexists").option("header", True).csv(target)
    schema = df.select(key, prediction).schema
    return spark.read.schema(schema).option("header", True).csv(target)
