"""Every version of a passenger record, with the period in which it was current."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.records import latest_per_key
from keelson.sources import tables
from keelson.sources.store import VersionedTable, job_table_path


def versions(records: DataFrame) -> DataFrame:
    """One row per passenger and ``recorded_at``, and ``valid_to``, when the next version replaced it.

    Of rows recorded at the same moment the one with the greatest file name, then line, stays. Copies
    go before a passenger's versions are brought together.
    """
    distinct = latest_per_key(records, ["passenger_id", "recorded_at"], ["source_file", "line_no"])
    following = Window.partitionBy("passenger_id").orderBy("recorded_at")
    return distinct.withColumn("valid_to", F.lead("recorded_at").over(following))


def merge_history(spark: SparkSession, path: str, arrived: DataFrame) -> DataFrame:
    """Merge records into the history table at ``path``; late versions take their place by ``recorded_at``.

    Batches may come in any order and more than once without changing the result.
    """
    table = VersionedTable(spark, path)
    stored = table.read()
    return table.write(versions(arrived if stored is None else stored.drop("valid_to").unionByName(arrived)))


def records_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The records that were current at ``moment``, as a past training run saw them."""
    at = F.lit(moment)
    current = (F.col("recorded_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(current).drop("valid_to")


def passenger_history(spark: SparkSession, root: str) -> DataFrame:
    """The manifest merged into its history table."""
    return merge_history(spark, job_table_path(spark, "passenger_history", root), tables.manifest(spark, root))


PASSENGER_HISTORY_SQL = f"""WITH v AS (
  SELECT {", ".join(tables.MANIFEST_SCHEMA.names)} FROM manifest
  QUALIFY row_number() OVER (PARTITION BY passenger_id, recorded_at ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT *, lead(recorded_at) OVER (PARTITION BY passenger_id ORDER BY recorded_at) AS valid_to FROM v"""
