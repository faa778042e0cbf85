"""Survival among the people a passenger booked with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.joins import attach_group_totals
from keelson.plans.common import (
    CURRENT_BOARDING_CTE,
    CURRENT_MANIFEST_CTE,
    current_boarding_records,
    current_manifest_records,
)
from keelson.sources.store import materialize


def companion_rates(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Labelled companions on the same ticket, and their survival rate, for every record of both tables.

    ``labelled`` has passenger_id, ticket and survived, ``scoring`` passenger_id and ticket, one row per
    passenger. Each ticket is summed once and a passenger's own label taken from the sum, so a
    booking of n people costs n rows, not n squared. A scoring passenger who also has a labelled record is
    not their own companion.
    """
    known = labelled.select("passenger_id", F.col("ticket").alias("_ticket"), "survived")
    both = known.join(scoring.select("passenger_id", "ticket"), "passenger_id", "full")
    same = F.coalesce(F.col("_ticket") == F.col("ticket"), F.lit(False))

    def row(is_labelled: bool, ticket: str, own):
        return F.when(
            F.col(ticket).isNotNull(),
            F.struct(
                F.lit(is_labelled).alias("labelled"),
                F.col(ticket).alias("ticket"),
                F.when(own, 1).otherwise(0).alias("own"),
                F.when(own, F.col("survived")).otherwise(0).alias("own_survived"),
            ),
        )

    rows = F.explode(F.array_compact(F.array(row(True, "_ticket", F.lit(True)), row(False, "ticket", same))))
    passengers = materialize(both.select("passenger_id", rows.alias("r")).select("passenger_id", "r.*"))
    totals = passengers.groupBy("ticket").agg(
        F.count("*").alias("size"),
        F.count_if("labelled").alias("members"),
        F.sum(F.when(F.col("labelled"), F.col("own_survived")).otherwise(0)).alias("survivors"),
    )
    companions = F.col("members") - F.col("own")
    rate = F.when(companions > 0, (F.col("survivors") - F.col("own_survived")) / companions)
    return attach_group_totals(passengers, totals, "ticket", "size").select(
        "passenger_id", "labelled", companions.alias("companions"), rate.alias("companion_rate")
    )


def companion_survival(spark: SparkSession, root: str) -> DataFrame:
    """A model feature from group bookings that never sees the passenger's own label."""
    return companion_rates(
        current_manifest_records(spark, root, "ticket", "survived"), current_boarding_records(spark, root, "ticket")
    )


COMPANION_SURVIVAL_SQL = f"""WITH {CURRENT_MANIFEST_CTE}, {CURRENT_BOARDING_CTE},
people AS (
  SELECT passenger_id, true AS labelled, ticket FROM cur
  UNION ALL SELECT passenger_id, false, ticket FROM curb
)
SELECT p.passenger_id, p.labelled, count(c.passenger_id) AS companions, avg(c.survived) AS companion_rate
FROM people p LEFT JOIN cur c ON c.ticket = p.ticket AND c.passenger_id <> p.passenger_id
GROUP BY 1, 2"""
