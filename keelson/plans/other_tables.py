"""The generic operators on tables other than the passenger tables.

These show that label rates and group statistics depend only on the column
names they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import known, nan_to_null
from keelson.operators import profile
from keelson.operators.quantiles import group_median
from keelson.sources import tables


def customer_balance_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rows and median, max, mean, min account balance per market segment."""
    customer = tables.read_table(spark, root, "customer")
    df = customer.select("c_mktsegment", F.col("c_acctbal").cast("double").alias("c_acctbal"))
    return profile.group_stats(df, "c_mktsegment", "c_acctbal")


CUSTOMER_BALANCE_BY_SEGMENT_SQL = """SELECT c_mktsegment, count(*) AS rows,
  median(b) AS median, max(b) AS max, avg(b) AS mean, min(b) AS min
FROM (SELECT c_mktsegment, CASE WHEN NOT isnan(c_acctbal::DOUBLE) THEN c_acctbal::DOUBLE END AS b
      FROM customer)
WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment"""


def documents_quality_rate_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Rate of the quality label per document language, over labelled documents."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "lang")
    labels = tables.read_table(spark, root, "labels").select("doc_id", "quality")
    joined = docs.join(labels, "doc_id")
    return profile.target_rate(joined, "lang", "quality")


DOCUMENTS_QUALITY_RATE_BY_LANG_SQL = """SELECT d.lang, count(*) AS rows, avg(l.quality) AS rate
FROM documents d JOIN labels l USING (doc_id)
WHERE d.lang IS NOT NULL GROUP BY d.lang"""


def events_value_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows, present values and their mean, deviation, median, min per event type."""
    events = tables.read_table(spark, root, "events").filter(F.col("event_type").isNotNull())
    events = events.select("event_type", F.col("value").cast("double").alias("value"))
    v = nan_to_null("value")
    stats = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(known("value")).alias("present"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
    )
    medians = group_median(events, ["event_type"], "value")
    return stats.join(medians, "event_type", "left").select(
        "event_type", "rows", "present", "mean", "stddev", "median", "min"
    )


EVENTS_VALUE_STATS_BY_TYPE_SQL = """SELECT event_type, count(*) AS rows, count(v) AS present,
  avg(v) AS mean, stddev_samp(v) AS stddev, median(v) AS median, min(v) AS min
FROM (SELECT event_type, CASE WHEN NOT isnan(value::DOUBLE) THEN value::DOUBLE END AS v FROM events)
WHERE event_type IS NOT NULL GROUP BY event_type"""
