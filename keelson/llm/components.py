"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.store import materialize

ROWS_PER_PARTITION = 200_000


def compact(df: DataFrame) -> DataFrame:
    """Cut the lineage and join small partitions, so that later shuffles of a small table write few files.

    The number of partitions follows the number of rows; nothing is shuffled.
    """
    kept = materialize(df)
    return kept.coalesce(-(-kept.count() // ROWS_PER_PARTITION) or 1)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the integer columns ``a`` and ``b``, in any direction and
    with any repeats. Returns ``node`` and ``component`` for each node that has a
    link to another; a table without links gives no rows.

    Every round maps each node to its smallest neighbour, if smaller than
    itself, and continues on the contracted graph. A hub with many links is one minimum
    per partition before the shuffle, and the graph at least halves in a few
    rounds, so the number of rounds grows with its logarithm.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = compact(both.filter("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        nearest = compact(edges.groupBy("a").agg(F.min("b").alias("p")).select("a", F.least("a", "p").alias("p")))
        parent = nearest.join(nearest.toDF("p", "top"), "p").select("a", "top")
        labels = labels.join(parent.toDF("component", "top"), "component", "left").select(
            "node", F.coalesce("top", "component").alias("component")
        )
        edges = compact(
            edges.join(parent, "a")
            .join(parent.toDF("b", "other"), "b")
            .select(F.col("top").alias("a"), F.col("other").alias("b"))
            .filter("a <> b")
            .distinct()
        )
    return compact(labels)
