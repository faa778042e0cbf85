"""Exact quantiles by counting, of whole columns and of groups.

Values are first counted by magnitude, eight steps to each doubling. The step that holds a wanted rank is cut
into 4,096 parts between its least and greatest value and counted again, and so on until a part holds a single
value or the rank is the first or last of its part. Every pass is one aggregation that Spark starts on each
partition, and keeps three numbers per part. So neither many rows nor many distinct values nor a group that holds most of
the table need more memory, and the same passes serve tables of any size.

Quantiles are interpolated as ``percentile`` does it: the value at place q(n - 1) of the sorted known values, counted from 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keelson.functions import nan_to_null
from keelson.sources.store import materialize

STEPS_PER_DOUBLING = 8
PARTS = 4_096
# Up to so many open parts of groups are sent to the values; more are joined with a shuffle.
BROADCAST_PARTS = 500_000


def _magnitude(v: Column) -> Column:
    """A whole number that never falls while the value rises."""
    steps = F.floor(F.least(F.log2(F.abs(v)), F.lit(1025.0)) * STEPS_PER_DOUBLING) + 1075 * STEPS_PER_DOUBLING
    return F.when(v == 0, F.lit(0)).when(v > 0, steps).otherwise(-steps)


def _part(v: Column, low: Column, high: Column) -> Column:
    """Which of the equal parts between two different values holds a value: 0 for the lower, ``PARTS`` for the upper one."""
    return F.floor((v - low) / (high - low) * PARTS)


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_low"), F.max("_v").alias("_high")]


def _refined(values: DataFrame, spans: Sequence[tuple[int, float, float]]) -> list[tuple[int, list[Row]]]:
    """The parts of some spans of values, each with how many values stand before the span."""
    v, at = F.col("_v"), F.lit(None).cast("long")
    for i, (_, low, high) in enumerate(spans):
        at = F.when(v.between(low, high), i * (PARTS + 1) + _part(v, F.lit(low), F.lit(high))).otherwise(at)
    found = sorted(values.groupBy(at.alias("_part")).agg(*_counts()).filter("_part is not null").collect())
    return [(before, [r for r in found if r["_part"] // (PARTS + 1) == i]) for i, (before, _, _) in enumerate(spans)]


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Interpolated quantiles of the known values of a column; None where all are NULL or NaN."""
    values = df.select(nan_to_null(F.col(col).cast("double")).alias("_v")).filter("_v is not null")
    parts = [(0, sorted(values.groupBy(_magnitude(F.col("_v")).alias("_part")).agg(*_counts()).collect()))]
    last = sum(r["_rows"] for r in parts[0][1]) - 1
    if last < 0:
        return [None] * len(probs)
    wanted = {r for q in probs for r in (math.floor(q * last), math.ceil(q * last))}
    found: dict[int, float] = {}
    while parts:
        spans = []
        for before, counted in parts:
            for part in counted:
                end = before + part["_rows"] - 1
                ranks = {r for r in wanted if before <= r <= end}
                if part["_low"] == part["_high"]:
                    found |= dict.fromkeys(ranks, part["_low"])
                found |= {r: part[side] for r, side in ((end, "_high"), (before, "_low")) if r in ranks}
                if ranks - found.keys():
                    spans.append((before, part["_low"], part["_high"]))
                before = end + 1
        parts = _refined(values, spans) if spans else []

    def between(place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        if found[low] == found[high]:
            return found[low]
        return (high - place) * found[low] + (place - low) * found[high]

    return [between(q * last) for q in probs]


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_quantiles(df, col, [0.5])[0]


def group_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles of the known values per group: ``by`` and the array ``quantiles``.

    The group is a further key of the counts. Only counts are ordered within a group; values stay where they are and are
    compared with the open parts of their group. Groups without a known value have no row.
    """
    by, v = list(by), F.col("_v")
    values = df.select(*by, nan_to_null(F.col(col).cast("double")).alias("_v")).filter("_v is not null")
    last = F.sum("_rows").over(Window.partitionBy(*by)) - 1

    def placed(counted: DataFrame, keys: list[str], start: Column) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        return counted.withColumn("_before", start + F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))

    places = F.array(*[F.lit(float(q)) * F.col("_last") for q in probs])
    ranks = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(F.floor(p), F.ceil(p)))))
    counted = values.groupBy(*by, _magnitude(v).alias("_part")).agg(*_counts())
    parts = placed(counted, by, F.lit(0)).withColumn("_last", last).withColumn("_ranks", ranks)
    found = None
    while True:
        end = F.col("_before") + F.col("_rows") - 1
        inside = F.filter("_ranks", lambda r: r.between(F.col("_before"), end))
        held = materialize(parts.withColumn("_ranks", inside).filter(F.size("_ranks") > 0))

        def settled(rank: Column) -> Column:
            return (F.col("_low") == F.col("_high")) | (rank == F.col("_before")) | (rank == end)

        known = held.select(*by, "_last", "_before", "_low", "_high", F.explode(F.filter("_ranks", settled)).alias("_rank")).select(
            *by, "_last", "_rank", F.when(F.col("_rank") == F.col("_before"), F.col("_low")).otherwise(F.col("_high")).alias("_value")
        )
        found = known if found is None else found.union(known)
        unsettled = F.filter("_ranks", lambda r: ~settled(r))
        spans = held.select(
            *[F.col(b).alias(f"_of_{b}") for b in by], "_last", unsettled.alias("_ranks"), F.col("_before").alias("_start"),
            F.col("_low").alias("_from"), F.col("_high").alias("_to"),
        ).filter(F.size("_ranks") > 0)
        n = spans.count()
        if not n:
            break
        same = v.between(F.col("_from"), F.col("_to"))
        for b in by:
            same &= values[b].eqNullSafe(F.col(f"_of_{b}"))
        rows = values.join(F.broadcast(spans) if n <= BROADCAST_PARTS else spans, same)
        keys = [*by, "_last", "_ranks", "_start"]
        counted = rows.groupBy(*keys, _part(v, F.col("_from"), F.col("_to")).alias("_part")).agg(*_counts())
        parts = placed(counted, [*by, "_start"], F.col("_start"))

    value = F.map_from_entries(F.collect_list(F.struct("_rank", "_value")))

    def between(place: Column) -> Column:
        low, high = F.element_at("_values", F.floor(place)), F.element_at("_values", F.ceil(place))
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.groupBy(*by, "_last").agg(value.alias("_values")).select(*by, F.transform(places, between).alias("quantiles"))


def group_median(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Exact median of the known values per group: ``by`` and ``median``."""
    return group_quantiles(df, by, col, [0.5]).select(*by, F.col("quantiles")[0].alias("median"))
