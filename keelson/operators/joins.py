"""Attaching per-group values to rows, and aligning keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.store import materialize

# Largest per-group table that is inlined into the plan as a literal map.
INLINE_GROUPS_LIMIT = 10_000
# A group with more than one row in so many counts as large.
LARGE_GROUP_SHARE = 1_000


def attach_group_values(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    limit: int = INLINE_GROUPS_LIMIT,
) -> DataFrame:
    """Left-join per-group values onto ``df`` without shuffling ``df``.

    Group tables are usually a handful of rows (one per ticket class), and a
    shuffle join on so few keys would put a whole class into one task. When
    the table has at most ``limit`` rows (checked, not assumed) it becomes a
    literal map lookup evaluated inside the scan's stage; a larger table
    falls back to a regular join, which adaptive execution splits if a key is
    skewed.
    """
    keys, values = list(keys), list(values)
    probe = table.limit(limit + 1).collect()
    if len(probe) > limit:
        return df.join(table.select(*keys, *values), keys, "left")
    out = df
    key_expr = F.col(keys[0]) if len(keys) == 1 else F.struct(*[F.col(k) for k in keys])
    for v in values:
        pairs = []
        for row in probe:
            k = row[keys[0]] if len(keys) == 1 else F.struct(*[F.lit(row[k]) for k in keys])
            if any(row[k] is None for k in keys):
                continue
            pairs.extend([F.lit(k) if len(keys) == 1 else k, F.lit(row[v])])
        dtype = table.schema[v].dataType
        if pairs:
            out = out.withColumn(v, F.try_element_at(F.create_map(*pairs), key_expr).cast(dtype))
        else:
            out = out.withColumn(v, F.lit(None).cast(dtype))
    return out


def attach_group_totals(rows: DataFrame, totals: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row with its group's totals, however many rows one group has.

    ``totals`` has one row per ``key`` and the group's row count in ``size``. Fewer than
    :data:`LARGE_GROUP_SHARE` groups can be large, so their totals are broadcast and their rows stay
    where they are; only rows of small groups move. ``rows`` is read twice and should be stored. Rows
    whose key is NULL or not in ``totals`` are left out.
    """
    totals = materialize(totals)
    limit = (totals.agg(F.sum(size)).first()[0] or 0) / LARGE_GROUP_SHARE
    large = F.broadcast(totals.filter(F.col(size) > limit))
    small = totals.filter(F.col(size) <= limit)
    others = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(small, key))


def align_columns(frames: Sequence[DataFrame], key: str, check: bool = True) -> DataFrame:
    """Join keyed tables side by side (one prediction column each).

    With ``check`` the key sets must be equal: a key missing from any table
    raises instead of silently dropping rows. The check is one full outer
    join counted once.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "inner")
    if check:
        marked = [f.select(key, F.lit(True).alias(f"_in{i}")) for i, f in enumerate(frames)]
        full = marked[0]
        for m in marked[1:]:
            full = full.join(m, key, "full")
        partial = None
        for i in range(len(frames)):
            cond = F.col(f"_in{i}").isNull()
            partial = cond if partial is None else (partial | cond)
        bad = full.filter(partial).limit(1).count()
        if bad:
            raise ValueError(f"key sets of the aligned tables differ on {key!r}")
    return out
