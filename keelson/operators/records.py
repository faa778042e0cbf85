"""Current records: one row per key, the newest version of it.

Records are re-sent with corrections and whole files land twice, so every job
first reduces a table to its current records. The reduction is a grouped
``max_by`` over a struct ordering key, which Spark aggregates partially on
each partition before the shuffle; a key re-sent many times costs one row per
partition, not one row per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.store import VersionedTable

# Newest recorded_at wins; ties go to the greatest file name, then line.
RECORD_ORDER = ("recorded_at", "source_file", "line_no")
# Newest submission wins.
SUBMISSION_ORDER = ("submitted_at",)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order``.

    ``keep`` names the columns the caller needs (keys always come along);
    without it every column is kept, in table order. Naming them matters:
    columns packed into the aggregate's struct cannot be pruned by the
    optimizer, so only the named ones are read from storage. Exact copies
    have equal ordering values and collapse into one row.
    """
    cols = df.columns if keep is None else [*keys, *[c for c in keep if c not in keys]]
    rest = [c for c in cols if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    # The keys stay grouping columns, so filters on them reach the scan and a
    # join on them reuses the partitioning.
    winner = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    reduced = df.groupBy(*keys).agg(winner)
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])


def current_records(
    df: DataFrame, key: str = "passenger_id", keep: Sequence[str] | None = None
) -> DataFrame:
    """Current passenger records: latest ``recorded_at`` per key."""
    return latest_per_key(df, [key], RECORD_ORDER, keep)


def current_passengers(
    manifest: DataFrame, boarding: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Current records of both tables, flagged ``labelled`` for the manifest.

    Boarding rows get a NULL ``survived``; the two tables share no key.
    """
    score_keep = None if keep is None else [c for c in keep if c != "survived"]
    train = current_records(manifest, keep=keep).withColumn("labelled", F.lit(True))
    score = current_records(boarding, keep=score_keep).withColumn("labelled", F.lit(False))
    if keep is None or "survived" in keep:
        score = score.withColumn("survived", F.lit(None).cast("int"))
    return train.unionByName(score)


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge a batch into a keyed table, keeping the latest row per key.

    The merge is a union with the stored rows followed by the same reduction
    as :func:`latest_per_key`, so merging batches in any order, or the same
    rows twice, always gives the same table.
    """
    table = VersionedTable(spark, path)
    stored = table.read()
    rows = batch.select(*batch.columns)
    if stored is not None:
        rows = stored.select(*batch.columns).unionByName(rows)
    return table.write(latest_per_key(rows, keys, order))
