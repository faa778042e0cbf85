"""An append-only log of micro-batch outputs, read back as one table.

Each micro-batch appends its rows as one folder named after the batch id. A
batch replayed after a failure finds its folder already committed and
writes nothing, so replays never duplicate rows; a folder left half-written
by a failed attempt is ignored and the retry writes beside it. Readers see
only committed folders.

A keyed table kept this way is merge-on-read: the log holds every emitted
version of a key, and readers reduce it with the same newest-wins rule that
produced the versions. Appending costs the batch, not the table. Every few
batches the reduced table is written as a snapshot; readers then start from
the newest snapshot and add only the batches after it, so reads follow the
table's size rather than the stream's history.

A log that is looked up by key can be kept in buckets of that key. A reader then
names the rows it looks for and opens only the buckets that can hold them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.store import _exists, _fs

_BATCH = re.compile(r"^b(\d{12})(?:-r(\d+))?$")
_SNAPSHOT = re.compile(r"^s(\d{12})(?:-r(\d+))?$")
# Part of the stored layout: changing it needs new stream folders.
BUCKETS = 64


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str, reduce=None, compact_every: int = 20, bucket_by: str | None = None):
        """``reduce`` turns log rows into the table they stand for (for snapshots).

        With ``bucket_by`` rows lie in buckets of that column.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        self.reduce = reduce
        self.compact_every = compact_every
        self.bucket_by = bucket_by

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(BUCKETS)).alias("_bucket")

    def _folders(self, pattern=_BATCH) -> dict[int, list[str]]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return {}
        found: dict[int, list[tuple[int, str]]] = {}
        for status in fs.listStatus(jpath):
            m = pattern.match(status.getPath().getName())
            if m:
                found.setdefault(int(m.group(1)), []).append((int(m.group(2) or 0), status.getPath().toString()))
        return {b: [p for _, p in sorted(v)] for b, v in found.items()}

    def _done(self, paths: list[str]) -> str | None:
        """The complete one of a batch's folders."""
        return next((p for p in paths if _exists(self.spark, f"{p}/_SUCCESS")), None)

    def committed(self) -> list[str]:
        """Folders a reader needs: the newest snapshot, then later batches."""
        start, out = -1, []
        for b, paths in sorted(self._folders(_SNAPSHOT).items(), reverse=True):
            if done := self._done(paths):
                start, out = b, [done]
                break
        later = sorted((b, paths) for b, paths in self._folders(_BATCH).items() if b > start)
        return out + [done for _, paths in later if (done := self._done(paths))]

    def _write(self, df: DataFrame, target: str) -> None:
        if not self.bucket_by:
            df.write.mode("errorifexists").parquet(target)
            return
        # Rebalancing gives a bucket few files, and several writers if it is large.
        bucketed = df.select("*", self._bucket()).hint("rebalance", F.col("_bucket"))
        bucketed.write.mode("errorifexists").partitionBy("_bucket").parquet(target)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows once; a replay of a committed batch is a no-op."""
        paths = self._folders().get(batch_id, [])
        if self._done(paths):
            return
        self._write(df, f"{self.path}/b{batch_id:012d}" + (f"-r{len(paths)}" if paths else ""))
        if self.reduce is not None and (batch_id + 1) % self.compact_every == 0:
            self._snapshot(batch_id, df.schema)

    def _snapshot(self, batch_id: int, schema) -> None:
        """Write the reduced table up to ``batch_id`` as a snapshot."""
        paths = self._folders(_SNAPSHOT).get(batch_id, [])
        if not self._done(paths):
            self._write(self.reduce(self.read(schema)), f"{self.path}/s{batch_id:012d}" + (f"-r{len(paths)}" if paths else ""))

    def read(self, schema) -> DataFrame:
        """All committed rows, or an empty table with ``schema``."""
        return self._rows(self.committed(), schema)

    def read_buckets_of(self, rows: DataFrame, schema) -> DataFrame:
        """The committed rows in every bucket that a row of ``rows`` would lie in."""
        wanted = {f"_bucket={r[0]}" for r in rows.select(self._bucket()).distinct().collect()}
        return self._rows([p for folder in self.committed() for p in self._within(folder) if p.rsplit("/", 1)[1] in wanted], schema)

    def _within(self, folder: str) -> list[str]:
        fs, jpath = _fs(self.spark, folder)
        return [status.getPath().toString() for status in fs.listStatus(jpath)]

    def _rows(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
