"""Shared pieces of the streaming jobs.

Every streaming job reads a table as a file stream with its fixed schema and
hands each micro-batch to ``foreachBatch``, which appends it to a change log
(see :mod:`keelson.streaming.changelog`). Appends are idempotent per batch
id and readers reduce the log newest-wins, so a batch replayed after a
failure, or batches arriving in any order, give the same tables: together
with the stream's checkpoint this gives restarts without loss or double
counting. Jobs run with ``availableNow`` triggers: they process everything
that has arrived, then stop, and a later run continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.session import ship_package
from keelson.sources import tables
from keelson.sources.store import _fs


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root`` (a file or a folder)."""
    ship_package(spark)
    path = tables.table_path(root, name)
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    max_files = max_files or int(spark.conf.get("spark.keelson.stream.maxFiles", "0") or 0) or None
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process every available micro-batch with ``process``, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
