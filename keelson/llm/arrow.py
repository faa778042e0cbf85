"""Running Arrow functions on tables without losing their other columns.

Operators look at ``doc_id`` and ``text`` only. Whatever else a table has can travel
along in one struct column, ``rest``, so that no name can clash with an
operator's own columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import ship_package

KEYS = ("doc_id", "text")


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns as the struct ``rest``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEYS]
    return docs.select(*KEYS, *([F.struct(*others).alias("rest")] if others else []))


def unpack(packed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` in their order, taken from a packed table."""
    return packed.select(*[F.col(c) if c in KEYS else F.col(f"rest.`{c}`") for c in like.columns])


def plus(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` with further columns, given as DDL."""
    return T.StructType(df.schema.fields + T.StructType.fromDDL(columns).fields)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def values(batch: pa.RecordBatch | pa.Table, column: str = "text") -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    found = batch.column(column)
    return found.cast(pa.large_binary()).to_pylist()


def portions(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that Python objects exist for few of them at a time."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with columns added, or replaced where the name exists."""
    arrays = dict(zip(batch.schema.names, batch.columns, strict=True)) | columns
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))
