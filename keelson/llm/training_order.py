"""Writing token sequences in a keyed random order, for sequential reading.

Training should see sequences in random order but read them from front to back, and go on where it stopped.
So the order is fixed when the data is written. A Feistel network is a keyed permutation of all numbers of some
bits; walking its cycles until a number falls below a limit makes it one of exactly the
numbers below that limit. It maps the number of each sequence (document and part) to a
random place; the global slot is the rank of that place.

Places are cut into ranges. Each range is one shard, written by one task as records of fixed length. Slot
``s`` therefore stands at a known offset of a known shard, and reading resumes at any slot.
The order depends on the key and the documents only, not on partitions or machines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.llm.arrow import map_arrow
from keelson.llm.text import mix
from keelson.llm.web_archives import RangeReader, file_system
from keelson.sources.store import checkpoint_root, materialize

SEQUENCE_TOKENS = 512
SHARD_BYTES = 32 << 20
ROUNDS = 6
SLOTS = "slot long, shard string, offset long, doc_id long, part int, n_tokens int"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each number below ``size`` in a keyed permutation of them."""
    half = np.uint64(max(1, ceil(max(1, size - 1).bit_length() / 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out


def _numbers(ids: list[int | None], texts: list[bytes], parts: np.ndarray, least: int, most_parts: int, size: int) -> np.ndarray:
    """The number of each part of each document. Documents without an id get one from their tokens."""
    first = [((xxh3_64_intdigest(t) % (size // most_parts)) if i is None else i - least) * most_parts for i, t in zip(ids, texts, strict=True)]
    begins = np.repeat(np.array(first, np.uint64), parts)
    return begins + np.arange(parts.sum(), dtype=np.uint64) - np.repeat(np.cumsum(parts) - parts, parts).astype(np.uint64)


def _cut(width: int, length: int, least: int, most_parts: int, size: int, shards: int, key: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of each batch, packed by shard."""
    stride = length * width
    for batch in batches:
        for begin in range(0, batch.num_rows, 2_000):
            rows = batch.slice(begin, 2_000)
            ids, tokens = rows.column("doc_id").to_pylist(), [t or b"" for t in rows.column("tokens").to_pylist()]
            parts = np.array([-(-len(t) // stride) for t in tokens], np.int64)
            places = permute(_numbers(ids, tokens, parts, least, most_parts, size), size, key)
            shard = np.array([int(p) * shards // size for p in places.tolist()], np.int64)
            padded = b"".join(t + b"\xff" * (-len(t) % stride) for t in tokens)
            records = np.frombuffer(padded, np.uint8).reshape(-1, stride)
            document = np.repeat(np.arange(len(ids)), parts)
            part = np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)
            filled = np.minimum(np.array([len(t) for t in tokens], np.int64)[document] - part * stride, stride) // width
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            out = {k: [] for k in ("shard", "places", "documents", "parts", "filled", "records")}
            for at in np.split(order, cuts[1:]) if len(order) else []:
                doc_ids = [ids[d] for d in document[at].tolist()]
                values = (int(shard[at[0]]), places[at].tobytes(), doc_ids, part[at].astype(np.int32).tobytes(),
                          filled[at].astype(np.int32).tobytes(), zstandard.compress(records[at].tobytes(), 1))
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))


def _write_shard(stride: int, folder: str, packets: pa.Table) -> pa.Table:
    """Sort one range by place and write its records; slots count from the range's start."""
    rows = packets.to_pylist()
    places = np.concatenate([np.frombuffer(r["places"], np.uint64) for r in rows])
    records = np.concatenate([np.frombuffer(zstandard.decompress(r["records"]), np.uint8).reshape(-1, stride) for r in rows])
    ids = [i for r in rows for i in r["documents"]]
    part, filled = (np.concatenate([np.frombuffer(r[c], np.int32) for r in rows]) for c in ("parts", "filled"))
    # Repeated ids share a place; their tokens then decide.
    ties = np.fromiter((xxh3_64_intdigest(r) for r in records), np.uint64, len(records))
    order = np.lexsort((ties, places))
    name = f"{folder}/{rows[0]['shard']:08d}-{uuid.uuid4().hex}.bin"
    system, path = file_system(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        for at in range(0, len(order), 4096):
            out.write(records[order[at : at + 4096]].tobytes())
    n = len(order)
    return pa.table(
        {
            "range": pa.array([rows[0]["shard"]] * n, pa.int64()),
            "shard": pa.array([name] * n, pa.string()),
            "rank": pa.array(np.arange(n)),
            "doc_id": pa.array([ids[i] for i in order.tolist()], pa.int64()),
            "part": pa.array(part[order]),
            "n_tokens": pa.array(filled[order]),
        }
    )


def write_training_order(
    sequences: DataFrame, key: int, token_bytes: int = 2, length: int = SEQUENCE_TOKENS, folder: str | None = None, sizes: DataFrame | None = None
) -> DataFrame:
    """Write documents' tokens as shards in training order and say where each sequence lies.

    ``sequences`` has ``doc_id`` and ``tokens``, the little-endian token ids of ``token_bytes`` bytes each. A
    document is cut into sequences of ``length`` tokens, the last one filled up with the greatest id. Returns ``slot``
    (0 to the number of sequences less one), ``shard`` (URI), ``offset`` in bytes, ``doc_id``, ``part`` and
    ``n_tokens``. Documents without tokens have no sequence. Repeated rows are each written. ``folder`` is shared
    by all executors and defaults to a new one in the checkpoint folder. ``sizes`` (``doc_id``, ``n_bytes``) says
    how many bytes the tokens of each document have at most; with it, tokens that are costly to make are made only once.
    """
    spark, stride = sequences.sparkSession, length * token_bytes
    folder = folder or f"{checkpoint_root(spark)}/training-order-{uuid.uuid4().hex}"
    sizes = sizes or sequences.select("doc_id", F.octet_length("tokens").alias("n_bytes"))
    found = sizes.agg(F.min("doc_id"), F.max("doc_id"), F.max("n_bytes"), F.sum("n_bytes")).first()
    least, most = found[0] or 0, found[1] or 0
    parts = max(1, ceil((found[2] or 0) / stride))
    size = (most - least + 1) * parts
    if size >= 2**62:
        raise ValueError("the range of doc_id is too wide to number all sequences")
    shards = min(size, max(1, ceil((found[3] or 0) / SHARD_BYTES)))
    packets = map_arrow(
        sequences.select("doc_id", "tokens"),
        partial(_cut, token_bytes, length, least, parts, size, shards, key),
        "shard long, places binary, documents array<long>, parts binary, filled binary, records binary",
    )

    def write(packed: pa.Table) -> pa.Table:
        return _write_shard(stride, folder, packed)

    written = materialize(
        packets.groupBy("shard").applyInArrow(write, "range long, shard string, rank long, doc_id long, part int, n_tokens int")
    )
    # One number per shard: how many sequences lie before it.
    before, starts = 0, []
    for number, n in written.groupBy("range").count().orderBy("range").collect():
        starts.append((number, before))
        before += n
    begins = spark.createDataFrame(starts, "range long, before long")
    return written.join(begins, "range").select(
        (F.col("before") + F.col("rank")).alias("slot"), "shard", (F.col("rank") * stride).alias("offset"), "doc_id", "part", "n_tokens"
    )


def read_sequences(shard: str, offset: int, count: int, token_bytes: int = 2, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Up to ``count`` sequences of a shard from ``offset`` on, one per row."""
    data = RangeReader(shard).read(offset, count * length * token_bytes)
    return np.frombuffer(data, f"<u{token_bytes}").reshape(-1, length)
