"""Removing passages that occur more than once in a corpus, found by fixed-block anchors.

A passage is ``width`` consecutive words. Every document is cut into blocks of half
that size, so that any passage holds at least one whole block of its document.
The blocks are the reference; every rolling window of block size, in all
documents, is a probe. A block that some other window equals is an anchor.
Passages around anchors are the extension candidates; they count as repeated
if all their words occur again in the same order elsewhere.

The number of probes equals the number of words, so they travel in packed
form. Documents are first written in chunks of about a million words. A chunk sends each
distinct window hash once, sorted, as compressed differences, to the bucket of
its hash range, and gets back one bit for each. A passage that a third of the corpus shares
therefore costs a bucket one value per chunk, and no pair of documents is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress
from math import ceil, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow, plus, values, with_columns
from keelson.llm.text import covered, window_hashes, word_hashes
from keelson.sources.store import materialize

CHUNK_BYTES = 8 << 20
BUCKET_WORDS = 1_000_000
# One in so many windows without a counterpart passes as an anchor and is
# ruled out when passages are compared.
FALSE_ANCHORS = 4096
_BITS = "stage int, bucket long, chunk long, found binary"
_PACKETS = "bucket long, chunk long, n long, hashes binary, more binary, flags binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows gathered into chunks, each a compressed Arrow stream in one row."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))

    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as out:
            out.write_table(table)
        words = sum(len((t or b"").split()) for t in values(table))
        return pa.RecordBatch.from_pydict({"words": pa.array([words], pa.int64()), "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    held, size = [], 0
    for batch in batches:
        lengths = np.array([len(t or b"") for t in values(batch)], np.int64)
        start = 0
        while start < len(lengths):
            ends = np.cumsum(lengths[start:]) + size
            stop = start + int(np.searchsorted(ends, CHUNK_BYTES)) + 1
            held.append(batch.slice(start, min(stop, len(lengths)) - start))
            if stop <= len(lengths):
                yield packed(held)
                held, size = [], 0
            else:
                size = int(ends[-1])
            start = stop
    if held:
        yield packed(held)


def _rows(body: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(body) as stream:
        return stream.read_all().combine_chunks().to_batches()[0]


class _Words:
    """The words of a chunk in one line, and where its documents begin."""

    def __init__(self, body: bytes, width: int):
        self.rows = _rows(body)
        self.texts = [(t or b"").split() for t in values(self.rows)]
        self.hashes = np.concatenate([word_hashes(t) for t in self.texts])
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.width, self.block = width, (width + 1) // 2

    def inside(self, size: int) -> np.ndarray:
        """Whether the window at each position ends in the document it starts in."""
        n = max(0, len(self.hashes) - size + 1)
        left = np.repeat(self.ends, np.diff(self.ends, prepend=0))[:n] - np.arange(n)
        return left >= size

    def probes(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shortened hash of each rolling window, which are whole, and which are blocks."""
        found, whole = window_hashes(self.hashes, self.block) >> np.uint64(64 - bits), self.inside(self.block)
        begins = np.repeat(self.ends - np.diff(self.ends, prepend=0), np.diff(self.ends, prepend=0))[: len(found)]
        return found, whole, whole & ((np.arange(len(found)) - begins) % self.block == 0)

    def candidates(self, anchors: np.ndarray) -> np.ndarray:
        """Positions of the passages that hold an anchor."""
        sums = np.concatenate([[0], np.cumsum(anchors)])
        reach = self.width - self.block + 1
        n = max(0, len(self.hashes) - self.width + 1)
        return np.flatnonzero((sums[reach : reach + n] > sums[:n]) & self.inside(self.width))


def _passages(words: _Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the passages at some positions."""
    first = window_hashes(words.hashes, words.width)[at]
    second = window_hashes(words.hashes ^ np.uint64(0xA5A5A5A55A5A5A5A), words.width)[at]
    return first, (second >> np.uint64(32)).astype(np.uint32)


def _squeeze(sorted_values: np.ndarray) -> bytes:
    """Sorted values as differences, stored byte plane by byte plane."""
    steps = np.diff(sorted_values, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unsqueeze(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _packets(chunk: int, hashes: np.ndarray, more: np.ndarray | None, flags: np.ndarray, bits: int, buckets: int) -> pa.RecordBatch:
    """Sorted hashes of a chunk dealt to buckets by range; flags has two bits for each."""
    edges = np.array([(i << bits) // buckets for i in range(1, buckets)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]).astype(np.int64)
    out = {k: [] for k in ("bucket", "chunk", "n", "hashes", "more", "flags")}
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            row = (i, chunk, b - a, _squeeze(hashes[a:b]), None if more is None else more[a:b].tobytes(), np.packbits(flags[a:b]).tobytes())
            for k, v in zip(out, row, strict=True):
                out[k].append(v)
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], names=list(out))


def _distinct(hashes: np.ndarray, more: np.ndarray | None, *flags: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Distinct hashes in order, with whether each comes twice and whether any has each flag."""
    order = np.argsort(hashes, kind="stable") if more is None else np.lexsort((more, hashes))
    h, m = hashes[order], None if more is None else more[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1] if m is None else (h[1:] != h[:-1]) | (m[1:] != m[:-1])
    starts = np.flatnonzero(new)
    marks = [np.diff(starts, append=len(h)) > 1, *(np.logical_or.reduceat(f[order], starts) if len(h) else f for f in flags)]
    return h[starts], None if m is None else m[starts], np.stack(marks, axis=1)


def _probe_chunks(width: int, bits: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, body in zip(batch.column("chunk").to_pylist(), batch.column("body").to_pylist(), strict=True):
            found, whole, blocks = _Words(body, width).probes(bits)
            hashes, _, flags = _distinct(found[whole], None, blocks[whole])
            yield _packets(chunk, hashes, None, flags, bits, buckets)


def _shared(stage: int, packets: pa.Table) -> pa.Table:
    """For each chunk of a bucket, which of its hashes occur again anywhere.

    Of windows, one of the occurrences has to be a reference block.
    """
    rows = packets.to_pylist()
    hashes = np.concatenate([_unsqueeze(r["hashes"], r["n"]) for r in rows])
    more = np.concatenate([np.frombuffer(r["more"], np.uint32) for r in rows]) if stage == 2 else None
    flags = np.concatenate([np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=2 * r["n"]).reshape(-1, 2) for r in rows]).astype(bool)
    order = np.argsort(hashes, kind="stable") if more is None else np.lexsort((more, hashes))
    h = hashes[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    if more is not None:
        m = more[order]
        new[1:] |= m[1:] != m[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(h))
    hit = (sizes > 1) | np.logical_or.reduceat(flags[order, 0], starts)
    if stage == 1:
        hit &= np.logical_or.reduceat(flags[order, 1], starts)
    found = np.empty(len(h), bool)
    found[order] = np.repeat(hit, sizes)
    cuts = np.cumsum([r["n"] for r in rows])[:-1]
    return pa.table(
        {
            "stage": pa.array([stage] * len(rows), pa.int32()),
            "bucket": pa.array([r["bucket"] for r in rows], pa.int64()),
            "chunk": pa.array([r["chunk"] for r in rows], pa.int64()),
            "found": pa.array([np.packbits(x).tobytes() for x in np.split(found, cuts)], pa.binary()),
        }
    )


def _answers(bits_of: pa.Table, stage: int, hashes: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """The bits that buckets sent back, in the order of a chunk's distinct hashes."""
    edges = np.array([(i << bits) // buckets for i in range(1, buckets)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]).astype(np.int64)
    out = np.zeros(len(hashes), bool)
    for r in bits_of.to_pylist():
        if r["stage"] == stage:
            a, b = cuts[r["bucket"]], cuts[r["bucket"] + 1]
            out[a:b] = np.unpackbits(np.frombuffer(r["found"], np.uint8), count=b - a)
    return out


def _candidates(words: _Words, answers: pa.Table, bits: int, buckets: int) -> np.ndarray:
    found, whole, _ = words.probes(bits)
    hashes = np.unique(found[whole])
    hits = hashes[_answers(answers, 1, hashes, bits, buckets)]
    at = np.minimum(np.searchsorted(hits, found), max(len(hits) - 1, 0))
    return words.candidates(whole & (hits[at] == found) if len(hits) else np.zeros(len(found), bool))


def _extend(width: int, bits: int, buckets: int, chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Packets of the passages around a chunk's anchors."""
    words = _Words(chunk.column("body")[0].as_py(), width)
    hashes, more, flags = _distinct(*_passages(words, _candidates(words, answers, bits, buckets)))
    return pa.Table.from_batches([_packets(chunk.column("chunk")[0].as_py(), hashes, more, np.repeat(flags, 2, axis=1), 64, buckets)])


def _cleaned(width: int, bits: int, buckets: int, names: list[str], chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """The chunk's rows without the words of repeated passages."""
    words = _Words(chunk.column("body")[0].as_py(), width)
    at = _candidates(words, answers, bits, buckets)
    first, second = _passages(words, at)
    hashes, more, _ = _distinct(first, second)
    yes = _answers(answers, 2, hashes, 64, buckets)
    repeated = set(zip(hashes[yes].tolist(), more[yes].tolist(), strict=True))
    starts = np.zeros(max(0, len(words.hashes) - width + 1), np.int64)
    starts[at[[x in repeated for x in zip(first.tolist(), second.tolist(), strict=True)]] if len(at) else at] = 1
    keep = ~covered(starts, width) if len(starts) else np.ones(len(words.hashes), bool)
    texts, removed = [], []
    for text, own, end in zip(values(words.rows), words.texts, words.ends, strict=True):
        mask = keep[end - len(own) : end]
        removed.append(len(own) - int(mask.sum()))
        texts.append(text if not removed[-1] else b" ".join(compress(own, mask)))
    counts = {"n_words": pa.array([len(t) for t in words.texts], pa.int64()), "n_removed": pa.array(removed, pa.int64())}
    out = with_columns(words.rows, text=pa.array(texts, pa.binary()).cast(pa.string()), **counts)
    return pa.Table.from_batches([out]).select(names)


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` without the words of any ``width``-word passage that occurs again.

    Needs ``doc_id`` and ``text``; other columns are kept. Adds ``n_words`` and ``n_removed``.
    A word goes if it lies in ``width`` consecutive words that start at another place
    too, in the same or another document; every occurrence goes, also
    the first, and passages are judged on the input. The words left over are joined by one
    space; a text that loses nothing stays as it is. Null texts have no words
    and stay null. Equal rows repeat each other like any two documents.
    """
    spark = docs.sparkSession
    chunks = materialize(
        map_arrow(docs, _chunks, "words long, body binary").withColumn("chunk", F.monotonically_increasing_id())
    )
    total = chunks.agg(F.sum("words")).first()[0] or 0
    buckets = max(1, ceil(total / BUCKET_WORDS))
    bits = min(64, ceil(log2(max(2, total)) + log2(FALSE_ANCHORS)))
    held = chunks.select("chunk", "body")
    probes = map_arrow(held, partial(_probe_chunks, width, bits, buckets), _PACKETS)

    def window_answers(packets: pa.Table) -> pa.Table:
        return _shared(1, packets)

    def passage_answers(packets: pa.Table) -> pa.Table:
        return _shared(2, packets)

    def extend(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _extend(width, bits, buckets, chunk, answers)

    schema = plus(docs, "n_words long, n_removed long")
    names = schema.names

    def cleaned(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _cleaned(width, bits, buckets, names, chunk, answers)

    anchors = materialize(probes.groupBy("bucket").applyInArrow(window_answers, _BITS))
    passages = held.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInArrow(extend, _PACKETS)
    repeats = materialize(passages.groupBy("bucket").applyInArrow(passage_answers, _BITS))
    answers = anchors.union(repeats)
    return held.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cleaned, schema)
