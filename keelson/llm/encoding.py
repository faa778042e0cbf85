"""Encoding texts to token ids with reuse of content-defined chunks.

A rolling hash over the last eight bytes decides where a text is cut, so a passage
gives the same chunks in whatever document and at whatever place it stands. A
chunk is encoded once and its ids are kept for the next document that holds it, over
all tasks that a worker process runs.

Ids of separate chunks don't simply add up: a word may span the cut. Each join is
repaired: the text from the last place before the cut where every encoding must start anew
to the first such place after it is encoded again. If a chunk has no such place,
the repair goes on into the next one until both ends agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.arrow import map_arrow, plus, portions, values, with_columns
from keelson.llm.tokenizer import SAFE_CUT, Tokenizer

END_OF_TEXT = "<|endoftext|>"
MEAN_CHUNK_BYTES = 512
# Ids kept by one worker, some 100 MB with their texts.
REMEMBERED_IDS = 16_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_cuts(data: bytes) -> np.ndarray:
    """Byte offsets where a UTF-8 text is cut, by what stands before them."""
    rolled = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):
        if len(rolled) <= shift:
            return np.empty(0, np.int64)
        rolled = (rolled[:-shift] << np.uint64(8 * shift)) | rolled[shift:]
    cuts = np.flatnonzero((rolled * _FACTOR) >> np.uint64(40) < 2**24 // MEAN_CHUNK_BYTES) + 8
    cuts = cuts[cuts < len(data)]
    return cuts[np.frombuffer(data, np.uint8)[cuts] & 0xC0 != 0x80]


class ChunkEncoder:
    """Encodes texts, remembering the chunks of earlier ones."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer(vocabulary)
        self._known: dict[bytes, tuple[str, np.ndarray | None, str]] = {}
        self._held = 0

    def _chunk(self, data: bytes) -> tuple[str, np.ndarray | None, str]:
        """What stands before the first safe place, the ids between first and last, and the rest."""
        found = self._known.get(data)
        if found is None:
            text = data.decode()
            first = SAFE_CUT.search(text)
            if first is None:
                found = text, None, ""
            else:
                last = text.rindex(" ")
                while not SAFE_CUT.match(text, last):
                    last = text.rindex(" ", 0, last)
                found = text[: first.start()], self.tokenizer.encode(text[first.start() : last]), text[last:]
            self._held += len(data)
            if self._held > REMEMBERED_IDS:
                self._known.clear()
                self._held = len(data)
            self._known[data] = found
        return found

    def _plain(self, text: str) -> list[np.ndarray]:
        data = text.encode()
        edges = [0, *chunk_cuts(data).tolist(), len(data)]
        out, open_end = [], ""
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            head, ids, tail = self._chunk(data[a:b])
            open_end += head
            if ids is not None:
                out += [self.tokenizer.encode(open_end), ids]
                open_end = tail
        return [*out, self.tokenizer.encode(open_end)]

    def encode(self, text: str) -> np.ndarray:
        out = self.tokenizer.encode_parts(text, self._plain)
        return np.concatenate(out) if out else np.empty(0, np.uint32)


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> ChunkEncoder:
    """The encoder of this process, with the chunks that it knows from earlier tasks."""
    return ChunkEncoder(vocabulary)


def _encode(vocabulary: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    for batch in batches:
        for rows in portions(batch):
            ids = [encoder.encode((t or b"").decode()) for t in values(rows)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield with_columns(rows, tokens=pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).view(np.int32))))


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with the ids of ``text`` in the new column ``tokens``.

    The ids are those of the whole text under the byte-level BPE vocabulary
    (the content of its ``tokenizer.json``), literal special tokens included.
    Null and empty texts have no ids. Every row is encoded on its own merits;
    repeated rows get equal ids.
    """
    return map_arrow(docs, partial(_encode, vocabulary), plus(docs, "tokens array<int>"))


def _encode_packed(vocabulary: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(vocabulary)
    end = [tokenizer.special[END_OF_TEXT]]
    for batch in batches:
        for rows in portions(batch):
            packed = [np.concatenate([*tokenizer.encode_parts((t or b"").decode()), end]).astype("<u2").tobytes() for t in values(rows)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "tokens"])


def encode_packed(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and, as little-endian integers of two bytes in ``tokens``, the ids of ``text`` and of the end of a text.

    The ids are those of ``encode_texts``. A text has at most one id for each of its bytes.
    """
    if max(Tokenizer(vocabulary).bytes_of) >= 2**16 - 1:
        raise ValueError("the vocabulary has ids that don't fit into two bytes")
    return map_arrow(docs.select("doc_id", "text"), partial(_encode_packed, vocabulary), "doc_id long, tokens binary")


def _decode(vocabulary: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = _encoder(vocabulary).tokenizer.decode
    for batch in batches:
        for rows in portions(batch):
            yield with_columns(rows, decoded=pa.array([decode(ids or ()) for ids in rows.column("tokens").to_pylist()], pa.string()))


def decode_tokens(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the text of ``tokens`` in the new column ``decoded``; null ids give an empty text."""
    return map_arrow(encoded, partial(_decode, vocabulary), plus(encoded, "decoded string"))
