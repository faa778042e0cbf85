"""Benchmark passages in training texts, found through a positional inverted index.

The index lies in segments, as in a search engine: each covers some million words of
whole documents and lists, for every term, the positions where it stands.
Segments are written once and serve any number of test sets. A phrase is
looked up in all segments at once: its rarest term gives the first list of
possible starts, and each further term, from rare to frequent, leaves only
the starts that its own positions, moved by its place in the phrase, confirm.
No document text is read again, and frequent terms never open a list of their own.

Test items go to the segments in blocks of bounded size, so any number of
items can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow, values
from keelson.llm.text import word_hashes, words_of
from keelson.sources.store import materialize

SEGMENT_BYTES = 16 << 20
BLOCK_WORDS = 200_000
SEGMENT = "doc_ids binary, known binary, ends binary, terms binary, counts binary, positions binary"


def _segment(ids: list[int | None], texts: list[bytes | None]) -> pa.RecordBatch:
    found = [word_hashes(words_of(t)) for t in texts]
    hashes = np.concatenate(found)
    order = np.argsort(hashes, kind="stable").astype(np.uint32)
    hashes = hashes[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    parts = {
        "doc_ids": np.array([i or 0 for i in ids], np.int64),
        "known": np.array([i is not None for i in ids], bool),
        "ends": np.cumsum([len(f) for f in found], dtype=np.int64),
        "terms": hashes[first],
        "counts": np.diff(first, append=len(hashes)).astype(np.uint32),
        "positions": order,
    }
    return pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column("doc_id").to_pylist(), values(batch), strict=True):
            ids.append(i), texts.append(text)
            size += len(text or b"")
            if size >= SEGMENT_BYTES:
                yield _segment(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _segment(ids, texts)


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (``doc_id``, ``text``), one row per segment."""
    return map_arrow(docs.select("doc_id", "text"), _index, SEGMENT)


class _Segment:
    def __init__(self, row: dict[str, bytes]):
        self.ids, self.ends = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        self.known = np.frombuffer(row["known"], bool)
        self.terms, self.counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32)
        self.positions = np.frombuffer(row["positions"], np.uint32)
        self.starts = np.cumsum(self.counts, dtype=np.int64) - self.counts
        self.size = len(self.positions)
        self.begins = np.concatenate([[0], self.ends[:-1]])
        self.doc_of = np.repeat(np.arange(len(self.ids)), np.diff(self.ends, prepend=0))

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term in the index, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def postings(self, at: int) -> np.ndarray:
        return self.positions[self.starts[at] : self.starts[at] + self.counts[at]]

    def phrase(self, at: np.ndarray, rarest_first: np.ndarray) -> np.ndarray:
        """Starts of the exact phrase whose terms stand at ``at`` in the index."""
        first = rarest_first[0]
        starts = self.postings(at[first]).astype(np.int64) - first
        starts = starts[(starts >= 0) & (starts + len(at) <= self.size)]
        starts = starts[self.doc_of[starts] == self.doc_of[starts + len(at) - 1]] if len(starts) else starts
        for k in rarest_first[1:]:
            if not len(starts):
                break
            found = self.postings(at[k])
            aim = (starts + k).astype(np.uint32)
            place = np.minimum(np.searchsorted(found, aim), len(found) - 1)
            starts = starts[found[place] == aim]
        return starts

    def near(self, at: np.ndarray, slop: int) -> np.ndarray:
        """Documents where all terms of a phrase but at most one stand at most ``slop`` words from their places.

        One of any two terms stands there, so the postings of the two rarest give every possible start.
        """
        rarest_first = np.argsort(np.where(at < 0, 0, self.counts[at]), kind="stable")
        found = []
        for anchor in rarest_first[:2].tolist():
            if at[anchor] < 0:
                continue
            stands = self.postings(at[anchor])
            starts = (stands.astype(np.int64)[:, None] + np.arange(-slop - anchor, slop - anchor + 1)).ravel()
            docs = np.repeat(self.doc_of[stands], 2 * slop + 1)
            missed = np.zeros(len(starts), np.int64)
            for k in rarest_first.tolist():
                if k == anchor:
                    continue
                missed += 1 if at[k] < 0 else ~self._within(at[k], starts + k, docs, slop)
                left = missed < 2
                starts, docs, missed = starts[left], docs[left], missed[left]
                if not len(starts):
                    break
            found.append(docs)
        return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)

    def _within(self, at: int, aims: np.ndarray, docs: np.ndarray, slop: int) -> np.ndarray:
        """Whether a term stands at most ``slop`` words from each aim, in the document given for it."""
        stands = self.postings(at)
        low = np.maximum(aims - slop, self.begins[docs])
        next_one = np.searchsorted(stands, low.astype(np.uint32))
        high = np.minimum(aims + slop, self.ends[docs] - 1)
        return (next_one < len(stands)) & (stands[np.minimum(next_one, len(stands) - 1)] <= high)


def _search(items: list[tuple[int | None, np.ndarray]], width: int, slop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            segment = _Segment(row)
            hit = np.zeros(segment.size, bool)
            exact: dict[int, set[int | None]] = {}
            near: dict[int, set[int | None]] = {}
            for item, hashes in items:
                places, size = segment.look_up(hashes), min(width, len(hashes))
                frequency = segment.counts[places] if len(segment.counts) else places
                sums = np.concatenate([[0], np.cumsum(places < 0)])
                missing = sums[size:] - sums[: len(sums) - size]
                for i in np.flatnonzero(missing == 0).tolist():
                    starts = segment.phrase(places[i : i + size], np.argsort(frequency[i : i + size], kind="stable"))
                    if len(starts):
                        hit[(starts[:, None] + np.arange(size)).ravel()] = True
                        for d in np.unique(segment.doc_of[starts]).tolist():
                            exact.setdefault(d, set()).add(item)
                for i in np.flatnonzero(missing < 2).tolist() if slop and size == width else ():
                    for d in segment.near(places[i : i + size], slop).tolist():
                        near.setdefault(d, set()).add(item)
            found = sorted({*exact, *near})
            spans = [np.packbits(hit[segment.ends[d - 1] if d else 0 : segment.ends[d]]).tobytes() for d in found]
            lists = [[sorted(of.get(d, set()) - {None}) for d in found] for of in (exact, near)]
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([row["segment"]] * len(found), pa.int64()),
                    "place": pa.array(found, pa.int64()),
                    "hit": pa.array(spans, pa.binary()),
                    "items": pa.array(lists[0], pa.list_(pa.int64())),
                    "near_items": pa.array(lists[1], pa.list_(pa.int64())),
                }
            )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends, known = np.frombuffer(row["ends"], np.int64), np.frombuffer(row["known"], bool)
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([row["segment"]] * len(ends), pa.int64()),
                    "place": pa.array(np.arange(len(ends))),
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~known),
                    "n_words": pa.array(np.diff(ends, prepend=0)),
                }
            )


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hit words of a document over all blocks of test items."""
    for batch in batches:
        counts = [
            int(np.unpackbits(np.bitwise_or.reduce([np.frombuffer(h, np.uint8) for h in hits])).sum())
            for hits in batch.column("hits").to_pylist()
        ]
        rest = {c: batch.column(c) for c in ("segment", "place", "items", "near_items")}
        yield pa.RecordBatch.from_pydict(rest | {"n_hit": pa.array(counts, pa.int64())})


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Test items as term lists, in blocks of bounded size; items without words are left out."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        hashes = word_hashes(words_of((text or "").encode()))
        if len(hashes):
            if block and size + len(hashes) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((item, hashes))
            size += len(hashes)
    if block:
        yield block


def find_passages(index: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Where passages of ``benchmark`` (``item_id``, ``text``) stand in indexed documents.

    A passage is ``width`` consecutive words of an item, or a shorter item as a whole. Returns for
    each document ``doc_id``, ``n_words``, ``n_hit`` (its words inside any
    passage), ``items`` (ids of the items with a passage in it) and
    ``near_items``: with ``slop`` over 0, further items of ``width`` words or more with a passage of which
    all words but at most one stand in the document, each at most ``slop`` words from its place.
    Nulls have no words; an item without an id marks words but is not listed;
    repeated rows count once each as documents and once in all as items. An empty
    benchmark hits nothing.
    """
    stored = materialize(index.withColumn("segment", F.monotonically_increasing_id()))
    documents = map_arrow(stored.select("segment", "doc_ids", "known", "ends"), _documents, "segment long, place long, doc_id long, n_words long")
    schema = "segment long, place long, hit binary, items array<long>, near_items array<long>"
    matches = index.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        matches = matches.union(map_arrow(stored, partial(_search, block, width, slop), schema))
    per_document = matches.groupBy("segment", "place").agg(
        F.collect_list("hit").alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("near_items")).alias("near_items"),
    )
    united = map_arrow(per_document, _united, "segment long, place long, items array<long>, near_items array<long>, n_hit long")
    none = F.array().cast("array<long>")
    return documents.join(united, ["segment", "place"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_sort(F.array_except("near_items", "items")), none).alias("near_items"),
    )
