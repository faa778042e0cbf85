"""Ranked lexical search, exact, with posting lists in geometric blocks.

The index lies in segments of whole documents. A segment lists, for every term, the documents that hold it and how
often. To search, each list is cut into blocks of similar documents, and each block keeps the
greatest contribution of every term to any of its documents. The weighted sum of these maxima over the terms of a query bounds the score of
all documents in the block. Blocks are opened from the highest bound down, until no bound reaches the score of
the last result: what is skipped cannot be among the results.

Queries go to the segments in blocks of bounded size, so any number of them can be searched.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow, portions, values
from keelson.llm.stored import stored
from keelson.llm.text import word_hashes, words_of

SEGMENT_WORDS = 1_000_000
SEGMENT_DOCS = 8_000
# Terms of the queries that go to the segments together.
QUERY_TERMS = 200_000
# Terms whose contributions lie side by side in memory while a segment is searched.
SIDE_BY_SIDE = 1_000
CELLS = 8_000_000
BLOCK_DOCS = 64
# Contributions are below a million; block maxima are kept in one byte, rounded up to this unit.
UNIT = 4_096
SEGMENT = "n_docs long, n_words long, doc_ids binary, known binary, lengths binary, terms binary, counts binary, docs binary, times binary"
FOUND = "query int, doc_id long, score long"
_SKETCH = 32


def _segment(ids: list[int | None], found: list[np.ndarray], words: dict[bytes, int]) -> pa.RecordBatch:
    lengths = np.array([len(f) for f in found], np.int64)
    hashes = word_hashes(list(words))
    by_hash = np.argsort(hashes)
    rank = np.empty(len(hashes), np.int64)
    rank[by_hash] = np.arange(len(hashes))
    pairs = rank[np.concatenate(found)] * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    pairs, times = np.unique(pairs, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    parts = {
        "doc_ids": np.array([i or 0 for i in ids], np.int64),
        "known": np.array([i is not None for i in ids], bool),
        "lengths": lengths,
        "terms": hashes[by_hash],
        "counts": np.bincount(term, minlength=len(hashes)).astype(np.uint32),
        "docs": doc.astype(np.uint32),
        "times": times.astype(np.uint32),
    }
    sizes = {"n_docs": pa.array([int((lengths > 0).sum())]), "n_words": pa.array([int(lengths.sum())])}
    return pa.RecordBatch.from_pydict(sizes | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int | None] = []
    found: list[np.ndarray] = []
    words: dict[bytes, int] = defaultdict(count().__next__)
    size = 0
    for batch in batches:
        for rows in portions(batch):
            for i, text in zip(rows.column("doc_id").to_pylist(), values(rows), strict=True):
                ids.append(i)
                found.append(np.fromiter(map(words.__getitem__, words_of(text)), np.int32))
                size += len(found[-1])
                if size >= SEGMENT_WORDS or len(ids) == SEGMENT_DOCS:
                    yield _segment(ids, found, words)
                    ids, found, words, size = [], [], defaultdict(count().__next__), 0
    if ids:
        yield _segment(ids, found, words)


def build_search_index(docs: DataFrame) -> DataFrame:
    """Posting lists of ``docs`` (``doc_id``, ``text``), one row per segment, written to the shared folder."""
    return stored(map_arrow(docs.select("doc_id", "text"), _index, SEGMENT), "search-index")


class _Lists:
    """The posting lists of one segment."""

    def __init__(self, row: dict[str, bytes]):
        self.ids, self.known = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["known"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.terms, self.counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32)
        self.docs, self.times = np.frombuffer(row["docs"], np.uint32), np.frombuffer(row["times"], np.uint32)
        self.starts = np.cumsum(self.counts, dtype=np.int64) - self.counts

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term in the segment, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


def _frequencies(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lists = _Lists(row)
            at = lists.look_up(terms)
            held = np.flatnonzero(at >= 0)
            yield pa.RecordBatch.from_pydict({"term": pa.array(held), "n": pa.array(lists.counts[at[held]].astype(np.int64))})


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of some term hashes."""
    counts = map_arrow(index, partial(_frequencies, terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms), np.int64)
    for r in counts.collect():
        out[r["term"]] = r["n"]
    return out


@dataclass(frozen=True)
class _Query:
    number: int
    terms: np.ndarray
    weights: np.ndarray


class _Best:
    """The highest scores so far, equal ones by ascending document; documents without an id come last."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.known = np.empty(0, bool)

    @property
    def least(self) -> int:
        """A document needs this score to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        scores, ids, known = (np.concatenate(p) for p in ((self.scores, scores), (self.ids, ids), (self.known, known)))
        order = np.lexsort((ids, ~known, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids, self.known = scores[order], ids[order], known[order]


class _Blocks:
    """The posting lists of some terms for a range of documents.

    Lists longer than a block are cut into blocks of similar documents, each with its maxima. Shorter ones have none: a bound would cost as
    much as the scores themselves.
    """

    def __init__(self, lists: _Lists, at: np.ndarray, norms: np.ndarray, docs: range):
        self.range, self.lists = docs, lists
        self.given = np.zeros((len(docs), len(at)), np.int32)
        self.short: list[np.ndarray] = []
        for column, place in enumerate(at):
            span = slice(lists.starts[place], lists.starts[place] + lists.counts[place])
            held, times = lists.docs[span].astype(np.int64), lists.times[span].astype(np.int64)
            if len(docs) < len(lists.ids):
                inside = slice(*np.searchsorted(held, (docs.start, docs.stop)))
                held, times = held[inside], times[inside]
            self.short.append(held - docs.start)
            self.given[held - docs.start, column] = 10**9 * times // (1000 * times + 8 * norms[held])
        self.blocks: list[list[np.ndarray]] = [[] for _ in at]
        self.maxima: list[np.ndarray] = [np.empty((0, len(at)), np.uint8) for _ in at]
        long = [c for c, held in enumerate(self.short) if len(held) > BLOCK_DOCS]
        if long:
            self._cut(long)

    def _cut(self, long: list[int]) -> None:
        ceilings = (-(-self.given // UNIT)).astype(np.uint8)
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (ceilings.shape[1], _SKETCH)).astype(np.float32)
        sketch = ceilings.astype(np.float32) @ signs
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        for column in long:
            held, self.short[column] = self.short[column], np.empty(0, np.int64)
            nearest = (sketch[held] @ sketch[held[::BLOCK_DOCS]].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            edges = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.maxima[column] = np.maximum.reduceat(ceilings[held[order]], edges, axis=0)
            self.blocks[column] = np.split(held[order], edges[1:])

    def _open(self, docs: np.ndarray, columns: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        scores = self.given[np.ix_(docs, columns)].astype(np.int64) @ weights
        docs, scores = docs[scores >= best.least] + self.range.start, scores[scores >= best.least]
        best.add(scores, self.lists.ids[docs], self.lists.known[docs])

    def search(self, columns: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Add to ``best`` every document of the range that belongs there."""
        unseen = np.ones(len(self.range), bool)
        docs = np.unique(np.concatenate([self.short[c] for c in columns]))
        unseen[docs] = False
        self._open(docs, columns, weights, best)
        blocks = [block for c in columns for block in self.blocks[c]]
        bounds = np.concatenate([self.maxima[c][:, columns] for c in columns]).astype(np.int64) @ weights * UNIT
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, 1
        while at < len(order) and bounds[order[at]] >= best.least:
            opened = [blocks[i] for i in order[at : at + step] if bounds[i] >= best.least]
            docs = np.unique(np.concatenate(opened))
            docs = docs[unseen[docs]]
            unseen[docs] = False
            self._open(docs, columns, weights, best)
            at, step = at + step, step * 2


def _side_by_side(queries: list[_Query]) -> Iterator[list[_Query]]:
    """Queries in groups that together have few terms, or one query each."""
    group, terms = [], set()
    for query in queries:
        joined = terms | set(query.terms.tolist())
        if group and len(joined) > SIDE_BY_SIDE:
            yield group
            group, joined = [], set(query.terms.tolist())
        group.append(query)
        terms = joined
    if group:
        yield group


def _search(queries: list[_Query], k: int, n_docs: int, n_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = {query.number: _Best(k) for query in queries}
    groups = [(group, np.unique(np.concatenate([q.terms for q in group]))) for group in _side_by_side(queries)]
    for batch in batches:
        for row in batch.to_pylist():
            lists = _Lists(row)
            norms = 10 + 90 * lists.lengths * n_docs // n_words
            for group, terms in groups:
                at = lists.look_up(terms)
                terms, at = terms[at >= 0], at[at >= 0]
                if not len(terms):
                    continue
                held = [np.isin(query.terms, terms) for query in group]
                some = max(CELLS // len(terms), 1)
                for first in range(0, len(lists.ids), some):
                    blocks = _Blocks(lists, at, norms, range(first, min(first + some, len(lists.ids))))
                    for query, there in zip(group, held, strict=True):
                        if there.any():
                            blocks.search(np.searchsorted(terms, query.terms[there]), query.weights[there], best[query.number])
    for number, found in best.items():
        if len(found.ids):
            numbers = pa.array(np.full(len(found.ids), number, np.int32))
            yield pa.RecordBatch.from_arrays([numbers, pa.array(found.ids, mask=~found.known), pa.array(found.scores)], names=["query", "doc_id", "score"])


def _in_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Ids and distinct term hashes of the queries, some at a time."""
    block, size = [], 0
    for r in queries.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = np.unique(word_hashes(list(set(words_of(bytes(r["text"] or b""))))))
        block.append((r["item_id"], terms))
        size += len(terms)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of a search index that score highest for each query.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A term
    weighs ``floor(1000 ln((2N+2)/(2df+1)))`` for N documents with words, df of them with the term; a document gives it
    ``10^9 tf div (1000 tf + 8m)``, where tf is how often it holds the term and m is 10 plus 90 times its length over the mean length. The
    score sums weight times contribution over the distinct terms of the query.

    Returns ``item_id``, ``rank`` from 1, ``doc_id``, ``score``: equal scores by ascending ``doc_id``, documents without an id last. Only scores above 0
    count, so queries without words or matches have no rows, and null texts are never found. A repeated query row counts once;
    different texts under one ``item_id`` are ranked separately. Repeated document rows are documents of their own.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = totals[0] or 0, totals[1] or 0
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in _in_blocks(queries) if n_words else ():
        terms = np.unique(np.concatenate([t for _, t in block]))
        frequencies = document_frequencies(index, terms)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
        asked = [_Query(i, t, weights[np.searchsorted(terms, t)]) for i, (_, t) in enumerate(block)]
        found = map_arrow(index, partial(_search, asked, k, n_docs, n_words), FOUND)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id long")
        results.append(ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)
