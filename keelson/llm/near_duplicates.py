"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of word shingles and 125 minima of that set.
   Texts with the same set collapse into one class at once.
2. Five minima make a band; classes that agree on any of the 25 bands meet in
   a bucket. At a similarity of 0.85 two classes miss every bucket once in two
   million pairs.
3. Inside a bucket classes stand in the order of further minima, which puts the
   most similar side by side, and each is paired with its nearest predecessors. A
   bucket of any size so gives a number of pairs in proportion to its size.
4. Only the low four bits of each minimum are kept as the signature. Equal
   lanes, counted with bit operations and corrected for lanes that agree by
   chance, estimate the similarity; pairs well below the threshold go.
5. The rest are confirmed on the full shingle sets.
6. Buckets that still hold classes of different components are paired again
   in further orders.
7. What is then still apart is compared in full: all classes of a bucket outside
   its largest component with all its classes, block by block. Signatures of 256 minima tell
   which pairs are likely, and the task that finds one checks it on the shingle sets at once. It remembers
   what it linked, so it passes on no more links than join components, however many pairs were tested.
   A pair that shares several buckets is tested in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from keelson.llm.arrow import map_arrow
from keelson.llm.components import compact, connected_components
from keelson.llm.text import map_batches, mix, text_bytes, window_hashes, word_hashes
from keelson.sources.store import materialize

BANDS, BAND_ROWS, LANE_BITS = 25, 5, 4
MINIMA = BANDS * BAND_ROWS
# How far to look to either side, and how many partners to take there.
REACH, PARTNERS = 10, 3
# How far an estimate may fall below the threshold before a pair is given up:
# five standard errors of 125 lanes.
MARGIN = 0.18
# How often buckets are paired by neighbours, each time in another order.
ORDERS = 2
# Minima where buckets are compared in full, and what their estimate may fall
# short by: over three standard errors.
FULL_MINIMA, FULL_MARGIN = 256, 0.08
_rng = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = _rng.integers(0, 2**32, FULL_MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, FULL_MINIMA, dtype=np.uint64).astype(np.uint32)
_BLOCK = 2048
# Classes to a block where the rest of a bucket is compared in full, and bytes of their compressed texts.
COMPARED, COMPARED_BYTES = 512, 4 << 20


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z lower-cased.

    A text with fewer words than ``width`` is one shingle; one without words
    has none.
    """
    words = (text or b"").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` hundredths of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both) > 0


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The least value of a set under each of ``count`` hash functions."""
    values, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(values), _BLOCK):
        hashed = np.multiply.outer(_FACTORS[:count], values[at : at + _BLOCK])
        hashed += _OFFSETS[:count, None]
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def pack_lanes(bits: np.ndarray) -> np.ndarray:
    """The low bits of each value side by side, 16 values to an integer."""
    padded = np.zeros(-(-len(bits) // 16) * 16, np.uint64)
    padded[: len(bits)] = bits & np.uint64(2**LANE_BITS - 1)
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(LANE_BITS)
    return (padded.reshape(-1, 16) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64)


def _signatures(width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, digests, bands, tails, lanes = [], [], [], [], []
        for text in batch["text"]:
            found = shingle_set(text, width)
            sizes.append(len(found))
            if not len(found):
                digests.append(None), bands.append(None), tails.append(None), lanes.append(None)
                continue
            low = minima(found)
            bits = mix(low.astype(np.uint64))
            digests.append(xxh3_128_digest(found.tobytes()))
            bands.append([xxh3_64_intdigest(low[i * BAND_ROWS : (i + 1) * BAND_ROWS].tobytes(), i) - 2**63 for i in range(BANDS)])
            following = np.roll((bits >> np.uint64(40)) & np.uint64(4095), -BAND_ROWS).reshape(BANDS, BAND_ROWS)
            tails.append(following @ (np.uint64(4096) ** np.arange(BAND_ROWS, dtype=np.uint64)))
            lanes.append(pack_lanes(bits))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "bands": bands, "tails": tails, "lanes": lanes})


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures, corrected for chance agreement."""
    differing = F.lit(0)
    for i in range(8):
        x = a[i].bitwiseXOR(b[i])
        for shift in (2, 1):  # any differing bit of a lane ends in its lowest
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0**-LANE_BITS
    return (1 - differing / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _pack_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "text": [zstandard.compress(t, 3) for t in batch["text"]]})


def _confirmed(percent: int, width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep, last, b = [], None, None
        for left, text, right in zip(batch["text_a"], batch["text_b"], batch["b"], strict=True):
            if right != last:
                b, last = shingle_set(zstandard.decompress(text), width), right
            keep.append(similar(shingle_set(zstandard.decompress(left), width), b, percent))
        yield batch.loc[keep, ["a", "b"]]


def _pairs(crowded: DataFrame, turn: int, percent: int) -> DataFrame:
    """Likely links among near neighbours inside buckets, in one of several orders."""
    cut = 12 * turn
    order = F.shiftrightunsigned("tail", cut).bitwiseOR(F.shiftleft(F.col("tail").bitwiseAND(F.lit(2**cut - 1)), 60 - cut))
    around = Window.partitionBy("band").orderBy("order", "node").rowsBetween(-REACH, REACH)

    def possible(other: Column) -> Column:
        sizes_fit = 100 * F.least("size", other["size"]) >= percent * F.greatest("size", other["size"])
        return (other["component"] != F.col("component")) & sizes_fit

    def rated(other: Column) -> Column:
        return F.struct(estimated_similarity(F.col("lanes"), other["lanes"]).alias("estimate"), other["node"].alias("node"))

    members = F.collect_list(F.struct("node", "component", "size", "lanes")).over(around)
    paired = crowded.withColumn("order", order).withColumn("around", members)
    best = F.slice(F.sort_array(F.transform(F.filter("around", possible), rated), asc=False), 1, PARTNERS)
    others = F.transform(F.filter(best, lambda x: x["estimate"] >= percent / 100 - MARGIN), lambda x: x["node"])
    return paired.select("node", F.explode(others).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    )


def _full_signatures(width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = (shingle_set(zstandard.decompress(t), width) for t in batch["text"])
        yield batch.assign(lanes=[pack_lanes(mix(minima(s, FULL_MINIMA).astype(np.uint64))) for s in sets])


class _Block:
    """Some classes of a bucket. ``group`` says which are connected so far."""

    def __init__(self, rows: pa.StructArray, width: int):
        self.node, self.group, self.size = (rows.field(c).to_numpy() for c in ("node", "component", "size"))
        self.lanes, self.bands = (rows.field(c).flatten().to_numpy().reshape(len(rows), -1) for c in ("lanes", "bands"))
        self.inside, self.group = self.group, self.group.copy()
        self.texts, self.width, self.sets = rows.field("text"), width, {}

    def shingles(self, i: int) -> np.ndarray:
        if i not in self.sets:
            self.sets[i] = shingle_set(zstandard.decompress(self.texts[i].as_py()), self.width)
        return self.sets[i]


def _joining_links(percent: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of two blocks that join components."""
    most_differing = FULL_MINIMA * (1 - 2.0**-LANE_BITS) * (1 - percent / 100 + FULL_MARGIN)
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            band, largest = batch.column("band")[i].as_py(), batch.column("largest")[i].as_py()
            rest, members = (_Block(batch.column(c)[i].values, width) for c in ("rest", "members"))
            for one in range(len(rest.node)):
                near = (members.group != rest.group[one]) & (100 * np.minimum(members.size, rest.size[one]) >= percent * np.maximum(members.size, rest.size[one]))
                # Two classes of the rest meet twice; the one with the smaller node sees to it.
                near = np.flatnonzero(near & ((members.inside == largest) | (members.node > rest.node[one])))
                x = members.lanes[near] ^ rest.lanes[one]
                x |= (x >> 2) & 0x3333333333333333
                x |= x >> 1
                differing = np.bitwise_count(x & 0x1111111111111111).sum(axis=1)
                likely = differing <= most_differing
                near, differing = near[likely], differing[likely]
                shared = members.bands[near] == rest.bands[one]
                here = members.bands[near, shared.argmax(axis=1)] == band
                for other in near[here][np.argsort(differing[here], kind="stable")].tolist():
                    old, new = members.group[other], rest.group[one]
                    if old != new and similar(rest.shingles(one), members.shingles(other), percent):
                        found.append(sorted((int(rest.node[one]), int(members.node[other]))))
                        for block in (rest, members):
                            block.group[block.group == old] = new
        yield pa.RecordBatch.from_pydict({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})


def _of_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Classes in buckets of several components, with the blocks to cut the bucket into and its largest component."""
    parts = labelled.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    order = F.struct("n", "component")

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / COMPARED, size / COMPARED_BYTES, F.lit(1)))

    mixed = parts.groupBy("band").agg(
        F.max_by("component", order).alias("largest"),
        blocks(F.sum("n"), F.sum("bytes")).alias("blocks"),
        blocks(F.sum("n") - F.max("n"), F.sum("bytes") - F.max_by("bytes", order)).alias("rest_blocks"),
        F.count("*").alias("parts"),
    )
    return labelled.join(mixed.filter("parts > 1").drop("parts"), "band")


def _links_of_mixed_buckets(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that join the components still apart in mixed buckets."""

    def blocks(rows: DataFrame, count: str, name: str) -> DataFrame:
        row = F.struct("node", "component", "size", "lanes", "bands", "text")
        return rows.groupBy("band", "largest", F.pmod(F.xxhash64("node"), count).alias("block")).agg(F.collect_list(row).alias(name)).drop("block")

    rest = blocks(members.filter("component <> largest"), "rest_blocks", "rest")
    pairs = rest.join(blocks(members, "blocks", "members").drop("largest"), "band")
    return map_arrow(pairs, partial(_joining_links, percent, width), "a long, b long")


def link_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Near-duplicate components of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest linked id, over
    any number of links) and ``kept``. Texts that are null or have no word link
    with nothing; equal rows share a component; rows without an id have none
    and are kept. Other columns of ``docs`` are not looked at.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select("doc_id", text_bytes())
    rows = materialize(
        map_batches(
            texts,
            partial(_signatures, width),
            "doc_id long, n_shingles long, digest binary, bands array<long>, tails array<long>, lanes array<long>",
        )
    )
    classes = materialize(
        rows.filter("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "tails", "lanes")])
    )
    banded = classes.select(
        "node", F.col("n_shingles").alias("size"), F.explode(F.arrays_zip("bands", "tails")).alias("at")
    ).select("node", "size", F.col("at.bands").alias("band"), F.col("at.tails").alias("tail"))
    shared = banded.withColumn("members", F.count("*").over(Window.partitionBy("band"))).filter("members > 1")
    crowded = materialize(shared.drop("members").join(classes.select("node", "lanes"), "node"))
    met = crowded.select("node").distinct()
    packed = map_batches(texts.filter("doc_id is not null and text is not null"), _pack_texts, "node long, text binary")
    candidates = materialize(packed.join(met, "node", "left_semi"))
    links = tried = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "node long, component long")

    def labelled(of: DataFrame) -> DataFrame:
        return of.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        nonlocal tried
        fresh = compact(pairs.distinct().join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(fresh)
        with_texts = fresh.join(candidates.toDF("a", "text_a"), "a").join(candidates.toDF("b", "text_b"), "b")
        return compact(map_batches(with_texts, partial(_confirmed, percent, width), "a long, b long"))

    for turn in range(ORDERS):
        links = links.union(confirmed(_pairs(labelled(crowded), turn, percent)))
        components = connected_components(links)
    sizes = candidates.select("node", F.length("text").alias("bytes"))
    apart = compact(_of_mixed_buckets(labelled(crowded.select("band", "node", "size").join(sizes, "node"))))
    signed = map_batches(
        candidates.join(apart.select("node").distinct(), "node", "left_semi"),
        partial(_full_signatures, width),
        "node long, text binary, lanes array<long>",
    )
    described = compact(signed.join(classes.select("node", "bands"), "node"))
    found = compact(_links_of_mixed_buckets(apart.join(described, "node"), percent, width))
    if not found.isEmpty():
        components = connected_components(links.union(found))
    of_class = classes.select("digest", "node").join(components, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return rows.join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
