"""Licence notices in texts, found by voting on diagonals.

Every run of four words of a text is joined with the places where it stands in
the notices of ``license_texts``. A copy of a notice puts its hits on one
diagonal: the place in the text less the place in the notice is the same for
all. Words put in or left out move the rest of a copy to a neighbouring diagonal, so
diagonals close to each other are merged. What they cover together is then held against
the words between its ends and against the notice.

The notices are part of the library, so their table is small at any corpus size and is
broadcast; only hits and one row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.llm.arrow import map_arrow, portions, values
from keelson.llm.license_texts import NOTICES
from keelson.llm.text import window_hashes, word_hashes, words_of

# Phrases that name a licence, whatever stands around them.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
GRAM = 4
# Diagonals up to this far apart belong to one copy.
DRIFT = 3
# Share of a span's words, and of the notice's words, that must match.
SHARE = 0.8
# A passage of this many matching words is enough of a long notice.
ENOUGH = 30
# The hash under which a document itself goes through the join, so that none is lost.
_DOCUMENT = 0
_SCANNED = (
    "doc_id long, digest long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, grams array<long>"
)


def _phrase_starts(hashes: np.ndarray, phrase: str) -> np.ndarray:
    wanted = word_hashes(words_of(phrase.encode()))
    n = max(len(hashes) - len(wanted) + 1, 0)
    found = np.ones(n, bool)
    for k, h in enumerate(wanted):
        found &= hashes[k : k + n] == h
    return np.flatnonzero(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in portions(batch):
            out = {name: [] for name in ("digest", "n_words", "n_base", "first_word", "last_word", "base_labels")}
            grams = []
            for text in values(rows):
                hashes = word_hashes(words_of(text))
                starts = {label: _phrase_starts(hashes, phrase) for label, phrase in PHRASES.items()}
                places = np.concatenate(list(starts.values()))
                out["digest"].append(xxh3_64_intdigest(text or b"") - 2**63)
                out["n_words"].append(len(hashes))
                out["n_base"].append(len(places))
                out["first_word"].append(int(places.min()) if len(places) else None)
                out["last_word"].append(int(places.max()) if len(places) else None)
                out["base_labels"].append([label for label, found in starts.items() if len(found)])
                grams += [np.array([_DOCUMENT], np.uint64), window_hashes(hashes, GRAM)]
            offsets = np.cumsum([0, *map(len, grams)], dtype=np.int32)[::2]
            columns = [rows.column("doc_id")]
            columns += [pa.array(out[name], pa.int64()) for name in list(out)[:-1]]
            columns += [pa.array(out["base_labels"], pa.list_(pa.string()))]
            columns += [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(grams).view(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *out, "grams"])


def notice_places(spark: SparkSession) -> DataFrame:
    """Where each run of four words stands in the notices: ``gram``, ``notice``, ``label``, ``place``, ``notice_words``."""
    rows = [(_DOCUMENT, -1, None, 0, 0)]
    for notice, (label, text) in enumerate((label, text) for label, texts in NOTICES.items() for text in texts):
        hashes = word_hashes(words_of(text.encode()))
        rows += [(int(g), notice, label, at, len(hashes)) for at, g in enumerate(window_hashes(hashes, GRAM).view(np.int64))]
    return spark.createDataFrame(rows, "gram long, notice int, label string, place int, notice_words int")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or copied in every text.

    Reads ``doc_id`` and ``text``. Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Returns
    one row per document: ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word``: how many
    phrases of ``PHRASES`` stand in the text and where the first and the last start, counted from 0
    (null if there is none); ``base_labels``: their labels; ``labels``: these and the labels of the notices found;
    ``score``: the largest share of a notice found, 0 to 1; ``spans``: each passage found, with its label, first word,
    words and share.

    Null and empty texts have no words and no licence. Repeated rows stay, each with the same result.
    """
    scanned = map_arrow(docs.select("doc_id", "text"), _scan, _SCANNED)
    doc = F.struct(*[c for c in scanned.columns if c != "grams"]).alias("doc")
    votes = (
        scanned.select(doc, F.posexplode("grams").alias("at", "gram"))
        .join(F.broadcast(notice_places(docs.sparkSession)), "gram")
        .groupBy("doc", "notice", "label", "notice_words", (F.col("at") - 1 - F.col("place")).alias("diagonal"))
        .agg(F.collect_set(F.col("at") - 1).alias("starts"), F.count("*").alias("votes"))
    )
    along = Window.partitionBy("doc", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(False))
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("doc", "notice", "copy")
        .agg(
            F.first("label").alias("label"),
            F.first("notice_words").alias("notice_words"),
            F.flatten(F.collect_list("starts")).alias("starts"),
            F.max("votes").alias("votes"),
        )
    )
    words = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + GRAM - 1))))
    measured = merged.withColumns(
        {
            "matched": F.size(words),
            "first": F.array_min("starts"),
            "length": F.array_max("starts") + GRAM - F.array_min("starts"),
        }
    )
    enough = F.least(SHARE * F.col("notice_words"), F.lit(ENOUGH))
    verified = F.col("label").isNotNull() & (F.col("matched") >= SHARE * F.col("length")) & (F.col("matched") >= enough)
    share = F.least(F.col("matched") / F.nullif("notice_words", F.lit(0)), F.lit(1.0))
    span = F.struct("label", F.col("first").cast("long").alias("first_word"), F.col("length").cast("long").alias("n_words"), share.alias("share"))
    return (
        measured.groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.when(verified, span))).alias("spans"),
            F.max(F.when(F.col("notice") == -1, F.col("votes"))).alias("copies"),
        )
        .select(
            *[f"doc.{c}" for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
            F.array_sort("doc.base_labels").alias("base_labels"),
            F.array_sort(F.array_union("doc.base_labels", "spans.label")).alias("labels"),
            F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
            "spans",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
    )
