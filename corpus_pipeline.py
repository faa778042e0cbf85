"""Preparing a text corpus for training, stage by stage.

``STAGES`` holds the stages in order. Each takes the session, the documents that the stage before kept, and
the folder of the input tables, and returns a DataFrame; all but the last return documents again, with all
their columns. ``run`` applies them to the ``documents`` table and writes each
result as Parquet, from which the next stage reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.arrow import pack, unpack
from keelson.llm.decontamination import build_index, find_passages
from keelson.llm.encoding import encode_texts
from keelson.llm.jobs import toxicity_model, vocabulary
from keelson.llm.near_duplicates import link_near_duplicates
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.llm.toxicity import score_toxicity
from keelson.sources.store import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents more likely toxic than not."""
    scored = score_toxicity(pack(docs), toxicity_model(spark, tables))
    return unpack(scored.filter("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that share this id one stays; documents without an id stay.
    """
    losers = link_near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    left = docs.join(losers, "doc_id", "left_anti")
    return left.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(left.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages that occur again out of the texts; texts of which nothing is left go.

    ``n_chars``, where the documents have it, follows the new texts.
    """
    cleaned = remove_repeated_passages(pack(docs))
    left = unpack(cleaned.filter("n_removed = 0 or n_removed < n_words"), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark.

    Texts go by their hash here, so documents without an id are found too.
    """
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    by_text = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_passages(build_index(by_text), benchmark).filter("n_hit > 0").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == F.col("leak"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary())
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
