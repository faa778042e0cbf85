"""The text operators applied to whole tables.

Every job takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.compression_bands import judge_compression
from keelson.llm.decontamination import build_index, find_passages
from keelson.llm.encoding import decode_tokens, encode_packed, encode_texts
from keelson.llm.language_id import fit_languages, identify_languages
from keelson.llm.lexical_search import build_search_index, search_documents
from keelson.llm.license_scan import scan_licenses
from keelson.llm.main_text import extract_main_text
from keelson.llm.near_duplicates import link_near_duplicates
from keelson.llm.repeated_passages import remove_repeated_passages
from keelson.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from keelson.llm.training_order import write_training_order
from keelson.llm.web_archives import read_archives, write_archives
from keelson.llm.whitening import whiten_embeddings

ORDER_KEY = 20_240_229


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _bucket(n: int) -> Column:
    """A fixed part of 0 to n - 1 for each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def vocabulary(path: str | None = None) -> bytes:
    """Content of a tokenizer file, by default the 50k byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_bytes()


def compression_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document and whether its compressibility is that of prose."""
    return judge_compression(_table(spark, tables, "documents"))


def training_order(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as token ids in shards of random order, and the slot of each sequence.

    The id of ``<|endoftext|>`` ends a document.
    """
    docs = _table(spark, tables, "documents")
    most = 2 * (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    return write_training_order(encode_packed(docs, vocabulary()), ORDER_KEY, sizes=docs.select("doc_id", most.alias("n_bytes")))


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(_bucket(3) == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    words = vocabulary()
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, words).drop("text"), words)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to packaged web archives and read back from them."""
    records = read_archives(write_archives(_table(spark, tables, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document; the smallest id of each stays."""
    return link_near_duplicates(_table(spark, tables, "documents"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, tables, "pages"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages inside every document."""
    found = find_passages(build_index(_table(spark, tables, "documents")), _table(spark, tables, "benchmark"), slop=2)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """The toxicity model learned from four fifths of the labelled documents."""
    return fit_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels").filter(_bucket(5) != 0))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_toxicity(_table(spark, tables, "documents").select("doc_id", "text"), toxicity_model(spark, tables))
    return scored.select(
        "doc_id",
        F.coalesce(_bucket(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or copied in every document."""
    found = scan_licenses(_table(spark, tables, "documents"))
    return found.withColumns({"base_labels": F.array_join("base_labels", ","), "labels": F.array_join("labels", ",")}).drop("spans")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the four leading principal directions, each with variance one."""
    return whiten_embeddings(_table(spark, tables, "embeddings"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item in words."""
    return search_documents(build_search_index(_table(spark, tables, "documents")), _table(spark, tables, "benchmark"))
