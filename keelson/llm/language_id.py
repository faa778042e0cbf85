"""Language identification by sparse logistic regression on character n-grams.

A text becomes the counts of its one- to three-letter sequences, damped by a logarithm, weighted by
inverse document frequency and scaled to length one. One weight vector per
language is trained with follow-the-regularised-leader, whose absolute and squared
penalties leave most weights at zero, and the resulting odds are calibrated by a
temperature on texts kept back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import map_batches

FEATURE_BITS = 15
# The fit takes about so many texts of each language, chosen by hash.
TEXTS_PER_LANGUAGE = 1_000
EPOCHS, RATE, SMOOTHING, ABSOLUTE, SQUARED = 4, 0.5, 1.0, 0.02, 0.05
KEPT_BACK = 0.2
# Letters of a very long text are counted in slices of this length.
SLICE = 1 << 20
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs; None for a text without a letter.

    Letters are lower-cased and everything between them counts as one space.
    """
    total, text = None, text or ""
    for at in range(0, len(text), SLICE):
        points = np.frombuffer(text[at : at + SLICE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        points = np.where(letter, points, 32)[keep]
        total = np.zeros(1 << FEATURE_BITS, np.int64) if total is None else total
        hashed = np.zeros(len(points), np.uint32)
        for n, factor in enumerate(_FACTORS):
            if len(points) <= n:
                break
            hashed = (hashed[: len(points) - n] + points[n:]) * factor
            hashed ^= hashed >> np.uint32(15)
            total += np.bincount(hashed >> np.uint32(32 - FEATURE_BITS), minlength=1 << FEATURE_BITS)
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _features(counts, self.idf)

    def odds(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[at]


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / max(np.linalg.norm(x), 1e-12)


def _chances(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts = gram_counts(text)
            if counts is not None:
                seen += counts > 0
    at = np.flatnonzero(seen)
    yield pd.DataFrame({"feature": at, "texts": seen[at]})


def _sample_features(idf: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for order, lang, text in zip(batch["order"], batch["lang"], batch["text"], strict=True):
            counts = gram_counts(text)
            if counts is not None:
                at, x = _features(counts, idf)
                rows.append((order, lang, at.astype(np.int32).tobytes(), x.astype(np.float32).tobytes()))
        yield pd.DataFrame(rows, columns=["order", "lang", "at", "x"])


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray) -> LanguageModel:
    """Fit on (language, feature places, feature values) in the given order."""
    languages = sorted({r[0] for r in rows})
    back = rows[: int(len(rows) * KEPT_BACK)] if len(rows) >= 20 else []
    pull, squares = (np.zeros((1 << FEATURE_BITS, len(languages))) for _ in range(2))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * ABSOLUTE - z
        return np.where(np.abs(z) > ABSOLUTE, shrunk / ((SMOOTHING + np.sqrt(n)) / RATE + SQUARED), 0.0)

    for _ in range(EPOCHS):
        for lang, at, x in rows[len(back) :]:
            z, n = pull[at], squares[at]
            w = weights(z, n)
            error = _chances(x @ w)
            error[languages.index(lang)] -= 1
            step = x[:, None] * error
            more = n + step**2
            pull[at] = z + step - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            squares[at] = more
    model = LanguageModel(languages, idf, weights(pull, squares))
    if back:
        odds = np.stack([model.odds(at, x) for _, at, x in back])
        right = [languages.index(r[0]) for r in back]
        grid = np.geomspace(0.05, 10, 120)
        losses = [-np.log(_chances(odds / t)[np.arange(len(back)), right] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(losses))])
    return model


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language are not used.

    Document frequencies cover all rows. The weights are fitted on about
    ``TEXTS_PER_LANGUAGE`` texts of each language, or all where there are fewer.
    """
    rows = labelled.select("text", "lang").filter("lang is not null and text is not null")
    per_lang = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    idf = np.zeros(1 << FEATURE_BITS)
    frequency = map_batches(rows.select("text"), _document_frequency, "feature int, texts long")
    for r in frequency.groupBy("feature").agg(F.sum("texts").alias("texts")).collect():
        idf[r["feature"]] = np.log((1 + sum(per_lang.values())) / (1 + r["texts"])) + 1
    order = F.xxhash64("text", F.lit(11))
    share = F.lit(0.0)
    for lang, n in per_lang.items():
        share = F.when(F.col("lang") == lang, min(1.0, TEXTS_PER_LANGUAGE / n)).otherwise(share)
    sample = rows.withColumn("order", order).filter(F.col("order") / 2.0**64 + 0.5 <= share)
    found = map_batches(sample, partial(_sample_features, idf), "order long, lang string, at binary, x binary").collect()
    examples = [
        (r["lang"], np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32).astype(float))
        for r in sorted(found, key=lambda r: (r["order"], r["lang"]))
    ]
    return train(examples, idf)


def _predict(model: LanguageModel, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        said, scores = [], []
        for text in batch["text"]:
            counts = gram_counts(text) if model.languages else None
            if counts is None:
                said.append("und"), scores.append(0.0)
                continue
            chances = _chances(model.odds(*model.features(counts)) / model.temperature)
            best = int(chances.argmax())
            said.append(model.languages[best]), scores.append(float(chances[best]))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": said, "score": scores})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each ``text``: ``doc_id``, ``lang_pred`` and its calibrated chance ``score``.

    Null texts, texts without a letter, and every text under a model that has seen no
    language, give ``und`` with score 0. Rows are judged one by one.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_predict, model), "doc_id long, lang_pred string, score double")
