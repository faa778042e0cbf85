"""Words and hashes shared by the text operators.

Texts travel as UTF-8 bytes. ``bytes.split()`` without an argument cuts at
exactly the six characters space and U+0009..U+000D, which is the definition
of a word here. Every word becomes a 64-bit hash; a run of words becomes a
polynomial of its word hashes, so equal runs have equal values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.session import ship_package

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
# Letters and digits stay, A-Z lower-cased; every other ASCII character
# separates words; all bytes of non-ASCII characters belong to words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes."""
    return F.col(column).cast("binary").alias(column)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, by their first position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, width):
        out *= _BASE
        out += hashes[j : j + n]
    return mix(out)


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a marked window; ``starts`` marks windows by first word."""
    n = len(starts) + width - 1
    edges = np.zeros(n + 1, np.int64)
    edges[: len(starts)] += starts
    edges[width : width + len(starts)] -= starts
    return np.cumsum(edges[:n]) > 0
