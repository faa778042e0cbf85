"""Quality rules on texts: word counts, repetition, and bands of compressibility.

Repetitive text compresses far better than prose, and encoded or random
characters far worse. The ratio of original to zstandard-compressed size is taken over the whole text
and over each chunk of fixed size, since junk inside a long document
hardly moves the whole ratio. What is normal depends on length, because a compressor
needs some text to learn from, so the limits are given for classes of size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from keelson.llm.arrow import map_arrow, values
from keelson.llm.text import covered

CHUNK_BYTES = 4096
# Up to so many bytes: least and greatest ratio of original to compressed size. Base64
# has 1.29 at 2 KB and 1.31 to 1.33 from 4 KB on. The lowest ratios of program messages in some
# 80 languages are 1.47 at 2 KB (Chinese), 1.76 at 4 KB (Polish) and 2.1 at 16 KB (Chinese).
BANDS = (
    (256, 0.75, 4.0),
    (1024, 1.05, 5.0),
    (2047, 1.25, 6.0),
    (CHUNK_BYTES - 1, 1.4, 6.0),
    (CHUNK_BYTES, 1.6, 6.0),
    (16384, 1.7, 7.0),
    (float("inf"), 1.75, 8.0),
)
# Of a text's chunks, at most this share may lie outside their band.
BAD_CHUNKS = 0.25
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
_WHITE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_outside double"
)


def outside(size: int, ratio: float) -> bool:
    low, high = next(band[1:] for band in BANDS if size <= band[0])
    return not low <= ratio <= high


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    return int(covered(np.fromiter((times[w] > 1 for w in windows), np.int64, len(windows)), 3).sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), values(batch), strict=True):
            text = text or b""
            words = text.split()
            letters = len(text.translate(None, _WHITE + bytes(range(128, 192))))
            lines = [line for line in text.split(b"\n") if line.strip()]
            repeats = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
            ratio = len(text) / len(press(text)) if text else 0.0
            # A last piece of less than a chunk is judged with the whole text only.
            chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
            share = sum(outside(len(c), len(c) / len(press(c))) for c in chunks) / len(chunks) if chunks else 0.0
            kept = not failed and not outside(len(text), ratio) and share <= BAD_CHUNKS
            symbols = len(text) - len(text.translate(None, _SYMBOLS))
            rows.append((doc_id, len(words), letters, symbols, len(lines) - len(set(lines)), repeats, failed, kept, ratio, share))
        kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] * 2
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def judge_compression(docs: DataFrame) -> DataFrame:
    """Word, repetition and compression measures of each text, and whether to keep it.

    Looks at ``doc_id`` and ``text``; see ``SCHEMA`` for the result, one row
    per input row. ``base_failed`` marks texts of under 50 words, or with over half of their words
    in repeated three-word windows. ``kept`` also needs the ratio of the whole
    text to lie in the band of its size, and at most a quarter of its chunks to lie
    outside theirs. A null text counts as empty and fails.
    """
    return map_arrow(docs.select("doc_id", "text"), _measure, SCHEMA)
