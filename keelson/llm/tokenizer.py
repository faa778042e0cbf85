"""Byte-level BPE ids from a public vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

import numpy as np
import tiktoken

# How a byte-level BPE vocabulary cuts text into pieces before merging bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two characters that are no white space always starts a
# piece, whatever stands before or after, so texts may be cut there freely.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# White space in runs so long that the regular expression above would give up on them.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_letters() -> dict[str, int]:
    """Letters by which vocabulary files write bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Encodes and decodes with a vocabulary file of byte-level BPE (``tokenizer.json``).

    ``vocabulary`` is the file's content. Literal special tokens in a text become their
    own ids.
    """

    def __init__(self, vocabulary: bytes):
        described = json.loads(vocabulary)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in described["model"]["vocab"].items()
            if token not in self.special
        }
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that holds no special token.

        A run of white space is one piece, less its last character if more text follows. Very long
        runs are taken out here and merged directly.
        """
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self._bpe.encode_ordinary(text[at : run.start()])
            ids += self._bpe._encode_single_piece(text[run.start() : stop])
            at = stop
        return np.array(ids + self._bpe.encode_ordinary(text[at:] if at else text), np.uint32)

    def parts(self, text: str) -> list[str]:
        """A text cut around special tokens; these have the odd places."""
        return self._specials.split(text) if self._specials else [text]

    def encode_parts(self, text: str, plain: Callable[[str], list[np.ndarray]] | None = None) -> list[np.ndarray]:
        """Ids of any text, in pieces; ``plain`` encodes what holds no special token."""
        plain = plain or (lambda part: [self.encode(part)])
        out = []
        for i, part in enumerate(self.parts(text)):
            out += [np.array([self.special[part]], np.uint32)] if i % 2 else plain(part) if part else []
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
