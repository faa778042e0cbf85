"""Column expressions shared by the operators."""

from keelson.functions.expressions import (
    clean_lower,
    clean_upper,
    is_missing,
    known,
    nan_to_null,
    portable_hash,
    right_closed_code,
    title_token,
    truncate_int,
)

__all__ = [
    "clean_lower",
    "clean_upper",
    "is_missing",
    "known",
    "nan_to_null",
    "portable_hash",
    "right_closed_code",
    "title_token",
    "truncate_int",
]
