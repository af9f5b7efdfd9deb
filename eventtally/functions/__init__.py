"""Column expressions shared by the jobs."""

from eventtally.functions.amounts import (
    STRICT_INTEGER,
    double_or_fail,
    exact_sum,
    is_strict_long,
    strict_long,
    strict_long_or_fail,
)
from eventtally.functions.keys import fold_text, folded_key
from eventtally.functions.tokens import (
    ASCII_SEPARATOR,
    DEFAULT_STOP_WORDS,
    UNICODE_WORD,
    ascii_tokens,
    tokens_from_parts,
    unicode_words,
    with_ascii_tokens,
)

__all__ = [
    "ASCII_SEPARATOR",
    "DEFAULT_STOP_WORDS",
    "STRICT_INTEGER",
    "UNICODE_WORD",
    "ascii_tokens",
    "double_or_fail",
    "exact_sum",
    "fold_text",
    "folded_key",
    "is_strict_long",
    "strict_long",
    "strict_long_or_fail",
    "tokens_from_parts",
    "unicode_words",
    "with_ascii_tokens",
]
