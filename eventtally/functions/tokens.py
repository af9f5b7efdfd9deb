"""Splitting lines into words, as column expressions.

Two tokenizers:

* :func:`ascii_tokens` follows Java's ``Pattern.split`` word count: lower-case the
  line by the full Unicode mapping, then split on runs of characters other
  than ASCII letters, digits and underscore.  A leading separator yields an
  empty first token, trailing separators yield none, an empty line yields one
  empty token and a non-empty line of separators only yields none.
* :func:`unicode_words` takes the maximal runs of Unicode letters, marks,
  numbers and underscore, so Cyrillic and accented words survive.

Both stay inside the JVM (``lower``, ``regexp_replace``, ``split``,
``regexp_extract_all``), so they run in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One separator run: anything but an ASCII letter, digit or underscore.
ASCII_SEPARATOR = "[^A-Za-z0-9_]+"
# One word: a run of Unicode letters, marks, numbers or underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"
# Stop words the word count drops by default.
DEFAULT_STOP_WORDS = ("the",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_from_parts(lowered: Column | str, parts: Column | str) -> Column:
    """Java's split result from a lower-cased line and its ``split(..., -1)``.

    ``split`` with limit -1 keeps every empty piece; Java's split then drops
    trailing empty strings.  With runs as separators the only empty pieces
    are a leading one and a trailing one, so dropping the trailing one is
    enough, except for a line of separators only (``["", ""]``), which yields
    nothing.  An empty line is one empty token (Spark's split gives none).
    No regex anchored at the end is used: on a long run of separators (a
    Cyrillic line is one) ``find()`` would retry the run from every position.
    """
    low, arr = _col(lowered), _col(parts)
    n = F.size(arr)
    return (F.when(low.isNull(), F.lit(None).cast("array<string>"))
            .when(low == "", F.array(F.lit("")))
            .when(F.element_at(arr, -1) != F.lit(""), arr)
            .when((n == 2) & (F.element_at(arr, 1) == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.slice(arr, F.lit(1), n - 1)))


def ascii_tokens(line: Column | str) -> Column:
    """Tokens of a line as Java's ``Pattern.split`` gives them; null for null.

    A single column expression; :func:`with_ascii_tokens` computes the same
    with the split evaluated once per line, for large inputs.
    """
    lowered = F.lower(_col(line))
    return tokens_from_parts(lowered, F.split(lowered, ASCII_SEPARATOR, -1))


def with_ascii_tokens(df: DataFrame, line: str, out: str) -> DataFrame:
    """Add column ``out`` with the tokens of ``line``, splitting each line once.

    The lower-cased line and its pieces are separate projections; Catalyst
    keeps them apart because they are used more than once, so neither
    ``lower`` nor ``split`` runs again for each use.
    """
    low, parts = f"__{out}_lower", f"__{out}_parts"
    return (df.withColumn(low, F.lower(F.col(line)))
            .withColumn(parts, F.split(F.col(low), ASCII_SEPARATOR, -1))
            .withColumn(out, tokens_from_parts(low, parts))
            .drop(low, parts))


def unicode_words(line: Column | str) -> Column:
    """Lower-cased Unicode words of a line; never an empty word."""
    lowered = F.lower(_col(line))
    return F.regexp_extract_all(lowered, F.lit(UNICODE_WORD), 0)
