"""Word counts over text lines.

Lines are split inside the JVM (see :mod:`eventtally.functions.tokens`), one
row per token via ``posexplode``, and counted with a partial aggregate before
the shuffle on the word, so frequent words never gather raw in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.tokens import DEFAULT_STOP_WORDS, unicode_words, with_ascii_tokens


def _with_tokens(lines: DataFrame, value: str, unicode: bool) -> DataFrame:
    if unicode:
        return lines.withColumn("__tokens", unicode_words(F.col(value)))
    return with_ascii_tokens(lines, value, "__tokens")


def _explode_tokens(df: DataFrame, *keep: str, with_pos: bool = False) -> DataFrame:
    """One row per token.

    The outer generators are deliberate: for ``explode`` Spark infers a
    ``size(tokens) > 0`` filter and pushes it into the scan, which inlines
    the whole tokenizer there and tokenizes every line twice.  Lines without
    tokens give one null row here, removed after the generator (a token is
    never null).
    """
    gen = (F.posexplode_outer("__tokens").alias("pos", "token") if with_pos
           else F.explode_outer("__tokens").alias("token"))
    return df.select(*keep, gen).where(F.col("token").isNotNull())


def line_tokens(lines: DataFrame, value: str = "value", unicode: bool = False) -> DataFrame:
    """``(seq, pos, token)``: every token of every line with its 0-based index."""
    return _explode_tokens(_with_tokens(lines, value, unicode), "seq", with_pos=True).select(
        "seq", F.col("pos").cast("int").alias("pos"), "token")


def drop_stop_words(tokens: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                    token: str = "token") -> DataFrame:
    """Remove tokens equal to a stop word, lower-cased the way lines are."""
    words = list(stop_words)
    if not words:
        return tokens
    return tokens.where(~F.col(token).isin([F.lower(F.lit(w)) for w in words]))


def word_counts(lines: DataFrame, value: str = "value", unicode: bool = False,
                stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``(word, count)``: occurrences of each token, stop words dropped."""
    tokens = _explode_tokens(_with_tokens(lines, value, unicode))
    return (drop_stop_words(tokens, stop_words)
            .groupBy("token").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("token").alias("word"), "count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, count)``: the ``k`` most frequent words.

    Ties order by word in code point order (Spark compares strings as UTF-8
    bytes, which orders code points the same way).  ``orderBy().limit(k)``
    becomes a distributed top-k: each partition keeps its best ``k`` rows and
    only those reach the final merge, so the ranking window sees ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")
