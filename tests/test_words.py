"""Tokenizers and word counts on lines with the edge cases of Java's split."""

import pytest
from pyspark.sql import functions as F

from eventtally.functions.tokens import ascii_tokens, unicode_words
from eventtally.operators import words
from tests.records import records

# (line, tokens of the ASCII word count, Unicode words)
CASES = [
    ("The cat, the HAT.", ["the", "cat", "the", "hat"], ["the", "cat", "the", "hat"]),
    (" hi", ["", "hi"], ["hi"]),
    ("", [""], []),
    ("!!!", [], []),
    ("a_b 42", ["a_b", "42"], ["a_b", "42"]),
    ("a\n", ["a"], ["a"]),
    ("café au lait", ["caf", "au", "lait"], ["café", "au", "lait"]),
    ("Привет мир", [], ["привет", "мир"]),
    ("Привет VR", ["", "vr"], ["привет", "vr"]),
    ("\tTab\tline\t", ["", "tab", "line"], ["tab", "line"]),
    ("İstanbul", ["i", "stanbul"], ["i̇stanbul"]),
    ("ΣΑΣ", [], ["σας"]),
]


@pytest.mark.parametrize("line,ascii,uni", CASES)
def test_tokenizers(spark, line, ascii, uni):
    row = spark.createDataFrame([(line,)], "v string").select(
        ascii_tokens("v").alias("a"), unicode_words("v").alias("u")).collect()[0]
    assert row["a"] == ascii
    assert row["u"] == uni


def test_null_line_yields_nothing(spark):
    df = records(spark, [(None, None), (None, "the a A")])
    out = {r["word"]: r["count"] for r in words.word_counts(df).collect()}
    assert out == {"a": 2}


def test_stop_words_are_configurable(spark):
    df = records(spark, [(None, "The cat and THE dog"), (None, "and")])
    none = {r["word"]: r["count"] for r in words.word_counts(df, stop_words=[]).collect()}
    assert none == {"the": 2, "cat": 1, "and": 2, "dog": 1}
    some = {r["word"]: r["count"] for r in words.word_counts(df, stop_words=["AND", "dog"]).collect()}
    assert some == {"the": 2, "cat": 1}


def test_line_tokens_positions(spark):
    df = records(spark, [(None, " hi there")])
    out = [(r["pos"], r["token"]) for r in words.line_tokens(df).orderBy("pos").collect()]
    assert out == [(0, ""), (1, "hi"), (2, "there")]


def test_top_words_ranks_and_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("é", 1), ("d", 1)], "word string, count long")
    out = [(r["rank"], r["word"], r["count"]) for r in words.top_words(counts, 4).orderBy("rank").collect()]
    assert out == [(1, "c", 5), (2, "a", 3), (3, "b", 3), (4, "d", 1)]
    assert words.top_words(counts, 10).count() == 5
    with pytest.raises(ValueError):
        words.top_words(counts, 0)


def test_word_count_ignores_case_and_row_order(spark):
    a = records(spark, [(None, "Cat cat CAT"), (None, "dog")])
    b = records(spark, [(None, "dog"), (None, "cAt CaT cat")])
    ca = sorted(tuple(r) for r in words.word_counts(a).collect())
    cb = sorted(tuple(r) for r in words.word_counts(b.repartition(3)).collect())
    assert ca == cb == [("cat", 3), ("dog", 1)]
    assert F is not None
