"""Property tests against plain-Python models of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventtally.functions.tokens import ascii_tokens, unicode_words
from eventtally.operators import metrics, words
from eventtally.operators.records import counted_records
from tests.records import rows_with_seq

# Characters chosen to hit the tokenizer's edge cases: ASCII word characters,
# separators, Cyrillic, a dotted capital I, final sigma, accents, a full-width
# letter, digits of another script and an emoji.
ALPHABET = "aZ_9 ,.\t\nЯяİΣσé́Ａ٣😀-"

_SEP = re.compile(r"[^A-Za-z0-9_]+")


def java_split_tokens(line):
    """Java's Pattern.split(line.toLowerCase()) with limit 0."""
    low = line.lower()
    if low == "":
        return [""]
    parts = _SEP.split(low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25))
def test_ascii_tokens_follow_java_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(ascii_tokens("v")).collect()]
    assert got == [java_split_tokens(v) for v in lines]


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.sampled_from(["a", "A", " a", "", "Главное меню", None]),
                          st.sampled_from(["1", "", None])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_shares_ignore_order_and_partitioning(spark, pairs, parts):
    triples = [(i + 1, k, v) for i, (k, v) in enumerate(pairs)]
    triples += triples[: len(triples) // 3]  # replayed copies
    df = rows_with_seq(spark, list(reversed(triples))).repartition(parts)
    got = {r["key"]: (r["count"], r["pct"]) for r in metrics.command_share(counted_records(df, "key")).collect()}
    counts = {}
    for _, k, v in dict((s, (s, k, v)) for s, k, v in triples).values():
        if k is not None and v is not None:
            counts[k] = counts.get(k, 0) + 1
    total = sum(counts.values())
    assert got == {k: (c, c / total * 100) for k, c in counts.items()}
    if got:
        assert abs(sum(p for _, p in got.values()) - 100.0) < 1e-9


@settings(max_examples=30, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_word_count_is_the_sum_of_line_tokens(spark, lines):
    df = rows_with_seq(spark, [(i + 1, None, v) for i, v in enumerate(lines)])
    got = {r["word"]: r["count"] for r in words.word_counts(df).collect()}
    expected = {}
    for v in lines:
        for t in java_split_tokens(v):
            if t != "the":
                expected[t] = expected.get(t, 0) + 1
    assert got == expected


def test_unicode_words_on_letters_marks_and_numbers(spark):
    line = "Ёлка é Ａb ٣x_y 😀 İ"
    row = spark.createDataFrame([(line,)], "v string").select(unicode_words("v")).collect()[0][0]
    assert row == ["ёлка", "é", "ａb", "٣x_y", "i̇"]
