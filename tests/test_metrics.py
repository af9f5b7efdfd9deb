"""Command shares, keyed averages and counters on small built inputs."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from eventtally.operators import metrics
from eventtally.operators.records import counted_records
from eventtally.plans import jobs
from tests.records import records, rows_with_seq

# Occurrences of the 52 commands of a published share report: command NN
# occurs as often as the NN-th number, 2,421 events in all.
GOLDEN_COUNTS = [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5, 5, 7, 7, 7, 8, 9, 12, 17, 17, 18, 19, 20, 20, 22,
                 24, 24, 25, 27, 27, 31, 32, 36, 42, 44, 49, 54, 59, 66, 70, 76, 83, 84, 85, 85, 90,
                 156, 184, 213, 229, 308]
# Shares of some of those commands as the published report prints them.
GOLDEN_SHARES = {1: "0.04130524576621231", 9: "0.12391573729863693", 19: "0.49566294919454773",
                 41: "2.8913672036348617", 52: "12.722015695993392"}


def test_current_shares_use_the_true_total(spark):
    out = metrics.command_share(counted_records(records(spark, [("a", "1"), ("a", "2"), ("b", "3")]), "key"))
    got = {r["key"]: (r["count"], r["pct"]) for r in out.collect()}
    assert got == {"a": (2, 66.66666666666666), "b": (1, 33.33333333333333)}


def test_shares_skip_nulls_count_empty_strings_and_copies_once(spark):
    df = rows_with_seq(spark, [(1, "a", "x"), (1, "a", "x"), (2, None, "x"), (3, "b", None),
                               (4, "", "x"), (5, "a", ""), (6, " a", "x")])
    out = {r["key"]: r["count"] for r in metrics.command_share(counted_records(df, "key")).collect()}
    assert out == {"a": 2, "": 1, " a": 1}
    total = metrics.command_total(counted_records(df, "key")).collect()[0]
    assert (total["total"], total["keys"]) == (4, 3)


def test_activity_counts_compare_keys_exactly(spark):
    df = records(spark, [("VR", "x"), ("VR", "x"), ("VR", ""), ("VR", None), (None, "x"), ("vr", "x"), ("", "x")])
    out = {r["key"]: r["count"] for r in metrics.key_counts(counted_records(df, "key")).collect()}
    assert out == {"VR": 3, "vr": 1, "": 1}


def _averages(spark, pairs):
    parsed = metrics.parse_amounts(counted_records(records(spark, pairs), "key", "value"))
    return {r["key"]: (r["sum"], r["count"], r["mean"]) for r in metrics.keyed_average(parsed).collect()}


def test_keyed_average_golden_means(spark):
    pairs = [("purchase", "400"), ("purchase", "500"), ("purchase", "550")]
    pairs += [("prize", "85")] * 17 + [("prize", "80")]
    pairs += [("signed", "+5"), ("signed", "-5"), ("signed", "006")]
    pairs += [("big", "9007199254740992"), ("big", "1"), ("big", "1")]
    got = _averages(spark, pairs)
    assert got["purchase"][2] == 483.3333333333333
    assert got["prize"][2] == 84.72222222222223
    assert got["signed"] == (6, 3, 2.0)
    assert got["big"] == (9007199254740994, 3, 3002399751580331.5)


# Values that are not strict 64-bit integers.
INVALID = [" 5", "5 ", "5\n", "5.0", "1e3", "", "abc", "9223372036854775808", "٥", "1,000", "−5", "+", "--5"]


def test_invalid_amounts_are_quarantined_not_averaged(spark):
    pairs = [("k", "10")] + [("k", v) for v in INVALID] + [("k", None), (None, "7")]
    parsed = metrics.parse_amounts(counted_records(records(spark, pairs), "key", "value"))
    bad = sorted(r["value"] for r in parsed.where(~F.col("valid")).collect())
    assert bad == sorted(INVALID)
    assert _averages(spark, pairs) == {"k": (10, 1, 10.0)}


def test_sum_overflow_fails(spark):
    parsed = metrics.parse_amounts(counted_records(
        records(spark, [("o", "9223372036854775807"), ("o", "1")]), "key", "value"))
    with pytest.raises(PySparkException):
        metrics.keyed_average(parsed).collect()


def test_strict_average_fails_and_writes_nothing(spark, scratch_dir):
    df = records(spark, [("k", "1"), ("k", "2.5")])
    strict = metrics.keyed_average_strict(counted_records(df, "key", "value"))
    with pytest.raises(PySparkException, match="2.5"):
        strict.count()
    target = os.path.join(scratch_dir, "strict")
    with pytest.raises(PySparkException):
        strict.write.parquet(target)
    committed = [f for f in os.listdir(target) if not f.startswith((".", "_"))] if os.path.exists(target) else []
    assert committed == []


def test_strict_average_passes_clean_input(spark):
    df = records(spark, [("k", "1"), ("k", "+2")])
    out = metrics.keyed_average_strict(counted_records(df, "key", "value")).collect()
    assert [(r["key"], r["sum"], r["count"], r["mean"]) for r in out] == [("k", 3, 2, 1.5)]


def test_distinct_users_exact_and_estimate(spark):
    pairs = [("a", str(u)) for u in range(150)] * 2 + [("b", "anonymous"), ("b", ""), ("b", "")]
    recs = counted_records(records(spark, pairs), "key", "value")
    exact = {r["key"]: r["users"] for r in metrics.distinct_users(recs).collect()}
    approx = {r["key"]: r["users"] for r in metrics.distinct_users_estimate(recs).collect()}
    assert exact == {"a": 150, "b": 2}
    assert approx["b"] == 2
    assert abs(approx["a"] - 150) <= 0.05 * 150


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimated_users_are_close_to_exact_on_the_tables(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r["key"]: r["users"] for r in jobs.activity_distinct_users(spark, tables).collect()}
    approx = {r["key"]: r["users"] for r in jobs.activity_distinct_users_approx(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n
