"""Small record tables built inside tests."""

from __future__ import annotations

import datetime as dt

from eventtally.sources.topics import RECORD_SCHEMA

BASE = dt.datetime(2026, 9, 1, 12, 0, 0)


def records(spark, pairs, start_seq=1):
    """A topic table from ``(key, value)`` pairs, seq rising in list order."""
    rows = [(start_seq + i, k, v, BASE, BASE + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def rows_with_seq(spark, triples):
    """A topic table from explicit ``(seq, key, value)`` triples."""
    rows = [(s, k, v, BASE, BASE + dt.timedelta(seconds=s % 10**6)) for s, k, v in triples]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
