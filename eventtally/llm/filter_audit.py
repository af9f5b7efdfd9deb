"""What each quality filter removes, alone and after others, in every order.

A filter's failures are kept as posting lists: the sorted numbers of the rows
that fail it, by part of the corpus (such as a source) and range of row numbers.
Within a range, the lists of earlier filters are merged into their union, and the
difference to the next filter's list is what that one still removes.  A step of
an order depends only on which filters came before, not on how they were
ordered, so every set of filters is merged once, and the orders are read off the
summed sizes.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row numbers in one range; a list never holds more.
RANGE_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"


def missing_from(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ``ids`` that ``others`` lacks; both are sorted.

    Each id is looked for from where the one before it was found, so runs of the
    longer list are skipped instead of read.
    """
    if not len(others):
        return ids
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[at] != ids]


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted ids of both sorted lists."""
    if len(a) < len(b):
        a, b = b, a
    new = missing_from(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def removals(lists: list[np.ndarray], marks: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """``(filter, before, removed, gone, *lost)`` for each filter and set of earlier ones.

    ``before`` has a bit for each earlier filter, ``gone`` counts what is removed
    after this one, and ``lost`` how many of each of ``marks`` this one removes.
    """
    unions = {0: np.empty(0, np.int64)}
    for before in range(1 << len(lists)):
        if before:
            lowest = before & -before
            unions[before] = union(unions[before ^ lowest], lists[lowest.bit_length() - 1])
        for i, failing in enumerate(lists):
            if not before >> i & 1:
                new = missing_from(failing, unions[before])
                lost = [len(new) - len(missing_from(new, m)) for m in marks]
                yield i, before, len(new), len(unions[before]) + len(new), *lost


def audit_filters(rows: DataFrame, filters: list[str], marks: list[str], part: str = "part") -> DataFrame:
    """What every filter does at every step of every order, by ``part``.

    ``rows`` has a row per document and a boolean column for each of ``filters``
    (the document fails it) and of ``marks`` (the document is worth counting
    when it goes); null is false.  Returns ``part, filter_order, step`` and:
    ``kept`` after this step, ``removed`` by it, ``redundant`` (failing its
    filter, but removed earlier), ``unique_fails`` (failing no other filter), a
    column per mark with how many of those it removes, and ``shapley``, the
    filter's removals summed over all orders.  There are ``n!`` orders of ``n``
    filters, so ``n`` should stay below nine.  Null is a part of its own.
    """
    k = len(filters)
    named = [*filters, *marks]
    rows = materialize(rows.select(F.col(part).alias("part"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(named)]))
    number = F.monotonically_increasing_id()
    lists = [F.sort_array(F.collect_list(F.when(F.col(f"m{i}"), F.col("id")))).alias(f"m{i}") for i in range(len(named))]
    postings = materialize(rows.withColumn("id", number).groupBy("part", F.shiftright("id", RANGE_BITS).alias("range"))
                           .agg(F.count(F.lit(1)).alias("total"), *lists))
    lost = [f"lost{i}" for i in range(len(marks))]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = [np.asarray(x, np.int64) for x in row[1:]]
                found = pd.DataFrame(removals(ids[:k], ids[k:]), columns=["filter", "before", "removed", "gone", *lost])
                yield found.assign(part=row[0])[["part", *found.columns]]

    counts = "removed long, gone long" + "".join(f", {c} long" for c in lost)
    merged = postings.select("part", *[f"m{i}" for i in range(len(named))]).mapInPandas(
        merge, f"part string, filter int, before int, {counts}")
    merged = materialize(merged.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in ("removed", "gone", *lost)]))

    # From here on there are a few rows for each part.
    size = F.bit_count("before")
    orders_before, orders_after = (F.element_at(F.array(*[F.lit(math.factorial(i)) for i in range(k)]), n + 1)
                                   for n in (size, F.lit(k - 1) - size))
    alone = merged.groupBy(F.col("part").alias("p"), F.col("filter").alias("f")).agg(
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(size == k - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders_before * orders_after).alias("shapley"))
    totals = postings.groupBy(F.col("part").alias("q")).agg(F.sum("total").alias("total"))
    steps = [("".join(filters[i] for i in order), at + 1, f, sum(1 << i for i in order[:at]))
             for order in itertools.permutations(range(k)) for at, f in enumerate(order)]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return (merged.join(F.broadcast(steps), ["filter", "before"])
            .join(alone, F.col("part").eqNullSafe(F.col("p")) & (F.col("filter") == F.col("f")))
            .join(totals, F.col("part").eqNullSafe(F.col("q")))
            .select("part", "filter_order", "step", (F.col("total") - F.col("gone")).alias("kept"), "removed",
                    (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[F.col(c).alias(m) for c, m in zip(lost, marks)], "shapley"))


def repeats_earlier(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeated``: whether a row of a smaller ``doc_id`` has the same ``digest``.

    Rows without an id repeat nothing and are no earlier ones.
    """
    first = materialize(docs.where("doc_id is not null").groupBy(F.col("digest").alias("__digest"))
                        .agg(F.min("doc_id").alias("__first"), F.count(F.lit(1)).alias("__n"))
                        .where(F.col("__n") > 1).drop("__n"))
    joined = docs.join(broadcast_if_small(first), F.col("digest") == F.col("__digest"), "left")
    return joined.select(*docs.columns, F.coalesce(F.col("doc_id") > F.col("__first"), F.lit(False)).alias("repeated"))


def text_failures(text: Column) -> dict[str, Column]:
    """Four usual checks that a text can fail; a null text is empty.

    ``A``: fewer than 200 words.  ``B``: fewer than half of the words differ.
    ``C``: over 2 % of the characters are capitals.  ``D``: it has a sign that
    prose does not use.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}
