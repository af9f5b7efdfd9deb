"""Grouping linked items: links inside compared blocks, and connected components.

Near-duplicate operators compare two blocks of items at a time.  A large group
of near copies links almost every pair in it, so a block pair does not return
its links one by one: :func:`star_links` returns, per item, the smallest item
it is connected to.  :func:`connected_components` then joins these stars over
the whole table, as shuffles over a few narrow columns.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import materialize

# Functions used inside tasks travel with them; workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def star_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(item, smaller item)`` that connect what the boolean matrix connects.

    ``linked[i, j]`` says that ``left[i]`` and ``right[j]`` are linked.  At most
    one link per item is returned, whatever the number of linked pairs.
    """
    rows, cols = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked, a, b = linked[np.ix_(rows, cols)], left[rows], right[cols]
    top = np.iinfo(np.int64).max
    low_a, low_b = a.copy(), b.copy()
    while len(rows):
        new_a = np.minimum(low_a, np.where(linked, low_b[None, :], top).min(1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], top).min(0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    items, lows = np.concatenate([a, b]), np.concatenate([low_a, low_b])
    return items[items != lows], lows[items != lows]


def _pull_up(links: DataFrame) -> DataFrame:
    """One round: link every node to its parents' smallest parent, then to its own smallest."""
    top = links.groupBy(F.col("node").alias("n")).agg(F.min("parent").alias("top"))
    large = (links.join(top, links["parent"] == top["n"], "left")
             .select("node", F.coalesce("top", "parent").alias("parent")).distinct())
    least = large.groupBy(F.col("node").alias("n")).agg(F.min("parent").alias("top"))
    others = (large.join(least, large["node"] == least["n"]).where(F.col("parent") > F.col("top"))
              .select(F.col("parent").alias("node"), F.col("top").alias("parent")))
    return others.unionByName(least.select(F.col("n").alias("node"), F.col("top").alias("parent"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component.

    ``links`` has two columns of integers, in any order and with repeats; rows
    with a null or with two equal ends are ignored.  ``component`` is the
    smallest node reachable.  Each round is written to the checkpoint folder;
    the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                        .where((a != b)).distinct())
    mark = None
    while True:
        # Decimal sums cannot overflow; equal counts and sums mean that nothing moved.
        row = links.agg(F.count(F.lit(1)), F.sum(F.col("parent").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if tuple(row) == mark or not row[0]:
            return links.select("node", F.col("parent").alias("component"))
        mark = tuple(row)
        links = materialize(_pull_up(links))
