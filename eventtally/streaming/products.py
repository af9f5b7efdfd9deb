"""Holders and units of every product, kept current while profiles are replaced.

A newer profile takes the place of its predecessor, so the predecessor's share of
every total must be taken back.  The state store keeps each profile's newest
``seq`` and products; a newer record sends the difference between the two.  Each
batch lands as one difference per changed product, and the totals are their sums,
so no batch reads all profiles again.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventtally.operators import profiles
from eventtally.sources.topics import PROFILE_SCHEMA, read_table_stream
from eventtally.streaming import apps

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``counted`` are the holders with a known number of units.
TOTALS = "product string, users long, units long, counted long"


def replaced_products(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a profile's newest record changes in the totals, as rows of ``TOTALS``.

    Records older than the one in the state, and copies of it, change nothing.
    """
    seq, held = state.get if state.exists else (None, "{}")
    before = json.loads(held)
    for batch in batches:
        newest = batch.loc[batch.seq.idxmax()]
        if seq is None or newest.seq > seq:
            seq, held = int(newest.seq), newest.products or "{}"
    state.update((seq, held))
    users, units, counted = Counter(), Counter(), Counter()
    for sign, products in ((-1, before), (1, json.loads(held))):
        for product, n in products.items():
            users[product] += sign
            units[product] += sign * (n or 0)
            counted[product] += sign * (n is not None)
    rows = [(p, users[p], units[p], counted[p]) for p in users if users[p] or units[p] or counted[p]]
    yield pd.DataFrame(rows, columns=["product", "users", "units", "counted"])


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("product").agg(*[F.sum(c).alias(c) for c in ("users", "units", "counted")])


def start_product_totals(stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals of a stream of profile records under ``out``; read them with :func:`read_product_totals`.

    Null and malformed profiles, and those without an Id, change nothing.
    """
    current = profiles.parse_profiles(stream.select("seq", "value")).where((F.col("status") == "ok") & F.col("Id").isNotNull())
    changes = current.select("Id", "seq", F.to_json("ProductsPurchaced", {"ignoreNullFields": "false"}).alias("products")).groupBy(
        "Id").applyInPandasWithState(replaced_products, TOTALS, "seq long, held string", "update", GroupStateTimeout.NoTimeout)
    return apps.publish(changes, f"{out}/checkpoint", apps.into_changelog(f"{out}/changes"), "update", _summed, trigger)


def read_product_totals(spark: SparkSession, out: str) -> DataFrame:
    """``(product, users, units)`` now; ``units`` is null where no holder's number is known."""
    changes = apps.read_if_written(lambda: spark.read.parquet(f"{out}/changes"))
    changes = spark.createDataFrame([], TOTALS) if changes is None else changes
    return _summed(changes).where("users > 0").select("product", "users", F.when(F.col("counted") > 0, F.col("units")).alias("units"))


def product_totals_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Holders and units per product, kept current over the profile topic."""
    out = apps.prepared(spark, "product_totals_stream")
    stream = read_table_stream(spark, tables_dir, "profile_records", PROFILE_SCHEMA, max_files_per_trigger)
    apps.run_to_end(lambda: start_product_totals(stream, out))
    return read_product_totals(spark, out)
