"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles.  Documents of one fingerprint form a class; the classes are compared,
so thousands of exact copies cost no more than one.

The number of set bits in each quarter of a fingerprint puts it into a tile.
Two fingerprints differ in at least as many bits as their quarters' counts do
in sum, so pairs of tiles whose counts differ beyond the radius are skipped and
no close pair is missed.  Tiles are cut into blocks of bounded size, and pairs
of blocks are compared with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.links import connected_components, star_links
from eventtally.llm.tables import TEXTS_PER_BATCH, materialize, row_key, without_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
QUARTERS = 4
BLOCK_ROWS = 4096
PAIRS_PER_STEP = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and only A-Z are lower-cased.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts, stops = np.concatenate([[0], ends[:n - 1]]).tolist(), (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 18):  # bounded memory for very long texts
        part = [digest(flat[a:b], SEED) for a, b in zip(starts[i:i + (1 << 18)], stops[i:i + (1 << 18)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a null text has no words."""
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(hashed, "long")("text").alias("fingerprint"))


def _nearby(radius: int) -> list[list[int]]:
    """Steps between tiles whose counts differ by ``radius`` in sum at most, one per direction."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [list(s) for s in steps if sum(map(abs, s)) <= radius and list(s) >= [0] * QUARTERS]


def close_pairs(classes: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(item, smaller)`` that connect all classes at most ``radius`` bits apart.

    ``classes`` has distinct ``fingerprint`` values and an integer ``item`` each.
    """
    width = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", width * q).bitwiseAND(F.lit((1 << width) - 1)))
              for q in range(QUARTERS)]
    placed = classes.select("item", "fingerprint", F.array(*counts).alias("tile"))
    # At most 17^4 rows, whatever the number of documents.
    tiles = materialize(placed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")))
    blocks = materialize(
        placed.join(F.broadcast(tiles), "tile")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .groupBy("tile", "block").agg(F.collect_list(F.struct("fingerprint", "item")).alias("rows"))
        .select("tile", "block", F.col("rows.fingerprint").alias("prints"), F.col("rows.item").alias("items")))

    steps = F.array(*[F.array(*map(F.lit, s)) for s in _nearby(radius)])
    pairs = (tiles.select("tile", "blocks", F.explode(steps).alias("step"))
             .withColumn("other", F.zip_with("tile", "step", lambda a, b: a + b))
             .join(F.broadcast(tiles.select(F.col("tile").alias("other"), F.col("blocks").alias("others"))), "other")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
             .where((F.col("tile") != F.col("other")) | (F.col("block") <= F.col("with")))
             .select("tile", "block", "other", "with"))
    second = blocks.select(F.col("tile").alias("other"), F.col("block").alias("with"),
                           F.col("prints").alias("prints2"), F.col("items").alias("items2"))
    compared = (pairs.join(blocks, ["tile", "block"]).join(second, ["other", "with"])
                .select("prints", "items", "prints2", "items2"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [np.empty((2, 0), np.int64)]
            for prints, items, prints2, items2 in batch.itertuples(index=False):
                p, p2 = prints.view(np.uint64), prints2.view(np.uint64)
                step = max(1, PAIRS_PER_STEP // len(p2))
                for at in range(0, len(p), step):
                    near = np.bitwise_count(p[at:at + step, None] ^ p2[None, :]) <= radius
                    if near.any():
                        out.append(np.stack(star_links(near, items[at:at + step], items2)))
            found = np.concatenate(out, axis=1)
            yield pd.DataFrame({"item": found[0], "smaller": found[1]})

    return compared.mapInPandas(compare, "item long, smaller long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Texts without words share fingerprint 0.  Rows without an id get
    the component of their fingerprint but link nothing themselves; if no row
    of a fingerprint has an id, its component is null.  Rows that repeat an id
    are linked by their own texts.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle), TEXTS_PER_BATCH)
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("item")))
    # Equal ids under two fingerprints are one node, which links the two.
    found = connected_components(close_pairs(classes.where("item is not null"), radius))
    groups = (classes.join(found, classes["item"] == found["node"], "left")
              .select(F.col("fingerprint").alias("__f"), F.coalesce("component", "item").alias("component_id")))
    return (prints.join(groups, prints["fingerprint"] == groups["__f"])
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document per group of near duplicates, the one of the smallest id.

    Rows are told apart by id and text.  Rows without an id stay only where no
    document of their group has one, and of rows equal in both, one stays.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    prints = materialize(fingerprints(keyed, shingle), TEXTS_PER_BATCH)
    classes = materialize(prints.select("fingerprint", F.col("fingerprint").alias("item")).distinct())
    found = connected_components(close_pairs(classes, radius))
    rows = prints.groupBy(F.col("doc_id").alias("key"), "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    rows = materialize(rows.join(found, rows["fingerprint"] == found["node"], "left")
                       .select("key", "copies", F.coalesce("component", "fingerprint").alias("group")))
    rank = F.struct(F.col("key.doc_id").isNull(), F.col("key"))
    first = rows.groupBy(F.col("group").alias("of")).agg(F.min(rank)["key"].alias("first"))
    # Most documents are alone in their group and need no entry in the list.
    listed = materialize(rows.join(first, rows["group"] == first["of"])
                         .select("key", "copies", F.col("key").eqNullSafe(F.col("first")).alias("stays"))
                         .where("copies > 1 or not stays"))
    kept = without_rows(docs, listed)
    repeated = listed.where("stays").select(F.col("key.doc_id").alias("__id"), F.col("key.text_key").alias("__key"))
    if repeated.isEmpty():
        return kept
    same = docs["doc_id"].eqNullSafe(repeated["__id"]) & (F.xxhash64(docs["text"]) == repeated["__key"])
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
