"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Vectors are assigned to the nearest of ``k`` centroids by cosine, and cells are
cut into blocks of bounded size, so a cell may hold any share of the data.  So
that no pair is lost at a border, a vector also visits every other cell that a
vector close enough to be linked could belong to: two linked vectors are at most
``sqrt(2 - 2 * threshold)`` apart, and a vector further than that from the plane
halfway between two centroids has no linked partner beyond it.  Well separated
data rarely visits; data without any structure visits most cells, as it must to
be complete.

Two blocks meet in a group of their own, which holds what each sends to the other
and nothing else, so a task's memory does not depend on the size of the table.
Blocks grow with the table up to that bound: a vector is then copied to at most
some twenty groups until the table has half a million vectors or so.  Equal vectors
are compared once and counted as often as they occur.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.links import connected_components, star_links
from eventtally.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a block in small tables, and of the pieces that blocks are multiplied in.
BLOCK_ROWS = 2048
# A block holds at most this many numbers, whatever the length of a vector.
BLOCK_VALUES = 1 << 21
# Larger tables are cut into about this many blocks, until blocks are full.
BLOCKS = 16
MAX_CELLS = 256
# Centroids are fitted on about this many vectors; every vector is compared.
SAMPLE_ROWS = 20_000


def _unit(flat: np.ndarray, rows: int) -> np.ndarray:
    x = np.asarray(flat, np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _centroids(vectors: DataFrame, rows: int, block_rows: int, seed: int) -> np.ndarray:
    """Unit centroids of spherical k-means over a sample chosen by hash."""
    every = max(1, rows // SAMPLE_ROWS)
    sample = vectors.where(F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(every)) == 0)
    sample = sample.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    k = min(MAX_CELLS, max(2, rows // block_rows))
    model = KMeans(k=k, distanceMeasure="cosine", maxIter=8, seed=seed, initSteps=1).fit(sample)
    centers = np.array(model.clusterCenters())
    return centers / np.linalg.norm(centers, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, centers: np.ndarray, block_rows: int) -> np.ndarray:
    """The cell of each block: a cell has as many blocks as its vectors need."""
    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                home = (_unit(np.concatenate(batch.vector.to_numpy()), len(batch)) @ centers.T).argmax(1)
                cell, n = np.unique(home, return_counts=True)
                yield pd.DataFrame({"cell": cell, "n": n})

    sizes = vectors.select("vector").mapInPandas(homes, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    blocks = np.ones(len(centers), np.int64)
    for cell, n in sizes:
        blocks[cell] = -(-n // block_rows)
    return np.repeat(np.arange(len(centers)), blocks)


def _sent(vectors: DataFrame, centers: np.ndarray, cell_of: np.ndarray, threshold: float) -> DataFrame:
    """What each block sends to its meeting with each other one, packed by batch.

    ``low`` and ``high`` are the blocks that meet, and ``own`` is the one the vectors are from.
    """
    reach = np.sqrt(2 - 2 * threshold) + 1e-9
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2) if len(centers) > 1 else np.ones((1, 1))
    first, blocks = np.unique(cell_of, return_index=True, return_counts=True)[1:]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            items, copies = batch["item"].to_numpy(np.int64), batch["copies"].to_numpy(np.int64)
            vectors = np.concatenate(batch.vector.to_numpy()).reshape(len(batch), -1)
            near = _unit(vectors, len(batch)) @ centers.T
            home = near.argmax(1)
            goes = near[np.arange(len(near)), home][:, None] - near <= reach * apart[home]
            goes[np.arange(len(near)), home] = True
            own = first[home] + batch["part"].to_numpy() % blocks[home]
            for block in np.unique(own):
                rows = np.flatnonzero(own == block)
                visits = goes[rows]
                out = []
                for other, cell in enumerate(cell_of):
                    few = rows[visits[:, cell]]
                    if len(few):
                        out.append((min(block, other), max(block, other), block, items[few].tobytes(),
                                    copies[few].tobytes(), vectors[few].tobytes()))
                yield pd.DataFrame(out, columns=["low", "high", "own", "items", "copies", "vectors"])

    numbered = vectors.select("item", "copies", "vector", F.pmod(F.xxhash64("item"), F.lit(1 << 30)).alias("part"))
    return numbered.mapInPandas(send, "low int, high int, own int, items binary, copies binary, vectors binary")


def _compared(sent: DataFrame, threshold: float) -> DataFrame:
    """``(item, n, smaller)``: links counted per pair of blocks, and links that connect them."""
    def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        items, copies = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("items", "copies"))
        return items, copies, _unit(np.frombuffer(b"".join(rows.vectors), np.float32), len(items))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows.low.iat[0], rows.high.iat[0]
        itself = low == high
        sides = [rows[rows.own == low], rows[rows.own == high]]
        found = [np.empty((3, 0), np.int64)]
        if all(map(len, sides)):
            items, copies, unit = unpacked(sides[0])
            items2, copies2, unit2 = (items, copies, unit) if itself else unpacked(sides[1])
            n, n2 = np.zeros_like(items), np.zeros_like(items2)
            # Single precision is fast and tells which rows can have links; double precision decides.
            short, short2 = unit.astype(np.float32), unit2.astype(np.float32)
            least = np.float32(threshold - 1e-5 - 1e-7 * unit.shape[1])
            for i in range(0, len(items), BLOCK_ROWS):
                for j in range(i if itself else 0, len(items2), BLOCK_ROWS):
                    maybe = short[i:i + BLOCK_ROWS] @ short2[j:j + BLOCK_ROWS].T >= least
                    if itself and i == j:
                        np.fill_diagonal(maybe, False)
                    if not maybe.any():
                        continue
                    a, b = i + np.flatnonzero(maybe.any(1)), j + np.flatnonzero(maybe.any(0))
                    linked = unit[a] @ unit2[b].T >= threshold
                    linked &= items[a][:, None] != items2[b][None, :]
                    n[a] += linked @ copies2[b]
                    if not (itself and i == j):  # else the piece meets itself, and has each link twice
                        n2[b] += copies[a] @ linked
                    item, smaller = star_links(linked, items[a], items2[b])
                    found.append(np.stack([item, np.zeros_like(item), smaller]))
            counts = [(items, n + n2)] if itself else [(items, n), (items2, n2)]
            found += [np.stack([i[c > 0], c[c > 0], i[c > 0]]) for i, c in counts]
        item, n, smaller = np.concatenate(found, axis=1)
        return pd.DataFrame({"item": item, "n": n, "smaller": smaller})

    return sent.groupBy("low", "high").applyInPandas(compare, "item long, n long, smaller long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, seed: int = 7,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts a vector's direct links, ``component_id``
    is the smallest id reachable over links, and ``kept`` marks that one row of
    each group.  Vectors that are null, empty or zero, or hold a null or a
    non-finite value, link with nothing; so do rows without an id, which are
    kept.  Where lengths differ, the shorter vector counts as ending in zeros.
    Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
             & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = embeddings.select("vec_id", F.when(sound, F.col("embedding").cast("array<float>")).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("float"), F.greatest(F.lit(0), F.lit(width) - F.size("vector")))))
    classes = materialize(rows.where("vector is not null").groupBy("vector")
                          .agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies"))
                          .select("item", "copies", "vector"))
    n = classes.count()
    block_rows = max(1, min(max(block_rows, n // BLOCKS), BLOCK_VALUES // max(width, 1)))
    centers = _centroids(classes, n, block_rows, seed) if n > 2 * block_rows else np.ones((1, max(width, 1)))
    cell_of = _blocks(classes, centers, block_rows)
    links = materialize(_compared(_sent(classes, centers, cell_of, threshold), threshold))
    groups = connected_components(links.select("item", "smaller"))
    counts = links.groupBy("item").agg(F.sum("n").alias("n"))
    found = (classes.join(counts, "item", "left").join(groups, F.col("item") == F.col("node"), "left")
             .select(F.col("vector").alias("v"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "item").alias("component_id")))
    return (rows.join(found, rows["vector"] == found["v"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
