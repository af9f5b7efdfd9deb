"""Mixing sources to target weights by systematic sampling.

Every source gets a target, its share of the wanted total size.  A document's
expected number of copies is its source's target over its source's size.  Laid
end to end, the expected copies of a source's documents form a line; shifted by
one random offset, the line crosses an integer boundary once per copy to emit.
So each document appears floor or ceil of its expected copies, and because the
documents are laid out by size, every size range is taken in the same
proportion and the sizes taken add up to nearly the target.

The position on the line needs a document's rank within its source.  A window
over a source would put a third of the corpus into one task, so ranks are
counted in buckets of a fixed number of rows, and small per-bucket counts give
the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import materialize
from eventtally.operators.history import seq_splits, with_bucket

# Runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Texts pass through a bucket too, so it is kept to a few hundred megabytes.
ROWS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple, max_repeat: float) -> DataFrame:
    """The target of each source, from ``(source, source_size)`` rows.

    Sources take the weights in turn, ordered by code point with null last, and
    share ``share`` times the total size in proportion.  No target exceeds
    ``max_repeat`` times its source's size; what a full source cannot take is
    shared among the others by weight again.

    That repeated sharing ends at a common level: full sources stand at their
    limit, all others at ``level * weight``.  Sorted by limit per weight, the
    sources fill up in order, so running sums find the level without a loop.
    The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    t = (sizes
         .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
         .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
         .withColumn("full_at", F.col("limit") / F.col("weight"))
         .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share))))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    t = t.withColumn("level_here", left / F.sum("weight").over(onward))
    full = F.col("full_at") <= F.col("level_here")
    t = t.withColumn("level", F.max(F.when(~full, F.col("level_here"))).over(everything))
    target = F.when(full, F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return t.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, share: float = 1.5, weights: tuple = (5, 2, 1),
                max_repeat: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``docs`` with a mixing plan: ``size, source_size, target, copies``.

    All other columns are kept (a column named like one of these four is
    replaced).  ``size`` is the expression that measures a document; null
    counts as 0.  ``copies`` says how often the mix takes the row, 0 to
    ``ceil(max_repeat)``.  Null sources form one source.  Every row is a
    document of its own, also when ids repeat or are null.  An empty table
    gives an empty plan.  The same rows and seed always give the same plan.
    """
    plan = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c not in plan]
    rows = docs.select(F.coalesce(size, F.lit(0)).cast("long").alias("__size"), *kept)
    # Orders by size, and documents of one size by a hash, so no value is frequent.
    spread = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = rows.withColumn("__at", F.col("__size") + spread)
    slim = materialize(rows.select(F.col(source_col).alias("source"), "__size", "__at"))
    splits = seq_splits(slim, "__at", rows_per_bucket)

    groups = materialize(with_bucket(slim, splits, "__at", "bucket").groupBy("source", "bucket")
                         .agg(F.count(F.lit(1)).alias("n"), F.sum("__size").alias("words")))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")),
                             share, weights, max_repeat)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
               .select(F.col("source").alias("__source"), F.col("bucket").alias("__b"), "before",
                       F.col("source_size").alias("__source_size"), F.col("target").alias("__target")))

    rows = with_bucket(rows, splits, "__at", "__bucket")
    rows = rows.join(offsets, rows[source_col].eqNullSafe(offsets["__source"])
                     & (rows["__bucket"] == offsets["__b"]))
    within = Window.partitionBy("__source", "__b").orderBy("__at", id_col)
    rate = F.when(F.col("__source_size") > 0, F.col("__target") / F.col("__source_size")).otherwise(0.0)
    shift = F.pmod(F.xxhash64("__source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rank = F.col("before") + F.row_number().over(within)
    copies = F.floor(rank * rate + shift) - F.floor((rank - 1) * rate + shift)
    return rows.select(*kept, F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
                       F.col("__target").alias("target"), copies.cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy: a row with ``copies = 2`` appears twice, one with 0 not at all."""
    return (mixed.where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
