"""Records of a topic dump: one per distinct seq, and the counted subset.

Exports can replay a record; a replay repeats its ``seq`` and every column.
So a record is one distinct ``seq``.  Deduplication is an aggregation keyed on
``seq`` that Spark runs partially before the shuffle, so even a record copied
millions of times collapses map-side and never lands in one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, *cols: str, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``seq``, keeping ``seq`` and ``cols``.

    Columns are projected before deduplicating so only what the job needs is
    read from storage and shuffled.  Rows sharing a seq are identical copies,
    so distinct projected rows are distinct records; ``distinct`` plans as a
    hash aggregate on all kept columns (``dropDuplicates`` would carry the
    other columns in ``first()`` buffers and fall back to a sort aggregate
    for strings).

    Where rows are dealt into partitions by some of ``cols``, ``dealt_by`` names
    these.  Copies are then dropped where they are, in the order by ``dealt_by``
    and ``seq`` that windows over the same columns need as well.
    """
    keep = ["seq"] + [c for c in cols if c != "seq"]
    if not dealt_by:
        return df.select(*keep).distinct()
    copies = Window.partitionBy(*dealt_by, *[c for c in keep if c not in dealt_by]).orderBy("seq")
    return df.select(*keep, F.row_number().over(copies).alias("__copy")).where("__copy = 1").drop("__copy")


def counted_records(df: DataFrame, *cols: str, key: str = "key", value: str = "value",
                    dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records whose key and value are both non-null.

    The metric jobs skip a record with a null key or a null value, even when
    the value's content is unused; empty strings count.  The null test runs
    before deduplication (copies are identical), so it reaches the Parquet
    scan as a pushed filter.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return distinct_records(kept, *cols, dealt_by=dealt_by)


def newest_rows(df: DataFrame, keys: list[str], rank: str = "seq") -> DataFrame:
    """The rows of ``df`` whose ``rank`` is the largest among the rows with their ``keys``.

    Only keys and ranks are aggregated, in a hash table and before the shuffle;
    ``max_by`` over text or maps would make Spark sort every row first.  The
    rows are read twice for it.  Null keys are keys like any other, rows
    without a rank are left out, and of equal ranks all rows stay.
    """
    top = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.max(rank).alias("__top"))
    same = reduce(Column.__and__, [df[k].eqNullSafe(top[f"__{k}"]) for k in keys])
    return df.join(top, same & (df[rank] == top["__top"]), "left_semi")
