"""Small helpers the corpus operators share: cutting lineage and sized joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.session import checkpoint_dir

# Key lists up to this many rows are broadcast; longer ones are shuffled.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    only_ascii = F.octet_length(text) == F.length(text)  # translate() is far slower than lower()
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


# Whole texts handed to a Python worker at a time.
TEXTS_PER_BATCH = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def materialize(df: DataFrame, python_batch: int | None = None) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    The files outlive any executor, so later steps never recompute the past.
    Steps that pass whole texts to Python set ``python_batch``, the rows of one
    batch, since Spark's default of 10,000 texts takes hundreds of megabytes.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if python_batch is None:
        return df.checkpoint()
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(python_batch))
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table of narrow rows for broadcast if it is short.

    It is counted first; a longer table is joined by a shuffle instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def row_key(docs: DataFrame) -> Column:
    """What tells a document's row from others: its id together with a hash of its text."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_key"))


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is in the column ``key`` of ``keys``.

    Null ids match null ids.  The texts stay where they are as long as the list
    is short enough to broadcast.
    """
    gone = broadcast_if_small(materialize(
        keys.select(F.col("key.doc_id").alias("__id"), F.col("key.text_key").alias("__key")).distinct()))
    same = docs["doc_id"].eqNullSafe(gone["__id"]) & (F.xxhash64(docs["text"]) == gone["__key"])
    return docs.join(gone, same, "left_anti")
