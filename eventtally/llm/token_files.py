"""Documents and their token counts in flat token files without an index.

Such a file is nothing but token ids in a row; a separator id ends each document.
Files are read as blocks of fixed size that know nothing of documents, each by
the task that searches it.  Each
block is searched for separators as one array.  Where a document begins follows
from the last separator before it, which may lie many blocks back: a prefix scan
over one small row per block carries it, and the number of documents so far.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 22
BLOCKS_PER_TASK = 32
# Blocks handed to a Python worker at a time.
BLOCKS_PER_BATCH = 8


FOUND = "file string, block long, size long, ends array<long>"


def open_file(path: str) -> pyarrow.NativeFile:
    """A file of a folder that all executors reach, open for reading at any place."""
    if path.startswith("file:"):  # as Spark writes it, with signs that a URI would escape
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def separators_in_files(spark: SparkSession, path: str, separator: int, dtype: str, block_bytes: int) -> DataFrame:
    """``FOUND`` rows of the token files in ``path``, read range by range.

    Spark only lists the files.  Each range is a row of its own, and the tasks that
    get the rows read nothing but their ranges, so one huge file is shared by
    many tasks and no token leaves the task that reads it.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select(F.col("path").alias("file"), "length"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))
    tasks = (listed.agg(F.sum("length")).first()[0] or 0) // (BLOCKS_PER_TASK * block_bytes)
    ranges = listed.select("file", F.posexplode(starts).alias("block", "at")).repartition(
        max(tasks, spark.sparkContext.defaultParallelism), "file", "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block, at in zip(batch.file, batch.block, batch["at"]):
                with open_file(file) as f:
                    f.seek(at)
                    tokens = np.frombuffer(f.read(block_bytes), dtype)
                yield pd.DataFrame({"file": [file], "block": [block], "size": [len(tokens)],
                                    "ends": [np.flatnonzero(tokens == separator)]})

    return ranges.mapInPandas(search, FOUND)


def count_file_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(file, document, start, tokens)`` for every document of the token files in a folder, of any size.

    The columns are those of :func:`count_tokens`, ``file`` being the whole path.
    The folder must be one that PyArrow's file systems open too, such as a shared
    mount, HDFS or S3.  ``block_bytes`` is a multiple of a token's size.
    """
    return documents_between(materialize(separators_in_files(spark, path, separator, dtype, block_bytes)))


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """``(file, document, start, tokens)`` for every document of every file.

    ``blocks`` has ``file``, ``block`` (its place in the file, from 0) and
    ``data``, whole tokens of the numpy type ``dtype``.  ``document`` counts from
    0 in its file, ``start`` is its first token's position, and ``tokens`` leaves
    the separator out, so two separators in a row hold an empty document.  Tokens
    after the last separator are a document too.  Null blocks are empty.  Blocks
    that repeat are counted once.  Other columns are ignored.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [np.frombuffer(d or b"", dtype) for d in batch.data]
            yield pd.DataFrame({"file": batch.file, "block": batch.block, "size": [len(t) for t in tokens],
                                "ends": [np.flatnonzero(t == separator) for t in tokens]})

    found = blocks.select("file", "block", "data").mapInPandas(search, FOUND)
    return documents_between(materialize(found.dropDuplicates(["file", "block"]), BLOCKS_PER_BATCH))


def documents_between(found: DataFrame) -> DataFrame:
    """The documents between the separators of all blocks; ``found`` has ``FOUND`` columns and each block once."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marks = found.select("file", "block", "size", F.size("ends").alias("n"),
                         F.try_element_at("ends", F.lit(-1)).alias("last"))
    marks = marks.withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    marks = materialize(marks.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                        .withColumn("since", F.coalesce(F.max(F.col("base") + F.col("last") + 1).over(earlier), F.lit(0))))

    keys = marks.select(F.col("file").alias("f"), F.col("block").alias("b"), "base", "first", "since")
    ended = found.where(F.size("ends") > 0).join(keys, F.col("file").eqNullSafe(F.col("f")) & F.col("block").eqNullSafe(F.col("b")))
    begins = F.concat(F.array(F.col("since") - F.col("base")), F.transform("ends", lambda e: e + 1))
    ended = (ended.select("file", "base", "first", F.posexplode(F.arrays_zip(
                F.slice(begins, 1, F.size("ends")).alias("begin"), F.col("ends").alias("end"))).alias("at", "d"))
             .select("file", (F.col("first") + F.col("at")).alias("document"), (F.col("base") + F.col("d.begin")).alias("start"),
                     (F.col("d.end") - F.col("d.begin")).alias("tokens")))
    totals = marks.groupBy("file").agg(F.sum("size").alias("size"), F.sum("n").alias("document"),
                                       F.coalesce(F.max(F.col("base") + F.col("last") + 1), F.lit(0)).alias("start"))
    rest = totals.where("size > start").select("file", "document", "start", (F.col("size") - F.col("start")).alias("tokens"))
    return ended.unionByName(rest)
