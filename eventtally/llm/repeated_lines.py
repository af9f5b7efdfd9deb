"""Lines that many documents share, such as menus and notices, dropped everywhere.

How many documents hold a line is kept in an index of runs: Parquet tables of
line hashes and counts, sorted by hash.  Documents arrive in batches.  A batch's
lines are merge-joined against the runs, and those that are already known to be
frequent need no more counting; the counts of the others become a run of their
own.  When ``fanout`` runs of one size have come together, they are merged into
one run of the next level, so there are only a few runs to join, and each count
is rewritten once a level.

A run's folder is named for the batches it covers.  Runs inside a wider one are
merged already and no longer read, so a job that stops half-way leaves the index
as it was, and adding a batch again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.tables import broadcast_if_small, lower_ascii, materialize
from eventtally.session import new_run_dir
from eventtally.sinks.writers import read_if_written

SPACES = " \t\n\x0b\x0c\r"
# Two independent 64-bit hashes identify a line among any number of others.
LINE = ["line", "line2"]
FANOUT = 2
# Parts that a table is added in.
BATCHES = 4


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """What lines are compared by: without ASCII white space around them, A-Z lower-cased."""
    return F.transform(split_lines(text), lambda line: lower_ascii(F.btrim(line, F.lit(SPACES))))


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("line"), F.xxhash64(F.lit(1), key).alias("line2")]


def count_lines(docs: DataFrame, batch: Column, min_chars: int = 1) -> DataFrame:
    """``(batch, line, line2, n)``: in how many documents of each batch a line occurs."""
    keys = F.array_distinct(F.filter(line_keys(F.col("text")), lambda k: F.length(k) >= min_chars))
    return (docs.select(batch.alias("batch"), F.explode(keys).alias("key")).select("batch", *_hashed(F.col("key")))
            .groupBy("batch", *LINE).agg(F.count(F.lit(1)).alias("n")))


def _runs(spark: SparkSession, index: str) -> tuple[DataFrame | None, list[tuple[int, int]]]:
    """The stored runs and the batches ``(first, last)`` that each one still in use covers."""
    table = read_if_written(lambda: spark.read.parquet(index))
    if table is None:
        return None, []
    spans = [tuple(r) for r in table.select("first", "last").distinct().collect()]
    return table, sorted(s for s in spans if not any(o[0] <= s[0] and s[1] <= o[1] for o in spans if o != s))


def _of(table: DataFrame, spans: list[tuple[int, int]]) -> DataFrame:
    wanted = [(F.col("first") == first) & (F.col("last") == last) for first, last in spans]
    return table.where(reduce(Column.__or__, wanted, F.lit(False))).select(*LINE, "n")


def _write_run(counts: DataFrame, index: str, first: int, last: int) -> None:
    """A run sorted by hash; its folder appears when all of it is written."""
    # A line of its own keeps the folder in being where a batch has nothing to count.
    mark = counts.sparkSession.range(1).select(*[F.lit(None).cast("long").alias(c) for c in LINE], F.lit(0).cast("long").alias("n"))
    (counts.select(*LINE, "n").unionByName(mark)
     .withColumns({"first": F.lit(first), "last": F.lit(last)})
     .sortWithinPartitions("first", "last", *LINE)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("first", "last").parquet(index))


def add_batch(index: str, batch: int, counts: DataFrame, min_documents: int, fanout: int = FANOUT) -> None:
    """Add the line counts of batch number ``batch`` (from 0, in order) to the index.

    An index keeps to one ``min_documents``: lines with that many documents in
    one run are settled and not counted further.
    """
    table, spans = _runs(counts.sparkSession, index)
    if spans and batch <= spans[-1][1]:
        return
    if spans:
        settled = _of(table, spans).where(F.col("n") >= min_documents).select(*LINE)
        counts = counts.join(settled.hint("merge"), LINE, "left_anti")
    _write_run(counts, index, batch, batch)
    spans.append((batch, batch))
    while True:
        table, spans = _runs(counts.sparkSession, index)
        size = spans[-1][1] - spans[-1][0] + 1
        full = [s for s in spans[-fanout:] if s[1] - s[0] + 1 == size]
        if len(full) < fanout:
            return
        merged = _of(table, full).where("line is not null").groupBy(*LINE).agg(F.sum("n").alias("n"))
        _write_run(merged, index, full[0][0], full[-1][1])


def frequent_lines(spark: SparkSession, index: str, min_documents: int) -> DataFrame:
    """``(line, line2)`` of every line that ``min_documents`` documents or more hold."""
    table, spans = _runs(spark, index)
    if table is None:
        return spark.createDataFrame([], "line long, line2 long")
    return (_of(table, spans).where("line is not null").groupBy(*LINE).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_documents).select(*LINE))


def drop_lines(docs: DataFrame, frequent: DataFrame, min_chars: int = 1) -> DataFrame:
    """``docs`` without the ``frequent`` lines in ``text``, and with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts a text's lines before.  A text without frequent lines
    stays as it was, a null one becomes empty.  What is dropped depends on
    the text alone, so rows that repeat or lack an id are each treated right.
    Other columns are kept, but for those named like the two counts.
    """
    frequent = broadcast_if_small(materialize(frequent.toDF("f", "f2")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
    lines = lines.where(F.length("key") >= min_chars).select("doc_id", "text_key", "at", *_hashed(F.col("key")))
    # Only the places of frequent lines are shuffled, not the lines.
    hits = lines.join(frequent, (F.col("line") == F.col("f")) & (F.col("line2") == F.col("f2")), "left_semi")
    places = materialize(hits.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
                         .agg(F.sort_array(F.collect_set("at")).alias("__at")))
    # Most documents may have such a line, so both sides are shuffled; the hint spares the texts a sort.
    rows = docs.join(places.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(places["__id"]) & (F.xxhash64(docs["text"]) == places["__key"]), "left")
    rows = rows.withColumn("__lines", split_lines(docs["text"]))
    # What lies between one dropped line and the next stays.
    ends = F.concat("__at", F.array(F.size("__lines")))
    after = lambda i: F.when(i > 0, F.get("__at", i - 1) + 1).otherwise(0)
    kept = F.flatten(F.transform(ends, lambda end, i: F.slice("__lines", after(i) + 1, end - after(i))))
    text = F.when(F.col("__at").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.array_join(kept, "\n"))
    counts = [F.size("__lines").cast("long").alias("n_lines"), F.coalesce(F.size("__at"), F.lit(0)).cast("long").alias("n_dropped")]
    return rows.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns
                         if c not in ("n_lines", "n_dropped")], *counts)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, index: str | None = None) -> DataFrame:
    """:func:`drop_lines` for the lines that at least ``min_documents`` of ``docs`` hold.

    Each row is a document.  The table is read once for the counts and added to
    a new index in parts, dealt by hash.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    index = index or new_run_dir(spark, "lines")
    deal = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BATCHES)).cast("int")
    counts = materialize(count_lines(docs, deal, min_chars))
    for batch in range(BATCHES):
        add_batch(index, batch, counts.where(F.col("batch") == batch).drop("batch"), min_documents)
    return drop_lines(docs, frequent_lines(spark, index, min_documents), min_chars)
