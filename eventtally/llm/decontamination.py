"""Benchmark decontamination by a broadcast hash set of test n-grams.

Texts are normalised to lower-case words.  Every run of ``ngram`` words of a
benchmark item is a window; an item with fewer words is one window.  The windows
go to all executors as a hash table.  Each document is scanned once: the hash of
the words at every position probes the table, and a hit is verified word by
word.  Nothing but hits and one row per document is shuffled.

The table holds at most ``max_windows`` windows.  A larger benchmark is split
by hash into that many blocks, each scanned for in turn, so memory stays bounded
and every window is looked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import materialize, row_key, without_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII letters and digits, and everything beyond ASCII (after lower-casing).
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_WINDOWS = 250_000


def words(text: Column) -> Column:
    """Lower-case words of a text; only A-Z are lower-cased; none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """Distinct windows: ``key`` (hash), ``gram`` (words), ``length``, ``items``.

    ``items`` lists the ids of the items that hold the window; an item without
    an id counts under the empty id.
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    w = benchmark.select(item.alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(ngram))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    w = w.select("item", "w", length.alias("length"), F.explode(starts).alias("start"))
    w = w.select("item", "length", F.slice("w", F.col("start"), F.col("length")).alias("gram"))
    return (w.groupBy("gram", "length").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("gram").alias("key"), "gram", "length", "items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, ngram: int = 10,
                       max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Which words of each document lie in a benchmark window, and whose.

    Returns one row per ``doc_id``: ``n_words``, ``hit_words`` (sorted word
    positions from 0 inside any occurrence of a window) and ``items`` (sorted
    ids of the items with a window in the document).  Rows that repeat an id
    count as one document with the hits of all.  Null and empty texts have no
    words; an empty benchmark gives no hits.  Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, ngram))
    known = windows.agg(F.count(F.lit(1)).alias("n"), F.collect_set("length").alias("lengths")).first()
    blocks = max(1, -(-known["n"] // max_windows))
    texts = docs.select("doc_id", words(F.col("text")).alias("w"))
    # One row per word, and one for a document without words.
    scan = texts.select("doc_id", "w", F.posexplode_outer("w").alias("at", "word")).drop("word")

    found = []
    for block in range(blocks):
        part = windows.where(F.pmod("key", F.lit(blocks)) == block)
        for length in sorted(known["lengths"]) or [ngram]:
            here = F.slice(F.col("w"), F.col("at") + 1, length)
            table = F.broadcast(part.where(F.col("length") == length).drop("length"))
            probed = (scan.withColumn("h", F.when(F.col("at") + length <= F.size("w"), F.xxhash64(here)))
                      .join(table, (F.col("h") == F.col("key")) & (here == F.col("gram")), "left"))
            hit = F.col("key").isNotNull()
            # The first row of a document stays in any case and brings its size.
            found.append(probed.where(hit | F.coalesce(F.col("at") == 0, F.lit(True)))
                         .select("doc_id", F.size("w").cast("long").alias("n"), "items",
                                 F.when(hit, F.sequence("at", F.col("at") + (length - 1))).alias("span")))
    hits = reduce(DataFrame.unionByName, found)
    per_doc = hits.groupBy("doc_id").agg(
        F.max("n").alias("n_words"), F.collect_list("span").alias("spans"), F.collect_list("items").alias("lists"))
    return per_doc.select("doc_id", "n_words",
                          F.array_sort(F.array_distinct(F.flatten("spans"))).alias("hit_words"),
                          F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window.

    Each row is judged by its own text, also where ids repeat or are missing.
    """
    hit = find_contamination(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark, ngram)
    return without_rows(docs, hit.where(F.size("hit_words") > 0).select(F.col("doc_id").alias("key")))


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """``docs`` with the words inside benchmark windows removed from ``text``.

    A removed word takes the separators after it along; the rest of the text,
    and every document without a hit, stays as it was.
    """
    hit = (find_contamination(docs, benchmark, ngram).where(F.size("hit_words") > 0)
           .select(F.col("doc_id").alias("__id"), F.col("hit_words").alias("__hit")))
    joined = docs.join(hit, docs["doc_id"].eqNullSafe(hit["__id"]), "left")
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
    head = F.regexp_extract("text", r"^[^0-9A-Za-z\x{80}-\x{10FFFF}]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(word + r"[^0-9A-Za-z\x{80}-\x{10FFFF}]*"), F.lit(0))
    rest = F.filter(pieces, lambda _, i: ~F.array_contains("__hit", i))
    cut = F.concat(head, F.array_join(rest, ""))
    return joined.select(*[(F.when(F.col("__hit").isNotNull(), cut).otherwise(F.col("text")).alias("text")
                            if c == "text" else docs[c]) for c in docs.columns])
