"""Ranked lexical search of many questions over a whole corpus.

Documents are scored by the terms they share with a question, rare terms
weighing more and repeats less and less, as in BM25.  Every task inverts its
documents into posting lists of the terms that are asked for, a block at a time,
and finds each question's best documents in a block in two steps:

* the short lists, those of rare terms, are summed up into accumulators, a term
  at a time;
* the accumulators then act as one more list, with a bound on its scores, beside
  the long lists.  Documents that only lists of too low a bound hold are never
  looked at, and the others drop out as soon as what the remaining lists could
  add would not bring them among the best.  Long lists are searched for
  the documents still in question instead of being read.

The best documents of all tasks are ranked together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import TEXTS_PER_BATCH, lower_ascii, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same classes for the bytes of a text: A-Z become a-z, what separates terms becomes a blank.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Terms of a document that count as average length, as parts in a hundred, against its own length.
LENGTH_SHARE = 90
# Terms inverted at once inside a task.
BLOCK_TERMS = 1 << 21
# A list is short if it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 16
# Question terms sent to the executors at once; more questions take more passes.
MAX_TERMS = 200_000
NO_ID = -(1 << 63)


def blocks(batches: Iterator[pd.DataFrame], known: dict[bytes, int], size: int = BLOCK_TERMS):
    """Posting lists of the ``known`` terms, for a block of whole documents at a time.

    Yields ``(ids, lengths, starts, docs, tf)``: the documents' ids and numbers of
    terms, and for term ``t`` the entries ``starts[t]:starts[t + 1]`` of ``docs``
    (places in ``ids``, rising) and ``tf`` (occurrences there).
    """
    ids, lengths, held, total = [], [], [], 0

    def invert():
        doc = np.repeat(np.arange(len(ids)), [len(h) for h in held])
        term = np.concatenate(held) if held else np.empty(0, np.int64)
        key, tf = np.unique((term * len(ids) + doc)[term >= 0], return_counts=True)
        starts = np.searchsorted(key, np.arange(len(known) + 1) * len(ids))
        return np.array(ids, np.int64), np.array(lengths, np.int64), starts, key % len(ids), tf

    for batch in batches:
        for doc_id, text in zip(batch.doc_id, batch.text):
            terms = (text or "").encode("utf-8", "replace").translate(FOLDED).split()
            ids.append(doc_id)
            lengths.append(len(terms))
            held.append(np.fromiter(map(known.get, terms, repeat(-1)), np.int64, len(terms)))
            total += len(terms)
            if total >= size:
                yield invert()
                ids, lengths, held, total = [], [], [], 0
    if ids:
        yield invert()


class Best:
    """The ``k`` best documents seen so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def bar(self) -> int:
        """The score below which a document no longer matters; 1 as long as there is room."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar()
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def best_in_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add a block's best documents to ``best``; ``lists`` has places in ``ids`` and scores for each term."""
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: len(x[0]))
    short = [x for x in lists if len(x[0]) <= SHORT_SHARE * len(ids)]
    sums = np.zeros(len(ids), np.int64)
    for docs, scores in short:
        sums[docs] += scores
    held = np.flatnonzero(sums)
    rest = [(held, sums[held])] if len(held) else []
    # By bound, lowest first: documents found only in the first lists cannot reach the bar.
    rest = sorted(rest + lists[len(short):], key=lambda x: x[1].max())
    bounds = np.cumsum([x[1].max() for x in rest])
    needed = int(np.searchsorted(bounds, best.bar()))
    total = np.zeros(len(ids), np.int64)
    for docs, scores in rest[needed:]:
        total[docs] += scores
    asked = np.flatnonzero(total)
    for i in range(needed - 1, -1, -1):
        asked = asked[total[asked] + bounds[i] >= best.bar()]
        docs, scores = rest[i]
        at = np.minimum(np.searchsorted(docs, asked), len(docs) - 1)
        found = docs[at] == asked
        total[asked[found]] += scores[at[found]]
    best.add(ids[asked], total[asked])


def _search(docs: DataFrame, questions: list[list[bytes]], k: int) -> DataFrame:
    """``(question, doc_id, score)``: candidates for the best ``k`` of each question, ``k`` a task at most."""
    spark = docs.sparkSession
    known = {t: i for i, t in enumerate(sorted(set().union(*questions)))}
    asked = [np.array([known[t] for t in q], np.int64) for q in questions]
    sent = spark.sparkContext.broadcast((known, asked))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, _ = sent.value
        sums = np.zeros(len(known) + 2, np.int64)  # documents by term, then all documents and all terms
        for _, lengths, starts, _, _ in blocks(batches, known):
            sums += np.concatenate([np.diff(starts), [np.count_nonzero(lengths), lengths.sum()]])
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"at": at, "n": sums[at]})

    counted = materialize(texts.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")),
                          TEXTS_PER_BATCH).toArrow()
    sums = np.zeros(len(known) + 2, np.int64)
    sums[counted["at"].to_numpy()] = counted["n"].to_numpy()
    df, n_docs, n_terms = sums[:-2], int(sums[-2]), max(1, int(sums[-1]))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, asked = sent.value
        best = [Best(k) for _ in asked]
        for ids, lengths, starts, places, tf in blocks(batches, known):
            slack = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
            scores = np.repeat(weights, np.diff(starts)) * (10 ** 9 * tf // (1000 * tf + 8 * slack[places]))
            named = ids != NO_ID
            for terms, found in zip(asked, best):
                lists = [(places[a:b], scores[a:b]) for a, b in zip(starts[terms], starts[terms + 1])]
                if not named.all():
                    lists = [(p[named[p]], s[named[p]]) for p, s in lists]
                best_in_block(lists, ids, found)
        yield pd.DataFrame({"question": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
                            "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})

    return materialize(texts.mapInPandas(score, "question long, doc_id long, score long"), TEXTS_PER_BATCH)


def search(docs: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each of ``questions``.

    ``docs`` has ``doc_id`` and ``text``, ``questions`` has ``item_id`` and
    ``text``.  Only documents with a score above 0 are listed, equal scores by
    ascending id.  A question's terms count once each; questions that repeat an
    id are one question.  Null and empty texts have no terms.  Documents
    without an id count in the statistics but are not listed; rows that repeat an
    id are ranked one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    terms = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERM), F.lit(0))
    asked = materialize(questions.select("item_id", F.explode(terms).alias("term")).distinct()
                        .groupBy("item_id").agg(F.collect_list("term").alias("terms")))
    passes = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // MAX_TERMS))
    found = []
    for number in range(passes):
        mine = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if mine:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(mine)],
                                          f"question long, item_id {questions.schema['item_id'].dataType.simpleString()}")
            best = _search(docs, [[t.encode() for t in r.terms] for r in mine], k)
            found.append(best.join(F.broadcast(names), "question"))
    if not found:
        return asked.selectExpr("item_id", "1 rank", "0L doc_id", "0L score").limit(0)
    # Spark keeps the first k of every partition before it brings a question's rows together.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return (everything.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
