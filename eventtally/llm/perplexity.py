"""Text quality by perplexity under a Kneser-Ney model of trusted text.

The model predicts each byte of a text from the ``ORDER - 1`` bytes before it,
with interpolated modified Kneser-Ney smoothing.  Bytes keep the event space
small and need no tokenizer, so one model serves every language and script.

* **Counting.** Tasks count the n-grams of their texts; one shuffle adds the
  counts up.  All lower orders, discounts and back-off weights follow from that
  table by aggregations and joins.
* **Scoring.** The finished table is split into shards of bounded size by the
  two bytes before the predicted one.  An n-gram and everything it backs off to
  (down to pairs, which every shard holds) lie in one shard.  One shard at a time
  is sent to the executors and joined to the positions it covers; a document's
  score is the sum over shards.  Texts are never shuffled, and no count is left out.
* **Deciding.** Each language has its own threshold, set from the quantile of
  its trusted texts' perplexity.  A model finds the texts it learned from far
  likelier than new ones of the same quality, so no text is judged by a model
  that has seen it: texts are dealt into two halves, the trusted ones of each half
  make a model, and it scores the other half.  Both models are counted, smoothed
  and looked up together, as rows of one table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import TEXTS_PER_BATCH, broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 5
# Bytes handled at once inside a task; longer texts are worked through in pieces.
PIECE = 1 << 20
# N-grams in one shard, 16 bytes each in every Python worker.
SHARD_GRAMS = 2_000_000
# Each of two models scores the texts that the other one may have learned from.
MODELS = 2
PAD = b"\n" * (ORDER - 1)


def _pieces(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(grams, text number)`` of every byte, in arrays of about ``PIECE`` entries.

    A gram packs a byte and the ``ORDER - 1`` bytes before it into one integer.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        data = PAD + (text or "").encode("utf-8", "replace")
        for at in range(0, len(data) - ORDER + 1, PIECE):
            part = np.frombuffer(data[at:at + PIECE + ORDER - 1], np.uint8).astype(np.int64)
            gram = part[ORDER - 1:].copy()
            for back in range(1, ORDER):
                gram |= part[ORDER - 1 - back:len(part) - back] << (8 * back)
            held.append((gram, np.full(len(gram), number)))
            size += len(gram)
            if size >= PIECE:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def gram_counts(texts: DataFrame) -> DataFrame:
    """``(model, gram, n)``: how often n-grams of the highest order occur in the ``text`` of each ``model``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, rows in batch.groupby("model"):
                for grams, _ in _pieces(rows.text):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"model": model, "gram": gram, "n": n})

    return (texts.select("model", "text").mapInPandas(count, "model int, gram long, n long")
            .groupBy("model", "gram").agg(F.sum("n").alias("n")))


def _discounts(levels: dict[int, DataFrame]) -> dict[int, Column]:
    """What each level takes off a gram's count ``n``, for every ``model``, from the numbers of rare grams."""
    rare = [F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]
    counted = reduce(DataFrame.unionByName, [rows.groupBy("model").agg(*[c.alias(f"n{i}") for i, c in enumerate(rare, 1)])
                                             .withColumn("level", F.lit(k)) for k, rows in levels.items()])
    cut = dict.fromkeys(levels, F.lit(0.5))
    for r in counted.collect():  # a row per model and level
        y = r.n1 / (r.n1 + 2 * r.n2) if r.n1 else 0.0
        # Kept above 0 so that nothing is impossible.
        own = [min(float(i), max(0.1, i - (i + 1) * y * b / a)) if a else 0.5 * i
               for i, a, b in ((1, r.n1, r.n2), (2, r.n2, r.n3), (3, r.n3, r.n4))]
        own = F.when(F.col("n") == 1, own[0]).when(F.col("n") == 2, own[1]).otherwise(own[2])
        cut[r.level] = F.when(F.col("model") == r.model, own).otherwise(cut[r.level])
    return cut


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The smoothed models as rows ``(model, size, gram, value)``.

    For ``size`` 1 to ``ORDER``, ``value`` is the log probability of the gram's
    last byte after the others.  For ``size`` 0 to ``1 - ORDER`` it is the log
    weight that the context of ``-size`` bytes gives to the next shorter one.
    """
    levels = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):  # below the top, what counts is the number of different preceding bytes
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        levels[k] = materialize(levels[k + 1].groupBy("model", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    cuts, model, below = _discounts(levels), [], None
    for k in range(1, ORDER + 1):
        grams = levels[k].withColumn("context", F.shiftright("gram", 8)).withColumn("cut", cuts[k])
        contexts = grams.groupBy("model", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
        rows = grams.join(contexts, ["model", "context"]).withColumn("own", (F.col("n") - F.col("cut")) / F.col("total"))
        rest = F.col("spare") / F.col("total")
        if below is None:
            rows = rows.select("model", "gram", (F.col("own") + rest / 256).alias("p"))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1))
            rows = (rows.withColumn("shorter", shorter).join(below, ["model", "shorter"])
                    .select("model", "gram", (F.col("own") + rest * F.col("q")).alias("p")))
        rows = materialize(rows)
        below = rows.select("model", F.col("gram").alias("shorter"), F.col("p").alias("q"))
        model += [rows.select("model", F.lit(k).alias("size"), "gram", F.log("p").alias("value")),
                  contexts.select("model", F.lit(1 - k).alias("size"), F.col("context").alias("gram"), F.log(rest).alias("value"))]
    return materialize(reduce(DataFrame.unionByName, model))


def _look_up(table: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which grams the sorted table holds, and the values of those."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(grams), bool), values
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    known = keys[at] == grams
    return known, values[at[known]]


def _log_probability(model: dict, grams: np.ndarray) -> np.ndarray:
    """Log probability of each gram's last byte, backing off to shorter grams."""
    score, left = np.zeros(len(grams)), np.arange(len(grams))
    for size in range(ORDER, 0, -1):
        gram = grams[left] & ((1 << 8 * size) - 1)
        known, value = _look_up(model[size], gram)
        score[left[known]] += value
        left, gram = left[~known], gram[~known]
        known, value = _look_up(model[1 - size], gram >> 8)
        score[left[known]] += value
    score[left] -= np.log(256)
    return score


def _tables(rows: DataFrame) -> dict:
    """One shard of the models as sorted arrays, by model and size."""
    columns = rows.select(F.col("model").cast("byte"), F.col("size").cast("byte"), "gram", F.col("value").cast("float")).toArrow()
    model, size, gram, value = (columns[c].to_numpy() for c in ("model", "size", "gram", "value"))
    tables = {}
    for m in range(MODELS):
        tables[m] = {}
        for k in range(1 - ORDER, ORDER + 1):
            own = np.flatnonzero((model == m) & (size == k))
            own = own[np.argsort(gram[own])]
            tables[m][k] = gram[own], value[own]
    return tables


def log_probabilities(docs: DataFrame, model: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``(doc_id, lang, text_key, n_bytes, log_p)``: each text's size and log probability.

    ``docs`` says by ``model`` which one scores a text.  Rows that agree in id,
    language and text (``text_key``, a hash) give one row.
    """
    spark = docs.sparkSession
    shards = max(1, -(-model.count() // shard_grams))
    # The two bytes before the predicted one; grams too short to hold them go to every shard.
    pair = F.when(F.col("size") > 0, F.shiftright("gram", 8)).otherwise(F.col("gram"))
    everywhere = F.col("size").isin(2, 1, 0, -1)
    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "model", "text")
    keys = ["doc_id", "lang", "text_key"]
    parts = []
    for shard in range(shards):
        mine = F.pmod(pair.bitwiseAND(F.lit(65535)) * 40503, F.lit(65536)) % shards == shard
        sent = spark.sparkContext.broadcast(_tables(model.where(everywhere | mine)))

        def score(batches: Iterator[pd.DataFrame], sent=sent, shard=shard) -> Iterator[pd.DataFrame]:
            for batch in batches:
                log_p, n = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
                scored_by = batch.model.to_numpy()
                for grams, row in _pieces(batch.text):
                    if shards > 1:
                        own = (grams >> 8 & 65535) * 40503 % 65536 % shards == shard
                        grams, row = grams[own], row[own]
                    for m, tables in sent.value.items():
                        its = scored_by[row] == m
                        log_p += np.bincount(row[its], _log_probability(tables, grams[its]), len(batch))
                    n += np.bincount(row, minlength=len(batch))
                yield batch[keys].assign(n_bytes=n, log_p=log_p)

        parts.append(materialize(texts.mapInPandas(
            score, "doc_id long, lang string, text_key long, n_bytes long, log_p double"), TEXTS_PER_BATCH))
        sent.destroy()  # the scores are written; only one shard is held at a time
    # A repeated row comes once more from every shard, so the mean over all times the shards is the sum for one.
    return (reduce(DataFrame.unionByName, parts).groupBy(*keys)
            .agg((F.sum("n_bytes") * shards / F.count(F.lit(1))).cast("long").alias("n_bytes"),
                 (F.sum("log_p") * shards / F.count(F.lit(1))).alias("log_p")))


def text_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999, prior_bytes: int = 100) -> DataFrame:
    """``(doc_id, lang, text_key, n_bytes, perplexity, threshold, keep)`` for every document.

    ``trusted`` lists the ids (``doc_id``) of the texts to learn from.  A
    document is kept if its perplexity per byte is at most its language's
    threshold, the ``quantile`` of the trusted documents in that language.  All
    are scored by a model that has not seen their text.
    Short texts say little, so every score counts ``prior_bytes`` bytes of the
    language's average text along; an empty or null text is thus average and
    kept.  A language without trusted text takes the threshold over all
    languages, null is a language of its own, and without any trusted text
    everything is kept.  Rows that agree in id, language and text (``text_key``)
    give one row.  Other columns are ignored.
    """
    ids = broadcast_if_small(materialize(trusted.select(F.col("doc_id").alias("__id")).distinct()))
    # Copies of a text share its half, or a model would have seen it after all.
    half = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(MODELS)), F.lit(0)).cast("int")
    known = docs.join(ids, docs["doc_id"] == ids["__id"], "left_semi").select("text", half.alias("model"))
    model = kneser_ney(materialize(gram_counts(known), TEXTS_PER_BATCH))
    scored = materialize(log_probabilities(docs.select("doc_id", "lang", "text", (1 - half).alias("model")), model))
    learned = scored.join(ids, scored["doc_id"] == ids["__id"], "left_semi")
    means = materialize(learned.groupBy("lang").agg((-F.sum("log_p") / F.sum("n_bytes")).alias("mean")))
    overall = learned.agg(-F.sum("log_p") / F.sum("n_bytes")).first()[0] or 0.0

    def smoothed(rows: DataFrame) -> DataFrame:
        m = F.broadcast(means.withColumnRenamed("lang", "l"))  # one row per language
        mean = F.coalesce("mean", F.lit(overall))
        return (rows.join(m, rows["lang"].eqNullSafe(m["l"]), "left")
                .withColumn("perplexity", F.exp((mean * prior_bytes - F.col("log_p")) / (F.col("n_bytes") + prior_bytes))))

    learned = smoothed(learned)
    cut = F.percentile_approx("perplexity", F.lit(quantile), F.lit(100_000))
    limits = F.broadcast(materialize(learned.groupBy(F.col("lang").alias("of")).agg(cut.alias("own"))))
    fallback = learned.agg(cut).first()[0]
    scored = smoothed(scored)
    threshold = F.coalesce("own", F.lit(fallback).cast("double"))
    return (scored.join(limits, scored["lang"].eqNullSafe(limits["of"]), "left")
            .select("doc_id", "lang", "text_key", "n_bytes", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("keep")))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999) -> DataFrame:
    """``docs`` without the documents that :func:`text_quality` does not keep."""
    rejected = text_quality(docs, trusted, quantile).where(~F.col("keep")).select("doc_id", "lang", "text_key").distinct()
    gone = broadcast_if_small(materialize(rejected.toDF("__id", "__lang", "__key")))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["__id"]) & docs["lang"].eqNullSafe(gone["__lang"])
                     & (F.xxhash64(docs["text"]) == gone["__key"]), "left_anti")
