"""Toxic text, also when it is disguised: restore words first, then score them.

Writers hide words by look-alike characters (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idiooot``).  Each disguised piece is a
lattice of possible spellings; a Viterbi search picks the likeliest one under a
character model, counted over the whole corpus.

What is toxic is learned from labelled documents.  Words and word beginnings
(languages inflect) that are far more frequent in toxic documents become the
candidates of a sparse logistic regression, whose few weights score every text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import TEXTS_PER_BATCH, broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Letters that digits and signs stand for in leetspeak.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?=.*[0-9@$!|+])[\w@$!|+]{3,}")
SPACED = re.compile(r"(?<!\w)[\w@$!|+](?:[ .\-_*~][\w@$!|+]){3,}(?!\w)")
# A letter three times, or three doubled letters in a row.
REPEATED = re.compile(r"([^\W\d_])\1(?:\1|([^\W\d_])\2([^\W\d_])\3)")
# The character model knows a-z and one sign for everything else, four at a time.
SIGNS, CONTEXT = 27, 3
PREFIXES = (4, 5, 6)
# Labelled documents to learn from, about; every document is scored.
TRAINING_ROWS = 12_000
PIECE = 1 << 20


def _sign(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 0


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a sign after the three before it, counted over all texts.

    The table has ``27 ** 4`` entries whatever the size of the corpus.
    """
    sign_of = np.array([_sign(chr(b).lower()) if b < 128 else 0 for b in range(256)], np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = "\n\n\n".join(t or "" for t in batch.text).encode("utf-8", "replace")
            for at in range(0, len(data), PIECE):
                s = sign_of[np.frombuffer(data[at:at + PIECE + CONTEXT], np.uint8)]
                if len(s) > CONTEXT:
                    gram, n = np.unique(((s[:-3] * SIGNS + s[1:-2]) * SIGNS + s[2:-1]) * SIGNS + s[3:], return_counts=True)
                    yield pd.DataFrame({"gram": gram, "n": n})

    counts = materialize(docs.select("text").mapInPandas(count, "gram long, n long")
                         .groupBy("gram").agg(F.sum("n").alias("n")), TEXTS_PER_BATCH).toArrow()
    table = np.zeros(SIGNS ** 4)
    table[counts["gram"].to_numpy()] = counts["n"].to_numpy()
    p = np.full(SIGNS, 1 / SIGNS)  # each order leans on the next shorter one
    for order in range(1, 5):
        n = table.reshape(-1, SIGNS ** order).sum(0).reshape(-1, SIGNS)
        p = (n + 5 * np.tile(p, (len(n) // len(np.atleast_2d(p)), 1))) / (n.sum(1, keepdims=True) + 5)
    return np.log(p).astype(np.float32)


def restore(options: list[tuple[str, ...]], model: np.ndarray) -> str:
    """The likeliest string that takes one of the options at each place."""
    paths = {0: (0.0, "")}
    for choices in options + [(" ",)]:
        longer: dict[int, tuple[float, str]] = {}
        for state, (score, text) in paths.items():
            for choice in choices:
                at, total = state, score
                for char in choice:
                    sign = _sign(char)
                    total += float(model[at, sign])
                    at = (at * SIGNS + sign) % SIGNS ** CONTEXT
                if at not in longer or total > longer[at][0]:
                    longer[at] = total, text + choice
        paths = longer
    return max(paths.values())[1]


def spellings(piece: str, spaced: bool) -> list[tuple[str, ...]]:
    """The lattice of a disguised piece: what each character, or run of one, may stand for."""
    if spaced:  # words may begin anywhere
        return [tuple(s + c for c in LEET.get(x, x) for s in ("", " ")) for x in piece[::2]]
    runs = [(m[1], len(m[0])) for m in re.finditer(r"(?s)(.)\1*", piece)]
    doubled = all(n > 1 for _, n in runs)
    return [tuple(c * k for c in LEET.get(x, x) for k in ((1, 2) if n > 2 or doubled else (n,))) for x, n in runs]


def make_reader(model: np.ndarray):
    """A function from a text to the set of its words, written and restored."""
    @lru_cache(200_000)
    def restored(piece: str, spaced: bool = False) -> tuple[str, ...]:
        return tuple(restore(spellings(piece, spaced), model).split())

    def read(text: str | None) -> set[str]:
        text = (text or "").lower()
        words = set(WORD.findall(text))
        hidden = set()
        for token in set(text.split()):
            if not token.isalpha():
                token = token.strip(".,;:?\"'()[]")
                for piece in {token, token.rstrip("!|+")}:
                    if DISGUISED.fullmatch(piece):
                        hidden.update(restored(piece))
        for m in SPACED.finditer(text):
            hidden.update(restored(m[0], True))
        if REPEATED.search(text):
            for word in words:
                if REPEATED.search(word):
                    hidden.update(restored(word))
        return words | hidden

    return read


def _signals(words: set[str]) -> set[str]:
    """The words and, marked by a star, their beginnings."""
    return words | {w[:k] + "*" for k in PREFIXES for w in words if len(w) >= k}


def _learn(docs: DataFrame, labels: DataFrame, model, seed: int) -> tuple[dict[str, float], float]:
    """Weights of toxic signals and the intercept."""
    spark = docs.sparkSession
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("__id"), F.col("toxic").cast("double").alias("label"))
    known = materialize(known.groupBy("__id").agg(F.max("label").alias("label")))
    every = max(1, known.count() // TRAINING_ROWS)
    known = broadcast_if_small(materialize(known.where(F.pmod(F.xxhash64("__id", F.lit(seed)), F.lit(every)) == 0)))
    sample = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("__id")).select("label", "text")

    sizes = {r["label"] > 0: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}, (20.0 if True in sizes else -20.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, seen = make_reader(model.value), Counter()
        for batch in batches:
            for text in batch.text:
                seen.update(_signals(read(text)))
        yield pd.DataFrame({"signal": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    def chosen(rows: DataFrame):
        return spark.sparkContext.broadcast(set(rows.select("signal").toArrow()["signal"].to_pylist()))

    # Only what several toxic documents have can tell, which leaves little to count in the others.
    possible = chosen(materialize(sample.where("label > 0").mapInPandas(count, "signal string, n long")
                                  .groupBy("signal").agg(F.sum("n").alias("n")).where("n >= 3"), TEXTS_PER_BATCH))

    def look_for(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = make_reader(model.value)
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "signals": [list(_signals(read(t)) & possible.value) for t in batch.text]})

    seen = materialize(sample.mapInPandas(look_for, "label double, signals array<string>"), TEXTS_PER_BATCH)
    toxic, clean = F.count(F.when(F.col("label") > 0, 1)), F.count(F.when(F.col("label") <= 0, 1))
    telling = chosen(seen.select("label", F.explode("signals").alias("signal")).groupBy("signal")
                     .agg(((toxic + 0.5) / (sizes[True] + 1.0)).alias("toxic"), ((clean + 0.5) / (sizes[False] + 1.0)).alias("clean"))
                     .where("toxic > 8 * clean"))
    if not telling.value:
        share = sizes[True] / (sizes[True] + sizes[False])
        return {}, float(np.log(share / (1 - share)))

    def keep_telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(signals=[sorted(telling.value.intersection(s)) for s in batch.signals])

    # Copies of a text count less than as many different texts.
    rows = materialize(seen.mapInPandas(keep_telling, "label double, signals array<string>")
                       .groupBy("label", "signals").agg(F.sqrt(F.count(F.lit(1))).alias("weight")).coalesce(4))
    vocabulary = CountVectorizer(inputCol="signals", outputCol="features", binary=True, vocabSize=1 << 20).fit(rows)
    fitted = LogisticRegression(weightCol="weight", regParam=0.0003, elasticNetParam=0.9, standardization=False,
                                maxIter=60).fit(vocabulary.transform(rows))
    weights = fitted.coefficients.toArray()
    return {s: float(w) for s, w in zip(vocabulary.vocabulary, weights) if w}, float(fitted.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely its text is toxic, 0 to 1.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) says what to learn from; nothing but
    the text enters a score.  Rows without a label value are ignored, and an id
    that is labelled both ways counts as toxic.  A null text is scored as an empty one.  If all
    labels agree, so do the scores; without labels they are 0.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(character_model(docs))
    weights, intercept = _learn(docs, labels, model, seed)
    # By kind of signal: whole words, and beginnings of each length.
    by_size = {k: {s.rstrip("*"): w for s, w in weights.items() if (len(s) - 1 if s[-1] == "*" else None) == k}
               for k in (None, *PREFIXES)}
    sent = spark.sparkContext.broadcast(by_size)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, known = make_reader(model.value), sent.value
        for batch in batches:
            total = []
            for text in batch.text:
                words = read(text)
                total.append(intercept + sum(w[s] for k, w in known.items() for s in {x[:k] for x in words} & w.keys()))
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return materialize(docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double"), TEXTS_PER_BATCH)
