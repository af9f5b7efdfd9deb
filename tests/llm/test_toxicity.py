import random

import numpy as np
import pytest

from eventtally.llm import toxicity as tx

SCHEMA = "doc_id long, text string, score string, label string"
CLEAN = ["river", "bridge", "under", "the", "old", "flows", "window", "garden", "letter", "morning"]


def made_documents(n=1200):
    """Made-up prose; a third of it holds one of a few insults."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(CLEAN, k=rng.randrange(5, 40)), i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "stupid", "scumbag", "scumhead", "loser"]))
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(toxic)))
    return rows, labels


def test_hidden_words_are_found_and_clean_text_is_left_alone(spark):
    rows, labels = made_documents()
    prose = "old river under the bridge "
    hidden = ["1d10t", "i d i o t", "idiooot", "l.o.s.e.r", "$tup1d", "st00pid stup!d", "LOSER", "scumface"]
    plain = ["", None, "1999 42", "a b", "fl0wers 10x", "aaa", "the window", "x" * 50_000]
    new = [(5000 + i, prose + t if t is not None else None, None, None) for i, t in enumerate(hidden + plain)]
    docs = spark.createDataFrame(rows + new, SCHEMA)
    known = spark.createDataFrame([r for r in labels if r[0] % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in tx.score_toxicity(docs, known).collect()}
    assert len(got) == len(rows) + len(new) and all(0 <= s <= 1 for s in got.values())
    assert [t for i, t in enumerate(hidden) if got[5000 + i] < 0.5] == []
    assert [t for i, t in enumerate(plain) if got[5000 + len(hidden) + i] >= 0.5] == []
    held_out = [(got[i] >= 0.5) == bool(t) for i, t in labels if i % 5 == 0]
    assert np.mean(held_out) > 0.98


def test_viterbi_finds_the_likeliest_spelling():
    rng = np.random.default_rng(0)
    model = np.log(rng.dirichlet(np.ones(tx.SIGNS), tx.SIGNS ** 3))
    options = [("a", "b"), ("c", "cc"), ("i", "l"), ("e",), ("o", " o"), ("s", "z")]

    def score(text):
        at = total = 0
        for char in text:
            total += model[at, tx._sign(char)]
            at = (at * tx.SIGNS + tx._sign(char)) % tx.SIGNS ** 3
        return total

    every = [""]
    for choices in options + [(" ",)]:
        every = [t + c for t in every for c in choices]
    assert tx.restore(options, model) == max(every, key=score)


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_labels_that_say_nothing(spark, labels, expected):
    docs = spark.createDataFrame([(1, "a b", None, None), (None, None, None, None)], SCHEMA)
    scores = tx.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [r.score for r in scores.collect()] == pytest.approx([expected] * 2, abs=1e-6)
    assert tx.score_toxicity(docs.limit(0), spark.createDataFrame(labels, "doc_id long, toxic int")).collect() == []
