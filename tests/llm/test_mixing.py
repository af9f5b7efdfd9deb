import random

import pytest
from pyspark.sql import functions as F

from eventtally.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def plain_targets(sizes, share=1.5, weights=(5, 2, 1), most=2.0):
    """Share by weight, cut at the limit and share the excess again until none is left."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        if not open_:
            break
        total, given = sum(weight[s] for s in open_), 0.0
        for s in open_:
            add = min(left * weight[s] / total, most * sizes[s] - target[s])
            target[s] += add
            given += add
        left -= given
    return target


def made_documents(n=1500):
    """Made-up documents: one source with a third of all rows, many equal sizes, odd rows."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        source = rng.choice(["a", "a", "a", "b", "é", "Z", "c", None, "tiny"] if i % 97 else ["tiny"])
        words = rng.choice([7, 7, 7, rng.randrange(0, 90)])
        rows.append((i, "w x " * words, source, "clash", None))
    return rows + [(n, None, "b", None, None), (n + 1, " ", "blank", None, None)]


def test_targets_and_taken_words(spark):
    docs = spark.createDataFrame(made_documents(), SCHEMA)
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), rows_per_bucket=100).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        assert r["size"] == (len([w for w in r.text.split(" ") if w]) if r.text else 0)
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 * largest[s], s


def test_reruns_agree_whatever_the_partitions(spark):
    docs = spark.createDataFrame(made_documents(300), SCHEMA)
    first, second = (mixing.mix_sources(d, mixing.word_count(F.col("text"))).select("doc_id", "copies").collect()
                     for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(second)


def test_copies_are_emitted(spark):
    docs = spark.createDataFrame(made_documents(200), SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    emitted = mixing.emit_copies(mixed)
    assert emitted.count() == mixed.agg(F.sum("copies")).first()[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs, mixing.word_count(F.col("text"))).collect() == []
