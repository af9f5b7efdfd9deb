import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventtally.llm import perplexity as pp
from eventtally.llm.tables import materialize

SCHEMA = "doc_id long, text string, lang string, n_bytes string, keep string"


class PlainModel:
    """Interpolated modified Kneser-Ney by its recursive definition."""

    def __init__(self, texts, order=pp.ORDER):
        self.counts = {order: Counter()}
        for t in texts:
            data = b"\n" * (order - 1) + (t or "").encode()
            self.counts[order].update(data[i:i + order] for i in range(len(data) - order + 1))
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(g[1:] for g in self.counts[k + 1])
        self.cut, self.after = {}, {}
        for k, c in self.counts.items():
            n = Counter(c.values())
            y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
            cut = [min(i, max(0.1, i - (i + 1) * y * n[i + 1] / n[i])) if n[i] else 0.5 * i for i in (1, 2, 3)]
            self.cut[k] = lambda v, cut=cut: cut[min(v, 3) - 1]
            self.after[k] = defaultdict(list)
            for g, v in c.items():
                self.after[k][g[:-1]].append(v)

    def p(self, gram):
        k = len(gram)
        if not k:
            return 1 / 256
        follow = self.after[k].get(gram[:-1])
        if not follow:
            return self.p(gram[1:])
        own, n = self.counts[k].get(gram, 0), sum(follow)
        spare = sum(map(self.cut[k], follow)) / n
        return (own - self.cut[k](own) if own else 0) / n + spare * self.p(gram[1:])

    def log_p(self, text, order=pp.ORDER):
        data = b"\n" * (order - 1) + (text or "").encode()
        return sum(math.log(self.p(data[i:i + order])) for i in range(len(data) - order + 1))


def made_texts(n, seed=1, lang="en"):
    rng = random.Random(seed)
    vocabulary = {"en": ["the", "river", "flows", "under", "old", "bridges"], "fr": ["où", "été", "la", "rivière"]}[lang]
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("shard_grams", [60, 2_000_000])
def test_log_probabilities_match_the_definition(spark, shard_grams):
    texts = made_texts(30) + made_texts(10, lang="fr") + ["", None, "x"]
    other = [(i, t, "en", None, None) for i, t in enumerate(made_texts(5, 2) + ["", None, "ZZZ %% été", "a"])]
    learned = [(0, t) for t in texts] + [(1, t) for t in texts[::3]]
    model = pp.kneser_ney(pp.gram_counts(spark.createDataFrame(learned, "model int, text string")))
    docs = spark.createDataFrame(other + other[:1], SCHEMA).withColumn("model", (F.col("doc_id") % 2).cast("int"))
    got = pp.log_probabilities(docs, model, shard_grams).collect()
    plain = {0: PlainModel(texts), 1: PlainModel(texts[::3])}
    assert len(got) == len(other)
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t, *_ in other}
    for r in got:
        assert r.log_p == pytest.approx(plain[r.doc_id % 2].log_p(other[r.doc_id][1]), rel=1e-5)


def test_pieces_cover_long_texts_whole(monkeypatch):
    texts = ["abcdefgh" * 5, None, "é", "x" * 17]
    whole = [(g.tolist(), n.tolist()) for g, n in pp._pieces(iter(texts))]
    monkeypatch.setattr(pp, "PIECE", 7)
    parts = list(pp._pieces(iter(texts)))
    assert [sum((p[i].tolist() for p in parts), []) for i in (0, 1)] == [sum((w[i] for w in whole), []) for i in (0, 1)]


def test_junk_goes_and_clean_text_stays(spark):
    clean = [(i, t, "en", None, None) for i, t in enumerate(made_texts(300))]
    clean += [(1000 + i, t, "fr", None, None) for i, t in enumerate(made_texts(200, lang="fr"))]
    junk = [(2000 + i, "#$% " * 30 + t.upper(), "en", None, None) for i, t in enumerate(made_texts(20))]
    odd = [(3000, None, None, None, None), (3001, "", "de", None, None), (None, "the river", "en", None, None)]
    docs = spark.createDataFrame(clean + junk + odd, SCHEMA)
    trusted = spark.createDataFrame([(r[0],) for r in clean[::2]], "doc_id long")
    kept = {r.doc_id for r in pp.drop_low_quality(docs, trusted).collect()}
    assert not kept & {r[0] for r in junk}
    assert len(kept & {r[0] for r in clean}) >= 0.98 * len(clean)
    assert {3000, 3001, None} <= kept


def test_clean_text_stays_whether_or_not_the_model_saw_it(spark):
    """Made-up words, so many that a new text always has some the few trusted ones lack."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=rng.randrange(3, 9))) for _ in range(500)]
    clean = [(i, " ".join(rng.choices(words, k=rng.randrange(30, 90))), "en", None, None) for i in range(300)]
    junk = [(1000 + i, "".join(rng.choices("#$%&0123456789XYZ ", k=300)), "en", None, None) for i in range(20)]
    docs = spark.createDataFrame(clean + junk + [(2000, clean[0][1], "en", None, None)], SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in [*range(40), 2000]], "doc_id long")
    kept = {r.doc_id for r in pp.drop_low_quality(docs, trusted).collect()}
    assert len(kept & set(range(40, 300))) >= 0.9 * 260
    assert not kept & {r[0] for r in junk}


def test_rows_without_an_id_are_judged_one_by_one(spark):
    clean = [(i, t, "en", None, None) for i, t in enumerate(made_texts(100))]
    odd = [(None, "the old river flows", "en", None, None), (None, "#$%& 0123" * 40, "en", None, None), (3, "#$%& 0123" * 50, "en", None, None)]
    docs = spark.createDataFrame(clean + odd, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(10, 100)], "doc_id long")
    kept = {(r.doc_id, r.text) for r in pp.drop_low_quality(docs, trusted).collect()}
    assert [o[:2] in kept for o in odd] == [True, False, False] and clean[3][:2] in kept


def test_no_trusted_text_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    assert [r.keep for r in pp.text_quality(docs, none).collect()] == [True]
    assert pp.text_quality(docs.limit(0), none).collect() == []


def test_small_batches_leave_the_session_as_it_was(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = spark.range(0, 95, 1, 1).mapInPandas(lambda it: (b.head(1).assign(id=len(b)) for b in it), "id long")
    assert sorted(r.id for r in materialize(sizes, 10).collect()) == [5] + [10] * 9
    assert spark.conf.get(name) == before
