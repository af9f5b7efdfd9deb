"""Whole-table queries against plain-Python readings of their rules, every column included."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import pytest

from eventtally.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
WHITE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def tables(spark):
    return {n: [r.asDict() for r in spark.read.parquet(f"{FOLDER}/{n}.parquet").collect()]
            for n in ("documents", "labels", "benchmark")}


def same_rows(got, want):
    got, want = Counter(tuple(r) for r in got), Counter(want)
    assert not list((got - want).items())[:3] and not list((want - got).items())[:3]


def test_lines_kept(spark, tables):
    texts = [(d["doc_id"], (d["text"] or "").split("\n")) for d in tables["documents"]]
    key = lambda line: line.strip(WHITE).translate(LOWER)
    seen = Counter(k for _, lines in texts for k in {key(x) for x in lines})
    want = []
    for doc_id, lines in texts:
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert any(w[2] for w in want)
    same_rows(queries.lines_kept(spark, FOLDER).collect(), want)


def test_filter_removals(spark, tables):
    first = {}
    for d in tables["documents"]:
        if d["doc_id"] is not None:
            t = d["text"] or ""
            first[t] = min(first.get(t, d["doc_id"]), d["doc_id"])
    good, toxic = ({r["doc_id"] for r in tables["labels"] if r[c] == 1} for c in ("quality", "toxic"))
    parts = {}
    for d in tables["documents"]:
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
            d["doc_id"] is not None and d["doc_id"] > first[text])) if bad}
        parts.setdefault(d["source"] or "", []).append((fails, d["doc_id"]))
    want, removed_by = [], Counter()
    for part, docs in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[part, f] += len(gone)
                want.append([part, order, step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                             sum(d[0] == {f} for d in docs), sum(d[1] in good for d in gone), sum(d[1] in toxic for d in gone)])
    same_rows(queries.filter_removals(spark, FOLDER).collect(),
              [(*w, removed_by[w[0], w[1][w[2] - 1]]) for w in want])


def test_benchmark_search(spark, tables):
    terms = lambda t: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (t or "").translate(LOWER))
    docs = [(d["doc_id"], Counter(terms(d["text"]))) for d in tables["documents"]]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    want = []
    for item in tables["benchmark"]:
        scored = []
        for doc_id, c in docs:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(item["text"])) if t in c)
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        want += [(item["item_id"], i, d, -s) for i, (s, d) in enumerate(sorted(scored)[:10], 1)]
    same_rows(queries.benchmark_search(spark, FOLDER).collect(), want)


def test_personal_data_spans(spark, tables):
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, span):
        digits = [int(c) for c in span if c.isdigit()]
        if kind == "ip":
            return all(int(x) <= 255 for x in span.split("."))
        if kind == "phone":
            return 8 <= len(digits) <= 15
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return kind == "email" or 16 <= len(digits) <= 19 and luhn % 10 == 0

    want = []
    for d in tables["documents"]:
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, d["text"] or "") if passes(k, m[0])] for k, p in rules.items()}
        listed = ",".join(itertools.chain(*found.values()))
        want.append((d["doc_id"], *map(len, found.values()), hashlib.sha256(listed.encode()).hexdigest()))
    assert sum(w[1] for w in want) and sum(w[4] for w in want)
    rows = queries.personal_data_spans(spark, FOLDER).collect()
    same_rows([r[:-1] for r in rows], want)
