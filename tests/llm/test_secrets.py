import random
import re

from eventtally.llm import secrets as sc

SCHEMA = "doc_id long, path string, text string, value string, score string"


def made_documents(n=600):
    """Made-up credentials and harmless identifiers of the same alphabet, in made-up text."""
    rng = random.Random(4)
    rows, findings = [], []
    for i in range(n):
        value, secret = "%040x" % rng.getrandbits(160), i % 3 == 0
        if i % 3 == 2:
            value = f"build-report-{rng.randrange(10**6)}-{rng.choice(['old', 'new'])}"
        text = f'first line\nset key = "{value}" here' if secret else f"see commit {value} and build report old of new"
        rows.append((i, f"src/{i % 7}/{'test' if i % 5 == 0 else 'main'}.py", text, None, None))
        findings.append((i, value, secret))
    return rows, findings


def test_forest_removes_false_positives(spark):
    rows, findings = made_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([f for f in findings if f[0] % 4], "doc_id long, value string, is_secret boolean")
    got = {(r.doc_id, r.value): r.is_secret for r in sc.find_secrets(docs, known).collect()}
    assert set(got) == {f[:2] for f in findings}
    held_out = [got[f[:2]] == f[2] for f in findings if f[0] % 4 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_candidates_match_the_plain_pattern(spark):
    texts = ["a1" * 8, "x " + "a1" * 20 + "\n" + "b2" * 9 + "," + "c3" * 7, "1" * 40, "abc" * 10, None, "", "k" * 90_000 + "1",
             "é" + "a1" * 8 + "é", "a1b2c3d4e5f6g7h8 a1b2c3d4e5f6g7h8"]
    docs = spark.createDataFrame([(i, None, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, r.at, r.value) for r in sc.find_candidates(docs).collect())
    want = [(i, at, v) for i, t in enumerate(texts) for at, v in enumerate(re.findall(r"[A-Za-z0-9+/_=-]{16,}", t or ""))
            if re.search("[A-Za-z]", v) and re.search("[0-9]", v)]
    assert got == want


def test_without_labels_every_candidate_is_reported(spark):
    docs = spark.createDataFrame([(1, "a", "x " + "a1" * 9, None, None), (None, None, "a1" * 9, None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, value string, is_secret boolean")
    assert [r.is_secret for r in sc.find_secrets(docs, none).collect()] == [True, True]
    assert sc.find_secrets(docs.limit(0), none).collect() == []
