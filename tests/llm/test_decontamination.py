import random
import re

import pytest

from eventtally.llm import decontamination as dc

SCHEMA = "doc_id long, text string, items string, hit_words string"


def plain_words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_hits(text, items, n=10):
    words, hit, found = plain_words(text), set(), set()
    for item, t in items:
        own = plain_words(t)
        size = min(n, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(words), sorted(hit), sorted(found)


def made_tables():
    """Made-up items and documents: whole and cut passages, overlaps, copies, odd rows."""
    rng = random.Random(4)
    vocabulary = ["The", "the", "ñandú", "x1", "Größe", "and", "of", "it's"]
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    items = [(i, prose(rng.choice([12, 25, 40]))) for i in range(12)]
    items += [(100, "short Item"), (10, items[3][1]), (None, prose(15)), (101, None), (102, "?!"), (103, "")]
    docs = [None, "", "!?", "short item", "SHORT-item short, item", items[0][1]]
    for i in range(60):
        passage = items[i % 12][1].split(" ")
        cut = passage[rng.randrange(4):][:rng.choice([8, 9, 10, 11, 99])]
        docs.append("\n".join([prose(30), " ".join(cut) + "!", prose(rng.randrange(20)), " ".join(cut).upper()]))
    docs.append(prose(5000) + " " + items[5][1])
    return [(i, t, "x", None) for i, t in enumerate(docs)], items


@pytest.mark.parametrize("max_windows", [5, 250_000])
def test_hits_match_brute_force(spark, max_windows):
    docs, items = made_tables()
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = dc.find_contamination(spark.createDataFrame(docs, SCHEMA), bench, max_windows=max_windows).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in got} == {
        d[0]: plain_hits(d[1], items) for d in docs}


def test_dropping_and_cutting(spark):
    rows, items = made_tables()
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    hit = {r[0]: plain_hits(r[1], items)[1] for r in rows}
    kept = dc.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in hit if not hit[i]]
    for r in dc.cut_contaminated(docs, bench).collect():
        text = rows[r.doc_id][1]
        assert plain_words(r.text) == [w for i, w in enumerate(plain_words(text)) if i not in hit[r.doc_id]]
        if not hit[r.doc_id]:
            assert r.text == text


def test_repeated_and_missing_ids_and_empty_tables(spark):
    bench = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x a b c", "", ""), (1, "a b c", "", ""), (None, "a b c d", "", ""),
                                  (2, "x", "", "")], SCHEMA)
    got = {r.doc_id: (r.n_words, r.hit_words) for r in dc.find_contamination(docs, bench).collect()}
    assert got == {1: (4, [0, 1, 2, 3]), None: (4, [0, 1, 2]), 2: (1, [])}
    assert [r.doc_id for r in dc.drop_contaminated(docs, bench).collect()] == [2]
    assert dc.drop_contaminated(docs, bench.limit(0)).count() == 4
    assert dc.find_contamination(docs.limit(0), bench).count() == 0


def test_only_the_rows_with_a_passage_are_dropped(spark):
    bench = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x a b c", "", ""), (1, "clean", "", ""), (None, "a b c d", "", ""),
                                  (None, "clean", "", ""), (None, None, "", "")], SCHEMA)
    kept = [(r.doc_id, r.text) for r in dc.drop_contaminated(docs, bench).collect()]
    assert sorted(kept, key=str) == [(1, "clean"), (None, "clean"), (None, None)]
