import random

import pytest
import xxhash

from eventtally.llm import simhash
from eventtally.llm.links import connected_components

SCHEMA = "doc_id long, text string, lang string, fingerprint string, component_id string"


def plain_fingerprint(text, k=3):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def made_documents():
    """Made-up texts: near copies that differ in one of many words, exact copies, odd rows."""
    rng = random.Random(3)
    vocabulary = [f"Wört{i}" if i % 5 else f"WORD{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=250)
        for _ in range(4):
            texts.append(" ".join(words))
            words = words[:]
            words[rng.randrange(250)] = rng.choice(vocabulary)
    texts += [None, "", " \n", "one", "one", "Two words x", "a b", "A\tB"]
    texts += ["same text here again"] * 30
    return [(i * 3 + 1, t, "en", None, "x") for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = made_documents()
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    group = plain_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == group
    assert len(set(group.values())) < len(set(prints.values()))  # some link between different fingerprints


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_tiles_miss_no_pair(spark, block_rows):
    rng = random.Random(5)
    prints = {0, -1, 1 << 62}
    for _ in range(15):
        p = rng.getrandbits(64)
        for _ in range(8):
            prints.add(p - 2**64 if p >> 63 else p)
            p ^= 1 << rng.randrange(64)
            p ^= 1 << rng.randrange(64)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    links = simhash.close_pairs(spark.createDataFrame(rows, "item long, fingerprint long"), 2, block_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    print_of = dict(rows)
    want = plain_groups(print_of, lambda a, b: ((print_of[a] ^ print_of[b]) % 2**64).bit_count() <= 2)
    assert {i: found.get(i, i) for i in print_of} == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(made_documents(), SCHEMA)
    groups = simhash.near_duplicates(docs)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        r.component_id for r in groups.select("component_id").distinct().collect())


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).collect() == []
    assert simhash.drop_near_duplicates(none).collect() == []
    odd = spark.createDataFrame([(None, "a b c d", None, None, None), (None, "x y z", None, None, None),
                                 (7, "a b c d", None, None, None), (7, "p q r", None, None, None)], SCHEMA)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(odd).collect()) == [
        ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_rows_that_repeat_or_lack_an_id_are_judged_one_by_one(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (None, "x y z"), (None, "x y z"), (7, "a b c d"), (7, "a b c d"),
            (7, "p q r"), (8, "p q r"), (9, None), (10, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(7, "a b c d"), (7, "p q r"), (9, None), (None, "x y z")]


def test_long_chain_is_one_component(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (9, 9), (None, 3)]
    rng.shuffle(chain)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}
