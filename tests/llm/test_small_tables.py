"""Empty tables, missing texts, long lines, batches that repeat, and columns with clashing names."""

from pyspark.sql import functions as F

from eventtally.llm import filter_audit, repeated_lines, search
from eventtally.session import new_run_dir

SCHEMA = "doc_id long, text string, n_lines string, line string, score string, part string"


def made(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", None) for i, t in texts], SCHEMA)


def test_repeated_lines(spark):
    long = "x" * 100_000
    texts = [(i, f" Menu \nown {i}\n\n{long}") for i in range(3)] + [(None, "menu"), (None, "other"), (1, None), (7, ""), (7, "a\nMENU\nb\nmenu")]
    got = repeated_lines.drop_repeated_lines(made(spark, texts), min_documents=3).collect()
    assert sorted((r.doc_id or -1, r.text, r.n_lines, r.n_dropped, r.line) for r in got) == sorted(
        [(i or -1, f"own {i}\n", 4, 2, "b") for i in range(3)] + [(-1, "", 1, 1, "b"), (-1, "other", 1, 0, "b"), (1, "", 1, 0, "b"),
                                                            (7, "", 1, 0, "b"), (7, "a\nb", 4, 2, "b")])
    assert repeated_lines.drop_repeated_lines(made(spark, [])).collect() == []


def test_batches_add_up_and_repeating_one_changes_nothing(spark):
    index = new_run_dir(spark, "lines")
    for batch in (0, 1, 1, 2, 0, 3, 4):
        counts = repeated_lines.count_lines(made(spark, [(1, f"each\nodd {batch % 2}\nown {batch}")]), F.lit(0))
        repeated_lines.add_batch(index, batch, counts, min_documents=3)
    assert repeated_lines.frequent_lines(spark, index, 3).count() == 2


def test_search(spark):
    docs = made(spark, [(2, "red fox"), (1, "red fox"), (None, "red fox red"), (3, None), (4, ""), (5, "blue")])
    asked = spark.createDataFrame([(7, "RED red, sky", "x"), (8, None, "y"), (9, "green", "z")], "item_id int, text string, term string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.search(docs, asked).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 2)]
    assert search.search(docs.limit(0), asked).collect() == search.search(docs, asked.limit(0)).collect() == []


def test_filter_audit(spark):
    rows = spark.createDataFrame([(None, True, None, 1), (None, True, True, 2), ("p", False, False, 3)], "part string, X boolean, Y boolean, step int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(rows, ["X", "Y"], ["Y"]).collect()}
    # kept, removed, redundant, unique_fails, marked ones removed, removed over all orders
    assert got[None, "XY", 1] == (0, 2, 0, 1, 1, 3) and got[None, "YX", 2] == (0, 1, 1, 1, 0, 3)
    assert got[None, "XY", 2] == (0, 0, 1, 0, 0, 1) and got["p", "XY", 2] == (1, 0, 0, 0, 0, 0) and len(got) == 8
    assert filter_audit.audit_filters(rows.limit(0), ["X", "Y"], []).collect() == []
