"""Sources: declared schemas, JSON dumps, tagged unions and changelog compaction."""

import json
import os

from eventtally.sinks import compact_changelog, read_changelog, write_changelog_batch
from eventtally.sources import RECORD_SCHEMA, read_topic, read_topics


def _json_dump(folder, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        for seq, key, value in rows:
            f.write(json.dumps({"seq": seq, "key": key, "value": value,
                                "sent_at": None, "recv_at": "2026-09-01T00:00:00Z"}, ensure_ascii=False) + "\n")


def test_json_dump_reads_with_the_declared_schema(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "cmd")
    _json_dump(folder, [(1, "Главное меню", "42"), (2, None, "7"), (3, "shop", None)])
    df = read_topic(spark, folder, RECORD_SCHEMA, fmt="json")
    assert df.schema.names == RECORD_SCHEMA.names
    assert [(r["seq"], r["key"], r["value"]) for r in df.orderBy("seq").collect()] == \
        [(1, "Главное меню", "42"), (2, None, "7"), (3, "shop", None)]


def test_topics_are_tagged_and_values_stay_text(spark, scratch_dir):
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    _json_dump(a, [(1, "k", "9007199254740993")])
    _json_dump(b, [(2, "k", "0.5")])
    df = read_topics(spark, {"counters-output": a, "average-output": b}, fmt="json")
    got = {(r["topic"], r["value"]) for r in df.collect()}
    assert got == {("counters-output", "9007199254740993"), ("average-output", "0.5")}


def test_compacted_changelog_keeps_newest_batch(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    write_changelog_batch(spark.createDataFrame([("a", 1), ("b", 1)], "key string, count long"), log, 0)
    write_changelog_batch(spark.createDataFrame([("a", 3)], "key string, count long"), log, 1)
    compact_changelog(spark, log, ["key"])
    assert {(r["key"], r["count"]) for r in spark.read.parquet(log + "_base").collect()} == {("a", 3), ("b", 1)}
    assert {(r["key"], r["count"]) for r in read_changelog(spark, log, ["key"]).collect()} == {("a", 3), ("b", 1)}


def test_kafka_shaped_rows_feed_the_share_job(spark):
    import datetime as dt

    from eventtally.operators import metrics
    from eventtally.operators.records import counted_records
    from eventtally.sources import kafka_records

    ts = dt.datetime(2026, 9, 1)
    rows = [(b"help", b"1", "command-counter-input", 0, 10, ts),
            (b"help", b"2", "command-counter-input", 0, 11, ts),
            ("Фото".encode(), b"3", "command-counter-input", 0, 12, ts),
            (None, b"4", "command-counter-input", 0, 13, ts)]
    kafka = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    recs = kafka_records(kafka)
    assert recs.columns == ["seq", "topic", "key", "value", "recv_at"]
    got = {r["key"]: r["count"] for r in metrics.command_share(counted_records(recs, "key")).collect()}
    assert got == {"help": 2, "Фото": 1}
