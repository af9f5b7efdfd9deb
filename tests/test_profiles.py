"""Profile loading, export round trip, latest profile and trial refresh."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from eventtally.operators import profiles
from eventtally.plans import jobs
from eventtally.sources.topics import PROFILE_SCHEMA, read_topic
from tests.helpers import data_dir
from tests.records import BASE

# Made-up profile snapshots for the test, including malformed ones.
VALUES = [
    (1, "u1", '{"Id":"u1","ChatId":5000000000,"Menu":"main","AdminFlag":0,"AmountOfMoney":150,'
              '"TrialsDict":{"VR":1},"ProductsPurchaced":{"pen":2}}'),
    (2, "u2", '{"Id":"u2","extra":1}'),
    (3, "u3", '{"id":"u3","chatId":"7","amountOfMoney":"12","trialsDict":{"a":"3","b":null}}'),
    (4, "u4", None),
    (5, "u5", "null"),
    (6, "u6", "  null \n"),
    (7, "u7", "{bad"),
    (8, "u8", "[]"),
    (9, "u9", ""),
    (10, "u10", '{"Id":"u10","id":"x10","ChatId":10,"chatId":11}'),
    (11, "u11", '{"Id":"u11","ChatId":"abc"}'),
    (12, "u12", '{"Id":"u12","AdminFlag":3000000000}'),
    (13, "u13", '{"Id":"u13","TrialsDict":{"a":"x"}}'),
    (14, "u14", '{"Id":"u14","TrialsDict":5}'),
    (15, "u15", ' {"Id":"u15","TrialsDict":{},"ProductsPurchaced":null,"Menu":null} '),
    (16, "u1", '{"Id":"u1","ChatId":5000000000,"Menu":"shop"}'),
    (16, "u1", '{"Id":"u1","ChatId":5000000000,"Menu":"shop"}'),
    (17, "u16", '{"ID":"caps","chatid":1}'),
    (18, "u17", '{"Id":"u17"} trailing'),
    (19, "u18", '{"Id":{"nested":1},"Menu":"main"}'),
    (20, "u19", '{"Id":"u19","menu":["a"]}'),
    (21, "u20", '{"Id":true,"Menu":"{not an object}"}'),
]
MALFORMED = {7, 8, 9, 11, 12, 13, 14, 18, 19, 20}


def _raw(spark, values=VALUES):
    return spark.createDataFrame([(s, k, v, BASE) for s, k, v in values], PROFILE_SCHEMA)


def test_load_and_quarantine(spark):
    raw = _raw(spark)
    loaded = {r["seq"]: r.asDict() for r in profiles.load_profiles(raw).collect()}
    bad = {r["seq"] for r in profiles.profile_quarantine(raw).collect()}
    assert bad == MALFORMED
    assert set(loaded) == {s for s, _, _ in VALUES} - MALFORMED
    one = loaded[1]
    assert (one["Id"], one["ChatId"], one["Menu"], one["AdminFlag"], one["AmountOfMoney"]) == ("u1", 5000000000, "main", 0, 150)
    assert one["TrialsDict"] == {"VR": 1} and one["ProductsPurchaced"] == {"pen": 2}
    two = loaded[2]
    assert (two["Id"], two["ChatId"], two["AdminFlag"], two["AmountOfMoney"], two["Menu"], two["TrialsDict"]) == ("u2", 0, 0, 0, None, None)
    three = loaded[3]
    assert (three["Id"], three["ChatId"], three["AmountOfMoney"]) == ("u3", 7, 12)
    assert three["TrialsDict"] == {"a": 3, "b": None}
    for s in (4, 5, 6):
        assert all(loaded[s][c] is None for c in profiles.PROFILE_COLUMNS)
    assert (loaded[10]["Id"], loaded[10]["ChatId"]) == ("u10", 10)
    assert loaded[15]["TrialsDict"] == {} and loaded[15]["ProductsPurchaced"] is None
    assert (loaded[17]["Id"], loaded[17]["ChatId"]) == (None, 0)
    assert (loaded[21]["Id"], loaded[21]["Menu"]) == ("true", "{not an object}")


def test_export_round_trip(spark):
    loaded = profiles.load_profiles(_raw(spark))
    exported = profiles.export_profiles(loaded)
    rows = {r["seq"]: r["value"] for r in exported.collect()}
    assert rows[4] is None and rows[5] is None
    doc = json.loads(rows[2])
    assert set(doc) == set(profiles.PROFILE_COLUMNS) and doc["Menu"] is None and doc["ChatId"] == 0
    again = profiles.load_profiles(exported.select("seq", F.lit("k").alias("key"), "value", F.lit(BASE).alias("recv_at")))
    cols = ["seq", *profiles.PROFILE_COLUMNS]

    def norm(df):
        return sorted(repr(tuple(sorted(r.asDict().items()))) for r in df.select(*cols).collect())

    assert norm(again) == norm(loaded)


def test_latest_trials_products_and_refresh(spark):
    latest = profiles.latest_profiles(profiles.load_profiles(_raw(spark)))
    by_id = {r["Id"]: r for r in latest.collect()}
    assert by_id["u1"]["seq"] == 16 and by_id["u1"]["Menu"] == "shop"
    assert None not in by_id and "u4" not in by_id
    trials = {(r["Id"], r["activity"]): r["trials"] for r in profiles.profile_trials(latest).collect()}
    assert trials == {("u3", "a"): 3, ("u3", "b"): None}
    products = profiles.profile_products(latest).collect()
    assert products == []
    counts = spark.createDataFrame([("7", "VR", 2), ("7", "Квест", 1), ("5000000000", "VR", 4)],
                                   "user string, activity string, count long")
    refreshed = {r["Id"]: r["TrialsDict"] for r in profiles.refresh_trials(latest, counts).collect()}
    assert refreshed["u3"] == {"VR": 2, "Квест": 1}
    assert refreshed["u1"] == {"VR": 4}
    assert refreshed["u2"] == {}


# --- the loader against a plain-Python reading of the same rules ------------

FIELDS = [("Id", "string"), ("ChatId", "bigint"), ("Menu", "string"), ("AdminFlag", "int"),
          ("AmountOfMoney", "int"), ("TrialsDict", "map"), ("ProductsPurchaced", "map")]
_DIGITS = re.compile(r"\A[+-]?[0-9]+\Z")


def _as_int(v, lo, hi):
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _DIGITS.match(v) and not v.endswith("\n"):
        n = int(v)
    else:
        raise ValueError
    if not lo <= n <= hi:
        raise ValueError
    return n


def _convert(v, kind):
    if v is None:
        return None
    if kind == "string":
        if isinstance(v, (dict, list)):
            raise ValueError
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)
    if kind == "bigint":
        return _as_int(v, -2**63, 2**63 - 1)
    if kind == "int":
        return _as_int(v, -2**31, 2**31 - 1)
    if not isinstance(v, dict):
        raise ValueError
    return {k: (None if x is None else _as_int(x, -2**31, 2**31 - 1)) for k, x in v.items()}


def brute_parse(value):
    if value is None:
        return ("null", None)
    text = value.strip(" \t\n\r")
    if text == "null":
        return ("null", None)
    try:
        obj = json.loads(text)
    except ValueError:
        return ("malformed", None)
    if not isinstance(obj, dict):
        return ("malformed", None)
    out = {}
    try:
        for name, kind in FIELDS:
            low = name[0].lower() + name[1:]
            cap_v = _convert(obj.get(name), kind) if name in obj else None
            low_v = _convert(obj.get(low), kind) if low in obj else None
            v = cap_v if name in obj else (low_v if low in obj else None)
            if name in profiles.ZERO_DEFAULT and v is None:
                v = 0
            out[name] = v
    except (ValueError, TypeError):
        return ("malformed", None)
    return ("ok", out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loader_matches_plain_python_rules(spark, scale):
    raw = read_topic(spark, os.path.join(data_dir(scale), "profile_records.parquet"), PROFILE_SCHEMA)
    recs = raw.select("seq", "key", "value").distinct()
    expected = {r["seq"]: brute_parse(r["value"]) for r in recs.collect()}
    got = {}
    for r in profiles.parse_profiles(recs).collect():
        d = r.asDict()
        fields = None if d["status"] != "ok" else {
            n: (dict(d[n]) if isinstance(d[n], dict) else d[n]) for n, _ in FIELDS}
        got[d["seq"]] = (d["status"], fields)
    assert got == expected


def _brute_latest(spark, tables):
    raw = read_topic(spark, os.path.join(tables, "profile_records.parquet"), PROFILE_SCHEMA)
    latest = {}
    for r in raw.select("seq", "value").distinct().collect():
        status, prof = brute_parse(r["value"])
        if status != "ok" or prof["Id"] is None:
            continue
        if prof["Id"] not in latest or r["seq"] > latest[prof["Id"]][0]:
            latest[prof["Id"]] = (r["seq"], prof)
    return latest


def test_latest_trials_products_refresh_match_brute_force(spark):
    tables = data_dir("odd")
    expected = _brute_latest(spark, tables)
    got = {r["Id"]: (r["seq"], {n: (dict(r[n]) if isinstance(r[n], dict) else r[n]) for n, _ in FIELDS})
           for r in jobs.profile_latest(spark, tables).collect()}
    assert got == expected

    trials = {(r["Id"], r["activity"]): r["trials"] for r in jobs.profile_trials(spark, tables).collect()}
    assert trials == {(i, a): t for i, (_, p) in expected.items() for a, t in (p["TrialsDict"] or {}).items()}

    products = {}
    for _, p in expected.values():
        for name, units in (p["ProductsPurchaced"] or {}).items():
            users, total = products.get(name, (0, None))
            products[name] = (users + 1, total if units is None else (total or 0) + units)
    assert {r["product"]: (r["users"], r["units"]) for r in jobs.profile_products(spark, tables).collect()} == products

    activity = read_topic(spark, os.path.join(tables, "activity_log.parquet"))
    counts = {}
    for r in activity.select("seq", "key", "value").distinct().collect():
        if r["key"] is not None and r["value"] is not None:
            counts.setdefault(r["value"], {}).setdefault(r["key"], 0)
            counts[r["value"]][r["key"]] += 1
    refreshed = {r["Id"]: dict(r["TrialsDict"]) for r in jobs.profile_trials_refresh(spark, tables).collect()}
    assert refreshed == {i: counts.get(str(p["ChatId"]), {}) for i, (_, p) in expected.items()}
