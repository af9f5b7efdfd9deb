"""Bulk loading, exporting and merging of JSON user profiles.

A profile is a JSON object with the fields ``Id``, ``ChatId``, ``Menu``,
``AdminFlag``, ``AmountOfMoney``, ``TrialsDict`` and ``ProductsPurchaced``
(that spelling is on the wire).  Producers also write the lower-camel names
(``id``, ``chatId``, ...) and quote numbers, so parsing accepts both:

* the text is parsed with ``from_json`` into both spellings at once, with
  text leaves so quoted and bare numbers read alike; the capitalized spelling
  wins, and ``json_object_keys`` is asked only where a record may carry both;
* a record is malformed when it is not one JSON object, or a known field (in
  either spelling) is not readable as its type;
* further parses, which tell unusual records apart, run only where the text
  gives reason to: an ordinary record is parsed once;
* SQL null and the JSON literal ``null`` are a null profile;
* a missing or null ``ChatId``, ``AdminFlag`` or ``AmountOfMoney`` is 0.

All of it is JVM-side column expressions; nothing is parsed in Python.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.functions.amounts import strict_long
from eventtally.operators.records import distinct_records, newest_rows

# Profile fields in wire order with their types.
SCALAR_FIELDS = (
    ("Id", "string"),
    ("ChatId", "bigint"),
    ("Menu", "string"),
    ("AdminFlag", "int"),
    ("AmountOfMoney", "int"),
)
MAP_FIELDS = ("TrialsDict", "ProductsPurchaced")
PROFILE_COLUMNS = tuple(n for n, _ in SCALAR_FIELDS) + MAP_FIELDS
# Numbers that default to 0 when missing or null.
ZERO_DEFAULT = ("ChatId", "AdminFlag", "AmountOfMoney")

PROFILE_TYPE = T.StructType(
    [T.StructField("Id", T.StringType()), T.StructField("ChatId", T.LongType()),
     T.StructField("Menu", T.StringType()), T.StructField("AdminFlag", T.IntegerType()),
     T.StructField("AmountOfMoney", T.IntegerType())]
    + [T.StructField(m, T.MapType(T.StringType(), T.IntegerType())) for m in MAP_FIELDS])

_CORRUPT = "_corrupt_record"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
# One JSON object and nothing after it, with at most one level of objects or
# lists inside.  Strings are skipped whole, so brackets in them do not count.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT = rf'(?:[^"{{}}\[\]]++|{_STRING})*+'
_ONE_OBJECT = rf"(?s)\A\{{(?:[^\"{{}}\[\]]++|{_STRING}|\{{{_FLAT}\}}|\[{_FLAT}\])*+\}}\z"
# JSON white space around a document.
_OUTER_SPACE = r"\A[ \t\n\r]+|[ \t\n\r]+\z"


def _lower_first(name: str) -> str:
    return name[0].lower() + name[1:]


def _leaf_type(name: str):
    return T.MapType(T.StringType(), T.StringType()) if name in MAP_FIELDS else T.StringType()


# Both spellings of every field, parsed in one pass with text leaves (bare and
# quoted numbers read alike).  JSON keys match schema fields exactly, but
# referencing ``Id`` next to ``id`` would be ambiguous (names resolve without
# case), so the parsed struct is cast, field by field, to unique names.
_CAP_NAMES = list(PROFILE_COLUMNS)
_LOW_NAMES = [_lower_first(n) for n in PROFILE_COLUMNS]
_BOTH = T.StructType([T.StructField(n, _leaf_type(c)) for n, c in zip(_CAP_NAMES + _LOW_NAMES, _CAP_NAMES * 2)]
                     + [T.StructField(_CORRUPT, T.StringType())])
_BOTH_TAGGED = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(_BOTH.fields[:-1])]
                            + [T.StructField(_CORRUPT, T.StringType())])


def _cap(name: str) -> Column:
    return F.col(f"__parsed.c{_CAP_NAMES.index(name)}")


def _low(name: str) -> Column:
    return F.col(f"__parsed.c{len(_CAP_NAMES) + _CAP_NAMES.index(name)}")


# Text fields in both spellings.  Spark returns an object or array found in a
# text field as its JSON text.  Where one begins like that, they are parsed once
# more as a map and as an array: a value that parses that way is not text, and
# the record is malformed.  (Spark keeps the fields that do parse, so one such
# field does not hide another.)  Tags replace the names for the same reason as
# above.
_TEXT_FIELDS = [n for n, kind in SCALAR_FIELDS if kind == "string"]
_TEXT_FIELDS += [_lower_first(n) for n in _TEXT_FIELDS]
_AS_MAP = T.StructType([T.StructField(n, T.MapType(T.StringType(), T.StringType())) for n in _TEXT_FIELDS])
_AS_ARRAY = T.StructType([T.StructField(n, T.ArrayType(T.StringType())) for n in _TEXT_FIELDS])
_FIELD_TAGS = [f"f{i}" for i in range(len(_TEXT_FIELDS))]
_AS_MAP_TAGGED = T.StructType([T.StructField(t, f.dataType) for t, f in zip(_FIELD_TAGS, _AS_MAP.fields)])
_AS_ARRAY_TAGGED = T.StructType([T.StructField(t, f.dataType) for t, f in zip(_FIELD_TAGS, _AS_ARRAY.fields)])


def _typed(text: Column, kind: str) -> Column:
    """A text leaf read as ``kind``; null when unreadable (callers check)."""
    if kind == "string":
        return text
    parsed = strict_long(text)
    if kind == "int":
        parsed = F.when(parsed.between(_INT_MIN, _INT_MAX), parsed.cast("int"))
    return parsed


def _map_readable(m: Column) -> Column:
    return m.isNull() | F.forall(F.map_values(m), lambda v: v.isNull() | _typed(v, "int").isNotNull())


def _typed_map(m: Column) -> Column:
    return F.transform_values(m, lambda k, v: _typed(v, "int"))


def parse_profiles(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` (``ok``, ``null`` or ``malformed``) and the profile columns.

    Input rows keep all their columns.  Profile columns are null for null and
    malformed records.
    """
    text = F.regexp_replace(F.col(value), _OUTER_SPACE, "")
    strict = {"allowSingleQuotes": "false"}
    opts = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **strict}
    df = (records
          .withColumn("__text", text)
          .withColumn("__parsed", F.from_json("__text", _BOTH, opts).cast(_BOTH_TAGGED)))
    # A capitalized field without a value hides a lower-case one with a value only if it is there.
    both = reduce(Column.__or__, [_cap(n).isNull() & _low(n).isNotNull() for n in PROFILE_COLUMNS])
    nested = reduce(Column.__or__, [F.coalesce(leaf(n).rlike(r"^[\[{]"), F.lit(False))
                                    for n, kind in SCALAR_FIELDS if kind == "string" for leaf in (_cap, _low)])
    df = (df
          .withColumn("__keys", F.when(both, F.json_object_keys("__text")))
          .withColumn("__as_map", F.when(nested, F.from_json("__text", _AS_MAP, strict).cast(_AS_MAP_TAGGED)))
          .withColumn("__as_array", F.when(nested, F.from_json("__text", _AS_ARRAY, strict).cast(_AS_ARRAY_TAGGED))))

    def hidden(name):
        return F.coalesce(F.array_contains(F.col("__keys"), F.lit(name)), F.lit(False))

    # Typed leaves first, in their own projection: the readability checks and
    # the chosen values then refer to them instead of parsing each leaf twice.
    typed = {name: _typed_map for name in MAP_FIELDS}
    typed |= {name: partial(_typed, kind=kind) for name, kind in SCALAR_FIELDS}
    df = df.withColumns({f"__{tag}_{name}": read(leaf(name)) for name, read in typed.items()
                         for tag, leaf in (("c", _cap), ("l", _low))})

    # One JSON object and nothing after it: the readers stop at the end of
    # the first object.  What the pattern does not settle is parsed: wrapped in
    # an array the text must be the only element, and wrapped in an object it
    # must leave the rest readable.
    alone = F.json_array_length(F.concat(F.lit("["), "__text", F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"v":'), "__text", F.lit("}"))).isNotNull()
    is_object = F.json_object_keys("__text").isNotNull()
    readable = [F.when(F.col("__text").rlike(_ONE_OBJECT), F.lit(True)).otherwise(is_object & alone & whole),
                F.col("__parsed").isNotNull(), F.col(f"__parsed.{_CORRUPT}").isNull()]
    readable += [F.col(f"__as_map.{t}").isNull() & F.col(f"__as_array.{t}").isNull() for t in _FIELD_TAGS]
    columns = {}
    for cap, kind in SCALAR_FIELDS:
        c_val, l_val = F.col(f"__c_{cap}"), F.col(f"__l_{cap}")
        readable += [_cap(cap).isNull() | c_val.isNotNull(), _low(cap).isNull() | l_val.isNotNull()]
        chosen = F.coalesce(c_val, F.when(~hidden(cap), l_val))
        if cap in ZERO_DEFAULT:
            chosen = F.coalesce(chosen, F.lit(0).cast(kind))
        columns[cap] = chosen.cast(kind)
    for cap in MAP_FIELDS:
        c_val, l_val = F.col(f"__c_{cap}"), F.col(f"__l_{cap}")
        readable += [_map_readable(_cap(cap)), _map_readable(_low(cap))]
        columns[cap] = F.coalesce(c_val, F.when(~hidden(cap), l_val))

    ok = readable[0]
    for r in readable[1:]:
        ok = ok & r
    is_null = F.col(value).isNull() | (F.col("__text") == "null")
    status = F.when(is_null, F.lit("null")).when(F.coalesce(ok, F.lit(False)), F.lit("ok")).otherwise(F.lit("malformed"))
    # A column of its own: inside the struct below it would be worked out once per field.
    df = df.withColumn("__status", status)
    is_ok = F.col("__status") == "ok"
    parsed = F.struct(F.col("__status").alias("status"),
                      *[F.when(is_ok, columns[n]).alias(n) for n in PROFILE_COLUMNS])
    # The parsed fields come out of a one-element generator: a later filter
    # on them (status, Id) cannot be pushed below a Generate, so it cannot be
    # inlined into the scan and make every record parse its JSON twice.  The
    # outer form keeps Spark from inferring a size filter on its input, which
    # would be pushed down with the same effect.
    keep = [c for c in records.columns]
    return df.select(*keep, F.inline_outer(F.array(parsed)))


def load_profiles(raw: DataFrame) -> DataFrame:
    """``(seq, key, <profile columns>)`` for every record that is not malformed."""
    parsed = parse_profiles(distinct_records(raw, "key", "value"))
    return parsed.where(F.col("status") != "malformed").select("seq", "key", *PROFILE_COLUMNS)


def profile_quarantine(raw: DataFrame) -> DataFrame:
    """``(seq, key, value)`` of the malformed records, unchanged."""
    parsed = parse_profiles(distinct_records(raw, "key", "value"))
    return parsed.where(F.col("status") == "malformed").select("seq", "key", "value")


def export_profiles(loaded: DataFrame) -> DataFrame:
    """``(seq, value)``: each loaded profile as JSON with capitalized names.

    Null fields are written as ``null``; a null profile exports as a null
    value.  Loading the export again gives the same profiles.
    """
    profile = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    all_null = F.col("Id").isNull()
    for c in PROFILE_COLUMNS[1:]:
        all_null = all_null & F.col(c).isNull()
    return loaded.select(
        "seq",
        F.when(all_null, F.lit(None).cast("string"))
        .otherwise(F.to_json(profile, {"ignoreNullFields": "false"})).alias("value"))


def latest_profiles(loaded: DataFrame) -> DataFrame:
    """``(seq, <profile columns>)``: each Id's profile from its largest seq.

    Null profiles and null Ids are left out.  ``loaded`` has each seq once.
    """
    kept = loaded.where(F.col("Id").isNotNull()).select("seq", *PROFILE_COLUMNS)
    return newest_rows(kept, ["Id"])


def profile_trials(latest: DataFrame) -> DataFrame:
    """``(Id, activity, trials)``: one row per entry of each trial map."""
    return latest.select("Id", F.explode("TrialsDict").alias("activity", "trials"))


def profile_products(latest: DataFrame) -> DataFrame:
    """``(product, users, units)``: holders and total units of each product."""
    items = latest.select(F.explode("ProductsPurchaced").alias("product", "units"))
    return items.groupBy("product").agg(
        F.count(F.lit(1)).alias("users"), F.sum(F.col("units").cast("long")).alias("units"))


def refresh_trials(latest: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Replace each profile's trial map by activity counts from the log.

    ``user_counts`` is ``(user, activity, count)``.  The counts are folded to
    one map per user first (a user's map is bounded by the activity
    vocabulary), then joined to the profiles on the ChatId's decimal text.
    A profile without records gets an empty map.
    """
    maps = user_counts.groupBy("user").agg(
        F.map_from_entries(F.collect_list(F.struct("activity", F.col("count").cast("int")))).alias("__trials"))
    joined = latest.join(maps, latest["ChatId"].cast("string") == maps["user"], "left")
    empty = F.create_map().cast("map<string,int>")
    return joined.select(
        "seq", "Id", "ChatId", "Menu", "AdminFlag", "AmountOfMoney",
        F.coalesce(F.col("__trials"), empty).alias("TrialsDict"), "ProductsPurchaced")
