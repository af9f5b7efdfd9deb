"""Personal data: spans found by fixed rules and by boosted trees over candidates.

Four kinds are looked for: email addresses, IP addresses, payment card numbers
and phone numbers.  Each has two patterns.  The strict one, with its check
(digits, number range, check digit), defines spans that always count.  The loose
one proposes candidates of high recall, such as addresses written with spaces or
numbers without a country code; they overlap the strict spans and each other.

Gradient-boosted trees learn which format and context goes with personal data.
Their examples are the candidates that a strict span confirms, and the strict
spans rewritten into looser forms, such as ``name (at) host (dot) org`` or a
number without its plus sign.  Candidates that fail their kind's check are
counterexamples; the rest may be either, so they weigh less.  The trees that
decide are fitted on every example.  Each kind's threshold is set on every
example too, scored by trees that were fitted without it; the doubtful ones do
not count there.  Candidates above it that pass the check are added.

Everything runs as DataFrame functions.  A match's position is the length of
what comes before it: texts are split at the matches, and running sums over the
pieces' lengths, a few numbers per match, give the offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import BROADCAST_ROWS, materialize

KINDS = ["email", "ip", "card", "phone"]

# The strict patterns find what these find, leftmost first and without overlap:
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
#   phone \+[0-9][\x20().0-9-]+[0-9]
# A match can only start where a run of its characters does, and runs are never
# given back, so long runs that lead nowhere are read once instead of once per start.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\.| \. |\[\.\]|\(\.\))[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){7,14}+(?![0-9])",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Words that often stand before personal data, one feature for each kind.
CUES = {"email": r"(?i)e-?mail|contact|write|@", "ip": r"(?i)\bip\b|host|server|address",
        "card": r"(?i)card|visa|credit|payment", "phone": r"(?i)phone|tel|call|mobile|fax"}
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|[0-9]{1,2}[-./ ][0-9]{1,2}[-./ ](?:19|20)[0-9]{2})(?![0-9])"
# Examples of a task while the trees are fitted; all examples are used.
TASK_ROWS = 50_000
# Parts of the examples; each is scored by trees fitted on the others.
FOLDS = 4
# Weight of a candidate that neither a strict span confirms nor a check refutes.
# The higher, the rarer a loose form must be, next to confirmed spans, to be found.
DOUBTFUL_WEIGHT = 0.1


def _confirmed(kind: str, span: Column) -> Column:
    """The check a strict match has to pass."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    return {"email": F.lit(True), "ip": span.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.call_function("luhn_check", digits), "phone": F.length(digits).between(8, 15)}[kind]


def _possible(kind: str, span: Column) -> Column:
    """The check a candidate has to pass.

    A bare run of digits could be any number, so it is no phone number without ``00``
    in front, and neither is a date.
    """
    digits = F.regexp_replace(span, "[^0-9]", "")
    return {"email": F.lit(True), "ip": span.rlike(rf"^{BYTE}(?:[^0-9]+{BYTE}){{3}}$"),
            "card": F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(8, 15) & span.rlike("[^0-9]|^00") & ~span.rlike(DATE)}[kind]


def _loosened(kind: str, span: Column) -> list[Column]:
    """A strict span as people write it where a strict pattern does not find it."""
    def host_dots(new: str) -> Column:
        return F.regexp_replace(span, r"\.(?=[^@]*$)", new)

    digits = F.regexp_replace(span, "[^0-9]", "")
    bare = F.expr("substring(span, 2)")
    return {"email": [F.replace(span, F.lit("@"), F.lit(" @ ")), F.replace(host_dots(" (dot) "), F.lit("@"), F.lit(" (at) ")),
                      F.replace(host_dots("[dot]"), F.lit("@"), F.lit("[at]")), F.replace(span, F.lit("@"), F.lit(" (at) "))],
            "ip": [F.replace(span, F.lit("."), F.lit(new)) for new in ("[.]", " . ", "(.)")],
            "card": [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{gap}") for gap in (".", "/", "  ", " - ")],
            "phone": [F.concat(F.lit("00"), bare), F.when(bare.rlike("[^0-9]"), bare),
                      F.when(bare.rlike("[^0-9]"), F.regexp_replace(bare, "[ .-]+", "/"))]}[kind]


def _by_kind(of: Callable[[str], Column]) -> Column:
    """``of`` the row's kind."""
    return reduce(lambda rest, k: F.when(F.col("kind") == k, of(k)).otherwise(rest), KINDS, F.lit(None))


def _matches(docs: DataFrame) -> DataFrame:
    """A row per match of any pattern with its position, and one for a text without.

    Columns: ``row`` (a number for the document's row), ``doc_id``, ``text_key`` (a hash), ``kind``,
    ``strict``, ``span``, ``start``, ``end`` (code points, end exclusive) and the
    text around it, ``before`` and ``after``.
    """
    patterns = [(k, strict, (STRICT if strict else LOOSE)[k]) for k in KINDS for strict in (True, False)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    worth = {"email": F.col("text").rlike(r"@|[(\[]at[)\]]")}
    number = F.col("text").rlike("[0-9]")
    none = F.array().cast("array<string>")
    rows = rows.select("*", *[F.when(worth.get(k, number), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
                              .otherwise(none).alias(f"m{i}") for i, (k, _, p) in enumerate(patterns)])
    rows = rows.select("row", "doc_id", "text_key", *[c for i, (_, _, p) in enumerate(patterns) for c in (
        f"m{i}", F.when(F.size(f"m{i}") > 0, F.split("text", p, -1)).alias(f"gaps{i}"))])

    def described(i: int, kind: str, strict: bool) -> Column:
        gaps = F.col(f"gaps{i}")
        return F.transform(f"m{i}", lambda m, at: F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), at.alias("at"), m.alias("span"),
            F.length(gaps[at]).alias("gap"), F.right(gaps[at], F.lit(30)).alias("before"),
            F.left(gaps[at + 1], F.lit(10)).alias("after")))

    found = F.concat(*[described(i, k, strict) for i, (k, strict, _) in enumerate(patterns)])
    rows = rows.select("row", "doc_id", "text_key", F.explode_outer(found).alias("m")).select("row", "doc_id", "text_key", "m.*")
    so_far = (Window.partitionBy("row", "kind", "strict").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("gap") + F.length("span")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("span")).drop("gap", "at")


def _features() -> dict[str, Column]:
    """Numbers that describe a candidate's format and surroundings."""
    span = F.col("span")
    digits = F.regexp_replace(span, "[^0-9]", "")
    return {
        **{f"is_{k}": (F.col("kind") == k).cast("double") for k in KINDS},
        **{f"cue_{k}": F.col("before").rlike(p).cast("double") for k, p in CUES.items()},
        "length": F.length(span), "digits": F.length(digits),
        "spaces": F.regexp_count(span, F.lit(" ")), "dots": F.regexp_count(span, F.lit(r"\.")),
        "brackets": F.regexp_count(span, F.lit(r"[()\[\]]")), "dashes": F.regexp_count(span, F.lit("-")),
        "slashes": F.regexp_count(span, F.lit("/")), "zeros": span.startswith("00").cast("double"),
        "plus": span.startswith("+").cast("double"), "check_digit": F.call_function("luhn_check", digits).cast("double"),
        "in_range": span.rlike(rf"^{BYTE}(?:[^0-9]+{BYTE}){{3}}$").cast("double"),
        "joined_left": F.col("before").rlike(r"[\w.-]$").cast("double"),
        "joined_right": F.col("after").rlike(r"^[\w-]").cast("double"),
    }


def _added(candidates: DataFrame, strict: DataFrame, precision: float, seed: int) -> DataFrame:
    """The candidates without a strict span that the trees take for personal data.

    ``known`` tells which candidates are confirmed, and ``refuted`` which ones
    are something else for certain.
    """
    forms = F.explode(F.array_compact(_by_kind(lambda k: F.array(*_loosened(k, F.col("span"))))))
    made = (strict.withColumns({"origin": F.col("span"), "span": forms, "known": F.lit(True), "refuted": F.lit(False)})
            .select("kind", "span", "before", "after", "known", "refuted", "origin"))
    tasks = max(4, (candidates.count() + made.count()) // TASK_ROWS)
    features = _features()

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in features.items()})
        return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).drop(*features)

    # All forms of a span fall into the same part.
    fold = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(FOLDS))
    examples = candidates.withColumn("origin", F.col("span")).select(*made.columns).unionByName(made)
    examples = materialize(described(examples).select(
        "kind", "features", F.col("known").cast("double").alias("label"), "refuted", fold.alias("fold"),
        F.when(F.col("known") | F.col("refuted"), 1.0).otherwise(DOUBTFUL_WEIGHT).alias("weight")).coalesce(tasks))
    # Without either label in two parts, some trees would have nothing to tell apart.
    if examples.groupBy("label").agg(F.count_distinct("fold").alias("folds")).where("folds > 1").count() < 2:
        return candidates.limit(0)
    # Spark looks for split points in about maxBins ** 2 rows, so this many bins make it read all.
    bins = max(32, isqrt(examples.count()) + 1)

    def fitted(rows: DataFrame) -> GBTClassificationModel:
        return GBTClassifier(maxIter=10, maxDepth=4, minInstancesPerNode=10, maxBins=bins, weightCol="weight", seed=seed).fit(rows)

    certain = examples.where("label = 1 or refuted")
    unseen = reduce(DataFrame.unionByName, [
        fitted(examples.where(F.col("fold") != k)).transform(certain.where(F.col("fold") == k))
        for k in range(FOLDS)])
    model = fitted(examples)
    score = F.round(vector_to_array("probability")[1], 3)
    # At most 1001 scores a kind: of the examples at or above each, how many are personal data?
    onward = Window.partitionBy("kind").orderBy(F.col("score").desc())
    steps = (unseen.groupBy("kind", score.alias("score"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
             .withColumn("share", F.sum("good").over(onward) / F.sum("n").over(onward)))
    limits = steps.groupBy("kind").agg(F.greatest(
        F.lit(0.5), F.max(F.when(F.col("share") < precision, F.col("score")))).alias("limit"))
    open_ones = described(candidates.where("not known and not refuted"))
    return (model.transform(open_ones).withColumn("score", score).join(F.broadcast(limits), "kind")
            .where("score > limit").select(*candidates.columns))


def _spans(docs: DataFrame, precision: float, seed: int) -> DataFrame:
    """A row per span, ``(row, doc_id, text_key, kind_no, strict, start, end)``, and one for a text without."""
    found = _matches(docs)
    passed = F.coalesce(_by_kind(lambda k: _confirmed(k, F.col("span"))), F.lit(False))
    # Failed strict matches stay apart from candidates, which are proposed by the loose patterns alone.
    found = materialize(found.withColumn("proposed", ~F.col("strict")).withColumn("strict", F.col("strict") & passed))

    def overlapped(*by: str) -> Column:
        """Does a confirmed span of the same row, and of the same kind if ``by`` says so, overlap this one?"""
        match = Window.partitionBy(*by)
        up_to = match.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        from_on = match.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.coalesce((F.max(F.when(F.col("strict"), F.col("end"))).over(up_to) > F.col("start"))
                          | (F.min(F.when(F.col("strict"), F.col("start"))).over(from_on) < F.col("end")), F.lit(False))

    # A candidate is known if a confirmed span of its kind overlaps it.  It is refuted if only one of
    # another kind does, if it is part of a longer word, or if it fails its check.
    part = F.col("before").rlike(r"\w$") | F.col("after").rlike(r"^\w")
    fails = ~F.coalesce(_by_kind(lambda k: _possible(k, F.col("span"))), F.lit(False))
    candidates = materialize(
        found.where("kind is not null").withColumn("taken", overlapped("row")).withColumn("known", overlapped("row", "kind"))
        .where("proposed").withColumn("refuted", ~F.col("known") & (F.col("taken") | part | fails))
        .drop("strict", "proposed", "taken"))
    extra = _added(candidates, found.where("strict"), precision, seed).select("row", "doc_id", "text_key", "kind", "start", "end").distinct()
    rows = (found.where(F.col("kind").isNull() | F.col("strict")).drop("proposed")
            .unionByName(extra.withColumn("strict", F.lit(False)), allowMissingColumns=True))
    number = reduce(lambda rest, i: F.when(F.col("kind") == KINDS[i], i).otherwise(rest), range(len(KINDS)), F.lit(None))
    # A text whose candidates all failed has no row so far.
    bare = found.select("row", "doc_id", "text_key").distinct()
    return (bare.join(rows.drop("doc_id", "text_key"), "row", "left")
            .select("row", "doc_id", "text_key", number.cast("int").alias("kind_no"), "strict", "start", "end"))


def find_personal_data(docs: DataFrame, precision: float = 0.98, seed: int = 11) -> DataFrame:
    """``(doc_id, strict, spans)`` with one row for every row of ``docs``.

    ``strict`` has the spans of the fixed rules and ``spans`` those and the ones
    that the trees add, as ``(kind_no, start, end)`` in that order; ``kind_no``
    counts in ``KINDS``, offsets are code points and ``end`` is exclusive.  A
    null text is empty.  Rows that repeat or lack an id are handled one by one.
    Without confirmed spans to learn from, none are added.  Other columns are
    ignored.
    """
    span = F.when(F.col("kind_no").isNotNull(), F.struct("kind_no", "start", "end"))
    return (_spans(docs, precision, seed).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"),
                 F.array_sort(F.collect_list(F.when(F.col("strict"), span))).alias("strict"),
                 F.array_sort(F.collect_list(span)).alias("spans")).drop("row"))


def redact_personal_data(docs: DataFrame, precision: float = 0.98, seed: int = 11) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``<EMAIL>``.

    Where spans overlap, the first names the kind and the others add nothing but
    their length.  Texts without personal data stay as they were.  Spans are
    looked up by id and text, so rows that repeat or lack an id get their own.
    """
    order = Window.partitionBy("row").orderBy("start", "end", "kind_no")
    done = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tag = F.when(F.col("start") >= F.col("done"), F.concat(F.lit("<"), F.upper(F.element_at(
        F.array(*map(F.lit, KINDS)), F.col("kind_no") + 1)), F.lit(">"))).otherwise("")
    cuts = (_spans(docs, precision, seed).where("kind_no is not null").withColumn("done", done)
            .where("end > done").select("row", "doc_id", "text_key", "done", "start", "end", tag.alias("tag")))
    cuts = materialize(cuts.groupBy("row", "doc_id", "text_key")
                       .agg(F.array_sort(F.collect_list(F.struct("done", "start", "end", "tag"))).alias("cuts"))
                       .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("cuts").alias("__cuts"))
                       .dropDuplicates(["__id", "__key"]))
    if (cuts.agg(F.sum(F.size("__cuts"))).first()[0] or 0) <= BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    rows = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["__id"]) & (F.xxhash64(docs["text"]) == cuts["__key"]), "left")

    # Reading a text at a position costs its length, so it is cut into short blocks first.
    block = 4096
    blocks = F.when(F.col("__cuts").isNotNull(), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    rows = rows.withColumn("__blocks", blocks)

    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        few = F.slice("__blocks", first + 1, F.floor(end / block).cast("int") - first + 1)
        return F.substring(F.array_join(few, ""), (start - first * block + 1).cast("int"), (end - start).cast("int"))

    parts = F.transform("__cuts", lambda c: F.concat(between(c.done, F.greatest(c.done, c.start)), c.tag))
    redacted = F.concat(F.array_join(parts, ""), between(F.element_at("__cuts", -1).end, F.length("text")))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(redacted)
    return rows.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
