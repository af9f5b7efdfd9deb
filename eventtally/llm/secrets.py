"""Leaked credentials: candidates by shape, false positives removed by a random forest.

A candidate is a run of 16 or more letters, digits and ``+/_=-`` that mixes
letters with digits.  Most are harmless: checksums, identifiers, file names.  A
random forest tells them apart by length, changes between letters and digits,
the share of letters in known words, the file's path, and the words next to the
candidate.  It learns from labelled findings.

The dictionary is the text around the candidates: a word counts as known if it
is found next to several different ones.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import broadcast_if_small, materialize

SIGNS = "A-Za-z0-9+/_=-"
# A possessive run, so that a long one is read once; the mix is checked afterwards.
CANDIDATE = rf"(?<![{SIGNS}])[{SIGNS}]{{16,}}+"
PIECE = r"[A-Za-z]{3,}"
AROUND = 40
KNOWN_AFTER = 5
# Labelled findings to train on, about; every candidate is classified.
TRAINING_ROWS = 20_000


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, at, value, before, after)`` for every candidate of every text.

    ``at`` numbers a text's candidates from 0; ``before`` and ``after`` are the
    characters next to it.
    """
    has_one = F.col("text").rlike(CANDIDATE)
    rows = docs.where(has_one).select("doc_id", "path", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    rows = rows.select("doc_id", "path", "values", F.split("text", CANDIDATE, -1).alias("gaps"))
    found = F.transform("values", lambda v, i: F.struct(
        i.cast("long").alias("at"), v.alias("value"), F.right(F.get("gaps", i), F.lit(AROUND)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(AROUND)).alias("after")))
    return (rows.select("doc_id", "path", F.explode(found).alias("c")).select("doc_id", "path", "c.*")
            .where(F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[=:\"']"), F.lit(0))


def _described(found: DataFrame) -> DataFrame:
    """``found`` with a ``features`` vector."""
    near = materialize(found.select("value", F.explode(F.array_distinct(F.concat(_words(F.col("before")), _words(F.col("after"))))).alias("known"))
                       .groupBy("known").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= KNOWN_AFTER).select("known"))
    pieces = (found.select("value").distinct()
              .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(PIECE), F.lit(0))).alias("piece")))
    covered = (pieces.join(broadcast_if_small(near), F.col("piece") == F.col("known"))
               .groupBy(F.col("value").alias("v")).agg(F.sum(F.length("piece")).alias("covered")))
    size = F.length("value")
    numbers = {
        "size": size,
        "changes": F.regexp_count("value", F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) / size,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
        "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size,
        "hex": F.regexp_count("value", F.lit("[0-9A-Fa-f]")) / size,
        "signs": F.regexp_count("value", F.lit("[+/_=-]")) / size,
        "covered": F.coalesce("covered", F.lit(0)) / size,
        "depth": F.coalesce(F.regexp_count("path", F.lit("/")), F.lit(0)),
        "test_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|fixture|docs?/"), F.lit(False)),
    }
    rows = found.join(covered, found["value"] == covered["v"], "left").select(
        *found.columns, *[c.cast("double").alias(f"__{k}") for k, c in numbers.items()],
        F.slice(F.reverse(_words(F.col("before"))), 1, 3).alias("__before"), F.slice(_words(F.col("after")), 1, 2).alias("__after"))
    for side in ("__before", "__after"):
        rows = HashingTF(inputCol=side, outputCol=f"{side}_words", numFeatures=256, binary=True).transform(rows)
    names = [f"__{k}" for k in numbers] + ["__before_words", "__after_words"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).select(*found.columns, "features")


def find_secrets(docs: DataFrame, findings: DataFrame, seed: int = 3) -> DataFrame:
    """``(doc_id, path, at, value, score, is_secret)`` for every candidate.

    ``docs`` has ``doc_id``, ``path`` and ``text``; ``findings`` says of earlier
    candidates (``doc_id``, ``value``) whether each ``is_secret``.  ``score`` is the
    share of trees that say so, and half of them decide.  If no finding matches
    a candidate, or all agree, nothing can be told apart and every candidate
    counts as a secret, as a scan without the forest would report it.  Null texts
    have no candidates; other columns are ignored.
    """
    found = materialize(_described(materialize(find_candidates(docs))))
    known = findings.where("is_secret is not null").groupBy(F.col("doc_id").alias("d"), F.col("value").alias("v")).agg(
        F.max(F.col("is_secret").cast("double")).alias("label"))
    labelled = materialize(found.join(known, found["doc_id"].eqNullSafe(F.col("d")) & (found["value"] == F.col("v")))
                           .select("value", "features", "label"))
    # Copies of a document bring the same finding again; one of each value is enough.
    labelled = materialize(labelled.dropDuplicates(["value", "label"]))
    every = max(1, labelled.count() // TRAINING_ROWS)
    labelled = materialize(labelled.where(F.pmod(F.xxhash64("value", F.lit(seed)), F.lit(every)) == 0).coalesce(4))
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        score = F.lit(1.0)
    else:
        # Secrets are rare among the findings; both classes weigh the same, or trees that are unsure would call them harmless.
        weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed, weightCol="weight").fit(
            labelled.select("features", "label", weight.alias("weight")))
        found, score = forest.transform(found), vector_to_array("probability")[1]
    return found.select("doc_id", "path", "at", "value", score.alias("score"), (score >= 0.5).alias("is_secret"))
