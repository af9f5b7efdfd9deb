"""The corpus operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm import (
    decontamination,
    embeddings,
    filter_audit,
    mixing,
    perplexity,
    personal_data,
    repeated_lines,
    search,
    simhash,
    toxicity,
)
from eventtally.llm.tables import broadcast_if_small, materialize, read_table


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which."""
    hits = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    docs = read_table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")))
    mixed = mixing.mix_sources(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group, and whether it is the one kept."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def trusted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that are labelled as good text."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, its language's threshold, and the decision."""
    return perplexity.text_quality(read_table(spark, folder, "documents"), trusted_texts(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    listed = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s.kind_no + 1), s.start, s.end)), ",") for c in ("strict", "spans")}

    def how_many(number: int) -> Column:  # Spark gives a function's second parameter the element's index
        return F.size(F.filter("strict", lambda s: s.kind_no == number)).cast("long")

    counts = [how_many(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed["strict"], 256).alias("base_sha256"),
                        listed["spans"].alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labels is held out to measure the scores with."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per source, at every step of every order they can run in."""
    text = F.coalesce("text", F.lit(""))
    checked = materialize(read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        *[c.alias(name) for name, c in filter_audit.text_failures(text).items()],
        F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("digest")))
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    rows = filter_audit.repeats_earlier(checked).withColumnRenamed("repeated", "E")
    rows = rows.join(broadcast_if_small(materialize(labels)), F.col("doc_id") == F.col("labelled"), "left")
    return filter_audit.audit_filters(rows, list("ABCDE"), ["good_lost", "toxic_lost"])


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses because ten documents or more share them, and a digest of the rest."""
    docs = repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
