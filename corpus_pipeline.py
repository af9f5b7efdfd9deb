"""Cleans and mixes a text corpus: five stages, each written before the next reads it.

Documents pass the quality model, near duplicates are reduced to one document a
group, documents with benchmark passages are dropped, personal data is redacted,
and the sources are mixed to their target weights.  Every stage takes
``(spark, docs, folder)``, where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns what it keeps with the columns of ``docs``; the last
one adds ``size, source_size, target, copies, copy`` and repeats a document once
per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.decontamination import drop_contaminated
from eventtally.llm.mixing import emit_copies, mix_sources, word_count
from eventtally.llm.perplexity import drop_low_quality
from eventtally.llm.personal_data import redact_personal_data
from eventtally.llm.queries import trusted_texts
from eventtally.llm.simhash import drop_near_duplicates
from eventtally.llm.tables import read_table
from eventtally.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    return drop_low_quality(docs, trusted_texts(spark, folder))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus to train on: each source repeated or thinned to its target."""
    return emit_copies(mix_sources(docs, word_count(F.col("text"))))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result is a table in the working folder."""
    docs = read_table(spark, folder, "documents")
    out = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
