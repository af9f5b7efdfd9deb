import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns[:5] == docs.columns or set(docs.columns) < set(mixed.columns)
    before, after = docs.count(), mixed.select("doc_id").distinct().count()
    assert 0.3 * before < after < before
    assert mixed.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.")).count() == 0
    assert mixed.where("copies < copy or copies > 2").count() == 0
