"""Product totals of a profile stream, with replaced, late and repeated profiles."""

import json

import pytest

from eventtally.plans import jobs
from eventtally.sources.topics import PROFILE_SCHEMA, read_topic_stream
from eventtally.streaming import products
from tests.helpers import data_dir
from tests.records import rows_with_seq


def test_newer_profiles_replace_older_ones(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"

    def totals_after(*rows):
        made = [(seq, "k", json.dumps({"Id": who, "ProductsPurchaced": held})) for seq, who, held in rows]
        if made:
            rows_with_seq(spark, made).coalesce(1).write.mode("append").parquet(source)
        stream = read_topic_stream(spark, source, "*.parquet", PROFILE_SCHEMA)
        products.start_product_totals(stream, out).awaitTermination()
        return sorted(tuple(r) for r in products.read_product_totals(spark, out).collect())

    assert totals_after((1, "a", {"mug": 2, "pin": None}), (2, "b", {"mug": 1})) == [("mug", 2, 3), ("pin", 1, None)]
    assert totals_after((5, "a", {"mug": 7}), (4, "a", {"hat": 1}), (2, "b", {"mug": 1})) == [("mug", 2, 8)]
    assert totals_after((3, "a", {"hat": 9}), (6, "b", None)) == [("mug", 1, 7)]
    assert totals_after() == [("mug", 1, 7)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_agrees_with_the_batch_job(spark, scale):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(products.product_totals_stream(spark, data_dir(scale))) == rows(jobs.profile_products(spark, data_dir(scale)))
