"""Every table-level job runs on empty tables and returns nothing, with its columns."""

import os

import pytest

from eventtally.__main__ import JOBS
from tests.helpers import TABLES, data_dir

# Jobs whose result is one row per source or step, or one total, even on empty input.
ONE_ROW_PER_SOURCE = {"null_record_audit", "send_delay_audit", "command_total", "menu_funnel"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for t in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")).limit(0) \
            .coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_tables, name):
    df = JOBS[name](spark, empty_tables)
    rows = df.collect()
    assert df.columns
    if name not in ONE_ROW_PER_SOURCE:
        assert rows == []
