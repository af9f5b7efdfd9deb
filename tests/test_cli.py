"""The command line lists and runs the jobs."""

import os

from eventtally.__main__ import JOBS, main
from tests.helpers import data_dir


def test_every_table_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"command_share", "word_count", "metrics_report", "profile_load", "word_count_stream"} <= listed
    assert listed == set(JOBS)


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "shares")
    assert main(["command_total", data_dir("sf0.01"), "--out", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row["total"] > 0 and row["keys"] > 0
