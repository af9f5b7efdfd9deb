"""Physical plans: pushdown, pruning, no Python in the hot path, no hot task."""

import re

import pytest

from eventtally.plans import jobs
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _first_shuffles(plan: str, scan: str) -> list[str]:
    """For every line of the plan that has ``scan``, the first shuffle that its rows go through."""
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines, found = plan.splitlines(), []
    for i, line in enumerate(lines):
        if scan in line:
            at = depth(line)
            for above in reversed(lines[:i]):
                if depth(above) < at:
                    at = depth(above)
                    if "Exchange" in above:
                        found.append(above.strip(" :+-"))
                        break
    return found


JVM_ONLY = ["command_share", "keyed_average", "activity_counts", "word_count", "word_count_unicode",
            "running_share", "running_count", "running_average", "metrics_report", "events_to_report",
            "profile_latest", "metric_changelog_records", "retry_duplicate_audit", "activity_distinct_users_approx"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_udf(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = _plan(jobs.command_share(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<seq:bigint,key:string,value:string>" in plan
    # The total is a scalar subquery: no join attaches it to the keys.
    assert "Subquery" in plan and "Join" not in plan


def test_word_count_reads_only_lines(spark):
    plan = _plan(jobs.word_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_running_windows_are_bucketed(spark):
    plan = _plan(jobs.running_share(spark, data_dir("sf0.01")))
    # Per-key windows run per (key, bucket); the global position per bucket.
    assert "Window [row_number()" in plan
    for line in plan.splitlines():
        if "Window [row_number()" in line:
            assert "bucket" in line


def test_key_variant_udf_runs_on_distinct_keys_only(spark):
    plan = _plan(jobs.key_variant_audit(spark, data_dir("sf0.01")))
    udf_at = plan.find("ArrowEvalPython")
    assert udf_at >= 0
    # Below the UDF there is the per-key aggregate, not the raw scan.
    assert "HashAggregate" in plan[udf_at:]


@pytest.mark.parametrize("name", ["metrics_snapshot", "changelog_compact", "profile_trials", "profile_products"])
def test_latest_values_are_found_without_sorting_all_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["profile_at_command", "usage_sessions", "next_commands"])
def test_copies_are_dropped_where_the_senders_records_are(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    shuffles = _first_shuffles(plan, "PushedFilters: [IsNotNull(")
    assert shuffles and all(re.match(r"Exchange hashpartitioning\((sender|value)#\d+, bucket#\d+,", s) for s in shuffles)
