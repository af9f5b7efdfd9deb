"""Every table-level job equals its reference SQL over the sample tables."""

import pytest

from eventtally.plans import jobs
from eventtally.plans import reference_sql as sql
from tests.helpers import assert_same_rows, data_dir

CASES = [
    ("command_share", jobs.command_share, sql.COMMAND_SHARE_SQL),
    ("command_total", jobs.command_total, sql.COMMAND_TOTAL_SQL),
    ("event_type_share", jobs.event_type_share, sql.EVENT_TYPE_SHARE_SQL),
    ("event_amount_average", jobs.event_amount_average, sql.EVENT_AMOUNT_AVERAGE_SQL),
    ("amount_parse", jobs.amount_parse, sql.AMOUNT_PARSE_SQL),
    ("amount_quarantine", jobs.amount_quarantine, sql.AMOUNT_QUARANTINE_SQL),
    ("keyed_average", jobs.keyed_average, sql.KEYED_AVERAGE_SQL),
    ("activity_counts", jobs.activity_counts, sql.ACTIVITY_COUNTS_SQL),
    ("activity_distinct_users", jobs.activity_distinct_users, sql.ACTIVITY_DISTINCT_USERS_SQL),
    ("user_trials", jobs.user_trials, sql.USER_TRIALS_SQL),
    ("null_record_audit", jobs.null_record_audit, sql.NULL_RECORD_AUDIT_SQL),
    ("retry_duplicate_audit", jobs.retry_duplicate_audit, sql.RETRY_DUPLICATE_AUDIT_SQL),
    ("key_variant_audit", jobs.key_variant_audit, sql.KEY_VARIANT_AUDIT_SQL),
    ("word_count", jobs.word_count, sql.WORD_COUNT_SQL),
    ("word_count_stopwords", jobs.word_count_stopwords, sql.WORD_COUNT_SQL),
    ("word_count_unicode", jobs.word_count_unicode, sql.WORD_COUNT_UNICODE_SQL),
    ("document_word_count", jobs.document_word_count, sql.DOCUMENT_WORD_COUNT_SQL),
    ("top_words", jobs.top_words, sql.TOP_WORDS_SQL),
    ("line_tokens", jobs.line_tokens, sql.LINE_TOKENS_SQL),
    ("line_tokens_unicode", jobs.line_tokens_unicode, sql.LINE_TOKENS_UNICODE_SQL),
    ("running_count", jobs.running_count, sql.RUNNING_COUNT_SQL),
    ("running_average", jobs.running_average, sql.RUNNING_AVERAGE_SQL),
    ("running_share", jobs.running_share, sql.RUNNING_SHARE_SQL),
    ("share_as_published", jobs.share_as_published, sql.SHARE_AS_PUBLISHED_SQL),
    ("metrics_snapshot", jobs.metrics_snapshot, sql.METRICS_SNAPSHOT_SQL),
    ("changelog_compact", jobs.changelog_compact, sql.CHANGELOG_COMPACT_SQL),
    ("changelog_split", jobs.changelog_split, sql.CHANGELOG_SPLIT_SQL),
    ("snapshot_export", jobs.snapshot_export, sql.SNAPSHOT_EXPORT_SQL),
    ("metrics_report", jobs.metrics_report, sql.METRICS_REPORT_SQL),
    ("events_to_report", jobs.events_to_report, sql.EVENTS_TO_REPORT_SQL),
    ("published_report", jobs.published_report, sql.PUBLISHED_REPORT_SQL),
    ("metric_changelog_records", jobs.metric_changelog_records, sql.METRIC_CHANGELOG_RECORDS_SQL),
    ("record_ingest", jobs.record_ingest, sql.RECORD_INGEST_SQL),
    ("command_share_by_day", jobs.command_share_by_day, sql.COMMAND_SHARE_BY_DAY_SQL),
    ("send_delay_audit", jobs.send_delay_audit, sql.SEND_DELAY_AUDIT_SQL),
    ("activity_share_by_user", jobs.activity_share_by_user, sql.ACTIVITY_SHARE_BY_USER_SQL),
    ("next_commands", jobs.next_commands, sql.NEXT_COMMANDS_SQL),
    ("returning_participants", jobs.returning_participants, sql.RETURNING_PARTICIPANTS_SQL),
    ("activity_counts_across_restarts", jobs.activity_counts_across_restarts, sql.ACTIVITY_COUNTS_ACROSS_RESTARTS_SQL),
    ("metric_history_daily", jobs.metric_history_daily, sql.METRIC_HISTORY_DAILY_SQL),
    ("usage_sessions", jobs.usage_sessions, sql.USAGE_SESSIONS_SQL),
    ("menu_funnel", jobs.menu_funnel, sql.MENU_FUNNEL_SQL),
    ("participant_erasure", jobs.participant_erasure, sql.PARTICIPANT_ERASURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, query):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), tables, query)
