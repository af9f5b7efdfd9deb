"""Reference SQL for the table-level jobs, for DuckDB over the same tables.

Each constant states in plain SQL what one job of :mod:`eventtally.plans.jobs`
returns, with the tables registered as views under their names
(``command_log``, ``amount_log``, ...).  Tests run both and compare.  The SQL
is deliberately naive - windows over whole tables, no buckets - because it is
a statement of the result, not a plan.

DuckDB differences handled here:

* its ``lower`` maps ``İ`` (U+0130) to ``i``; the full Unicode mapping the
  jobs use gives ``i`` plus a combining dot above (U+0307);
* it sums ``BIGINT`` into ``HUGEINT``, so sums are cast back;
* it prints doubles as ``1e+23`` and ``1.5e-07``; :func:`java_double_sql`
  rewrites the shortest digits in Java's notation.
"""

from __future__ import annotations

# Text lower-cased by the full Unicode mapping.
def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def java_double_sql(x: str) -> str:
    """SQL text of double ``x`` in Java's notation, from DuckDB's shortest digits."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"(CASE WHEN contains({s}, 'e') THEN split_part({s}, 'e', 1) ELSE {s} END)"
    e10 = f"(CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) ELSE 0 END)"
    ip = f"split_part({mant}, '.', 1)"
    allz = f"({ip} || split_part({mant}, '.', 2))"
    lead = f"(length({allz}) - length(ltrim({allz}, '0')))"
    dig0 = f"rtrim(ltrim({allz}, '0'), '0')"
    digits = f"(CASE WHEN {dig0} = '' THEN '0' ELSE {dig0} END)"
    exp = f"CAST({e10} + length({ip}) - 1 - {lead} AS INTEGER)"
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    plain_big = (f"(CASE WHEN length({digits}) > {exp} + 1 "
                 f"THEN substr({digits}, 1, {exp} + 1) || '.' || substr({digits}, {exp} + 2) "
                 f"ELSE rpad({digits}, {exp} + 1, '0') || '.0' END)")
    plain_small = f"('0.' || repeat('0', -{exp} - 1) || {digits})"
    sci = (f"(substr({digits}, 1, 1) || '.' || (CASE WHEN length({digits}) > 1 "
           f"THEN substr({digits}, 2) ELSE '0' END) || 'E' || CAST({exp} AS VARCHAR))")
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
            f"WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity' "
            f"WHEN {x} = 0 THEN '0.0' "
            f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 "
            f"THEN {sign} || (CASE WHEN {exp} >= 0 THEN {plain_big} ELSE {plain_small} END) "
            f"ELSE {sign} || {sci} END)")


# Distinct records with non-null key and value, per topic.
def _counted(table: str, cols: str = "seq, key, value") -> str:
    return f"(SELECT DISTINCT {cols} FROM {table} WHERE key IS NOT NULL AND value IS NOT NULL)"


# Tokens of the ASCII word count: lower-case, strip trailing separators,
# then an empty line is one empty token and a line of separators none.
def _ascii_tokens(v: str) -> str:
    low = _lower(v)
    stripped = f"regexp_replace({low}, '[^A-Za-z0-9_]+$', '')"
    return (f"(CASE WHEN {low} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '[^A-Za-z0-9_]+') END)")


def _unicode_tokens(v: str) -> str:
    return f"regexp_extract_all({_lower(v)}, '[\\p{{L}}\\p{{M}}\\p{{N}}_]+')"


_LINES = "(SELECT DISTINCT seq, value FROM chat_lines WHERE value IS NOT NULL)"
_VALID = "regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL"

COMMAND_SHARE_SQL = f"""
SELECT key, count(*) AS count,
       count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE * 100 AS pct
FROM {_counted('command_log')} GROUP BY key
"""

COMMAND_TOTAL_SQL = f"""
SELECT count(*) AS total, count(DISTINCT key) AS keys FROM {_counted('command_log')}
"""

EVENT_TYPE_SHARE_SQL = """
SELECT event_type AS key, count(*) AS count,
       count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE * 100 AS pct
FROM events WHERE event_type IS NOT NULL AND props IS NOT NULL GROUP BY event_type
"""

EVENT_AMOUNT_AVERAGE_SQL = """
WITH a AS (
  SELECT event_type AS key, round(value * 100) AS c FROM events
  WHERE event_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value))
SELECT key, CAST(sum(CAST(c AS BIGINT)) AS BIGINT) AS sum, count(*) AS count,
       CAST(sum(CAST(c AS BIGINT)) AS DOUBLE) / count(*)::DOUBLE AS mean
FROM a WHERE c >= -9223372036854775808 AND c < 9223372036854775808 GROUP BY key
"""

AMOUNT_PARSE_SQL = f"""
SELECT seq, key, value,
       CASE WHEN {_VALID} THEN TRY_CAST(value AS BIGINT) END AS amount,
       ({_VALID}) AS valid
FROM {_counted('amount_log')}
"""

AMOUNT_QUARANTINE_SQL = f"""
SELECT seq, key, value FROM {_counted('amount_log')} WHERE NOT ({_VALID})
"""

KEYED_AVERAGE_SQL = f"""
SELECT key, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS sum, count(*) AS count,
       CAST(sum(CAST(value AS BIGINT)) AS DOUBLE) / count(*)::DOUBLE AS mean
FROM {_counted('amount_log')} WHERE {_VALID} GROUP BY key
"""

ACTIVITY_COUNTS_SQL = f"""
SELECT key, count(*) AS count FROM {_counted('activity_log')} GROUP BY key
"""

ACTIVITY_DISTINCT_USERS_SQL = f"""
SELECT key, count(DISTINCT value) AS users FROM {_counted('activity_log')} GROUP BY key
"""

USER_TRIALS_SQL = f"""
SELECT value AS "user", key AS activity, count(*) AS count FROM {_counted('activity_log')} GROUP BY value, key
"""

NULL_RECORD_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_key,
       count(*) FILTER (WHERE key IS NOT NULL AND value IS NULL) AS null_value,
       count(*) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL) AS counted
FROM (SELECT DISTINCT seq, key, value FROM {t})"""
    for t in ("command_log", "amount_log", "activity_log"))

RETRY_DUPLICATE_AUDIT_SQL = """
SELECT key, value, sent_at, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT seq, key, value, sent_at FROM command_log
      WHERE key IS NOT NULL AND value IS NOT NULL AND sent_at IS NOT NULL)
GROUP BY key, value, sent_at HAVING count(*) >= 2
"""

# Unicode white space as Python's str.strip removes it.
_SPACE = "[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]"

KEY_VARIANT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, folded, count(*) AS variants, sum(records)::BIGINT AS records
FROM (SELECT key, {_lower(f"regexp_replace(nfc_normalize(key), '^{_SPACE}+|{_SPACE}+$', '', 'g')")} AS folded,
             count(*) AS records
      FROM (SELECT DISTINCT seq, key FROM {t} WHERE key IS NOT NULL) GROUP BY key)
GROUP BY folded HAVING count(*) >= 2"""
    for t in ("command_log", "activity_log"))

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_ascii_tokens('value')}) AS word FROM {_LINES})
WHERE word <> 'the' GROUP BY word
"""

WORD_COUNT_UNICODE_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_unicode_tokens('value')}) AS word FROM {_LINES})
WHERE word <> 'the' GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_ascii_tokens('text')}) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> 'the' GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20
"""

LINE_TOKENS_SQL = f"""
SELECT seq, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT seq, {_ascii_tokens('value')} AS t FROM {_LINES})
"""

LINE_TOKENS_UNICODE_SQL = f"""
SELECT seq, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT seq, {_unicode_tokens('value')} AS t FROM {_LINES})
"""

RUNNING_COUNT_SQL = f"""
SELECT seq, key, count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM {_counted('activity_log')}
"""

RUNNING_AVERAGE_SQL = f"""
WITH v AS (SELECT seq, key, CAST(value AS BIGINT) AS amount FROM {_counted('amount_log')} WHERE {_VALID}),
r AS (SELECT seq, key, amount,
        CAST(sum(amount) OVER w AS BIGINT) AS running_sum,
        count(*) OVER w AS running_count
      FROM v WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, key, amount, running_sum, running_count,
       running_sum::DOUBLE / running_count::DOUBLE AS running_mean FROM r
"""

RUNNING_SHARE_SQL = f"""
WITH r AS (SELECT seq, key,
             count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS key_count,
             row_number() OVER (ORDER BY seq) AS position
           FROM {_counted('command_log', 'seq, key')})
SELECT seq, key, key_count, position, key_count::DOUBLE / position::DOUBLE * 100 AS share FROM r
"""

SHARE_AS_PUBLISHED_SQL = f"""
SELECT key, arg_max(share, seq) AS share, max(seq) AS last_seq FROM ({RUNNING_SHARE_SQL}) GROUP BY key
"""

_METRIC_TOPICS = "('command-percent-output', 'average-output', 'counters-output')"

METRICS_SNAPSHOT_SQL = f"""
SELECT topic, key, arg_max(value, seq) AS value, max(seq) AS seq
FROM metric_updates WHERE topic IN {_METRIC_TOPICS} GROUP BY topic, key
"""

CHANGELOG_COMPACT_SQL = """
SELECT max(seq) AS seq, topic, key, arg_max(value, seq) AS value, arg_max(recv_at, seq) AS recv_at
FROM metric_updates GROUP BY topic, key
"""

CHANGELOG_SPLIT_SQL = f"""
SELECT topic, seq, key,
       CASE WHEN topic <> 'counters-output' THEN CAST(value AS DOUBLE) END AS dvalue,
       CASE WHEN topic = 'counters-output' THEN CAST(value AS BIGINT) END AS lvalue
FROM (SELECT DISTINCT seq, topic, key, value FROM metric_updates WHERE topic IN {_METRIC_TOPICS})
"""

SNAPSHOT_EXPORT_SQL = f"""
SELECT topic AS metric,
       key || ' ' || CASE WHEN topic = 'counters-output' THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
                          ELSE {java_double_sql('CAST(value AS DOUBLE)')} END AS line
FROM ({METRICS_SNAPSHOT_SQL})
"""


def _report(shares: str, averages: str, counters: str) -> str:
    """Report lines from three ``(key, v)`` relations: doubles, doubles, longs."""
    return f"""
WITH lines AS (
  SELECT 1 AS section, v AS sv, key, key || ' ' || {java_double_sql('v')} AS line FROM ({shares})
  UNION ALL
  SELECT 2, NULL, key, key || ' ' || {java_double_sql('v')} FROM ({averages})
  UNION ALL
  SELECT 3, NULL, key, key || ' ' || CAST(v AS VARCHAR) FROM ({counters}))
SELECT CAST(section AS INTEGER) AS section,
       row_number() OVER (ORDER BY section, sv NULLS FIRST, key) AS pos, line
FROM lines
"""


METRICS_REPORT_SQL = _report(
    f"SELECT key, CAST(value AS DOUBLE) AS v FROM ({METRICS_SNAPSHOT_SQL}) WHERE topic = 'command-percent-output'",
    f"SELECT key, CAST(value AS DOUBLE) AS v FROM ({METRICS_SNAPSHOT_SQL}) WHERE topic = 'average-output'",
    f"SELECT key, CAST(value AS BIGINT) AS v FROM ({METRICS_SNAPSHOT_SQL}) WHERE topic = 'counters-output'",
)

EVENTS_TO_REPORT_SQL = _report(
    f"SELECT key, pct AS v FROM ({COMMAND_SHARE_SQL})",
    f"SELECT key, mean AS v FROM ({KEYED_AVERAGE_SQL})",
    f"SELECT key, count AS v FROM ({ACTIVITY_COUNTS_SQL})",
)

PUBLISHED_REPORT_SQL = _report(
    f"SELECT key, share AS v FROM ({SHARE_AS_PUBLISHED_SQL})",
    f"SELECT key, mean AS v FROM ({KEYED_AVERAGE_SQL})",
    f"SELECT key, count AS v FROM ({ACTIVITY_COUNTS_SQL})",
)

METRIC_CHANGELOG_RECORDS_SQL = f"""
SELECT 'command-percent-output' AS topic, key, {java_double_sql('share')} AS value, seq FROM ({RUNNING_SHARE_SQL})
UNION ALL
SELECT 'average-output', key, {java_double_sql('running_mean')}, seq FROM ({RUNNING_AVERAGE_SQL})
UNION ALL
SELECT 'counters-output', key, CAST(running_count AS VARCHAR), seq FROM ({RUNNING_COUNT_SQL})
"""

RECORD_INGEST_SQL = """
SELECT DISTINCT seq, key, value, sent_at, recv_at FROM command_log
"""

METRIC_CHANGELOGS_STREAM_SQL = f"""
SELECT 'command-percent-output' AS topic, key, {java_double_sql('pct')} AS value FROM ({COMMAND_SHARE_SQL})
UNION ALL
SELECT 'average-output', key, {java_double_sql('mean')} FROM ({KEYED_AVERAGE_SQL})
UNION ALL
SELECT 'counters-output', key, CAST(count AS VARCHAR) FROM ({ACTIVITY_COUNTS_SQL})
"""

OUTPUT_TOPICS_SQL = f"""{METRIC_CHANGELOGS_STREAM_SQL}
UNION ALL
SELECT 'wordcount-output', word, CAST(count AS VARCHAR) FROM ({WORD_COUNT_SQL})
"""

COMMAND_SHARE_BY_DAY_SQL = f"""
SELECT CAST(recv_at AS DATE) AS day, key, count(*) AS count,
       count(*)::DOUBLE / (sum(count(*)) OVER (PARTITION BY CAST(recv_at AS DATE)))::DOUBLE * 100 AS pct
FROM {_counted('command_log', 'seq, key, value, recv_at')} GROUP BY CAST(recv_at AS DATE), key
"""

SEND_DELAY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, count(*) AS records,
       count(*) FILTER (WHERE sent_at IS NULL) AS no_send_time,
       count(*) FILTER (WHERE epoch_us(recv_at) - epoch_us(sent_at) < 0) AS future,
       count(*) FILTER (WHERE epoch_us(recv_at) - epoch_us(sent_at) > 60000000) AS late,
       CAST(floor(max(epoch_us(recv_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT seq, sent_at, recv_at FROM {t})"""
    for t in ("command_log", "amount_log", "activity_log", "chat_lines"))

ACTIVITY_SHARE_BY_USER_SQL = f"""
SELECT value AS "user", count(*) AS count, count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE * 100 AS pct
FROM {_counted('activity_log')} GROUP BY value
"""

_CHAT_ID = "regexp_full_match(value, '-?[0-9]+')"

NEXT_COMMANDS_SQL = f"""
SELECT command, next, count(*) AS count,
       count(*)::DOUBLE / (sum(count(*)) OVER (PARTITION BY command))::DOUBLE * 100 AS pct
FROM (SELECT key AS command, lead(key) OVER (PARTITION BY value ORDER BY seq) AS next
      FROM {_counted('command_log')} WHERE {_CHAT_ID})
WHERE next IS NOT NULL GROUP BY command, next
"""

RETURNING_PARTICIPANTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT value, CAST(date_trunc('week', recv_at) AS DATE) AS week
    FROM (SELECT key, value, recv_at FROM command_log UNION ALL SELECT key, value, recv_at FROM activity_log)
    WHERE key IS NOT NULL AND {_CHAT_ID})
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_after, count(*) AS users
FROM (SELECT week, min(week) OVER (PARTITION BY value) AS first_week FROM active)
GROUP BY first_week, week
"""

ACTIVITY_COUNTS_ACROSS_RESTARTS_SQL = """
SELECT key, count(*) FILTER (WHERE after < n) AS restarts,
       CAST(sum(n::HUGEINT) FILTER (WHERE after IS NULL OR after < n) AS DECIMAL(38,0)) AS total
FROM (SELECT key, n, lead(n) OVER (PARTITION BY key ORDER BY seq) AS after
      FROM (SELECT DISTINCT seq, key, CAST(value AS BIGINT) AS n FROM metric_updates WHERE topic = 'counters-output'))
GROUP BY key
"""

METRIC_HISTORY_DAILY_SQL = f"""
WITH records AS (SELECT DISTINCT seq, topic, key, value, CAST(recv_at AS DATE) AS day
                 FROM metric_updates WHERE topic IN {_METRIC_TOPICS}),
     pairs AS (SELECT topic, key, min(day) AS first_day FROM records GROUP BY topic, key),
     days AS (SELECT topic, key, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM records), INTERVAL 1 DAY)) AS DATE) AS day
              FROM pairs)
SELECT d.topic, d.key, d.day, arg_max(r.value, r.seq) AS value, count(*) FILTER (WHERE r.day = d.day) AS updates
FROM days d JOIN records r ON r.topic = d.topic AND r.key = d.key AND r.day <= d.day
GROUP BY d.topic, d.key, d.day
"""

USAGE_SESSIONS_SQL = f"""
WITH sent AS (SELECT DISTINCT seq, value AS sender, recv_at FROM command_log WHERE key IS NOT NULL AND {_CHAT_ID}),
marked AS (SELECT *, coalesce(recv_at - lag(recv_at) OVER (PARTITION BY sender ORDER BY seq) >= INTERVAL 30 MINUTE, true) AS begins
           FROM sent),
visits AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sender ORDER BY seq) AS visit FROM marked)
SELECT sender, min(recv_at) AS started_at, max(recv_at) AS ended_at, count(*) AS commands
FROM visits GROUP BY sender, visit
"""

MENU_FUNNEL_SQL = f"""
WITH sent AS (SELECT seq, key, value FROM command_log WHERE {_CHAT_ID}),
first AS (SELECT value, min(seq) AS reached FROM sent WHERE key = 'Главное меню' GROUP BY value),
second AS (SELECT value, min(seq) AS reached FROM sent JOIN first USING (value) WHERE key = 'Лавка' AND seq > reached GROUP BY value),
third AS (SELECT value, min(seq) AS reached FROM sent JOIN second USING (value) WHERE key = 'Купить Кружку' AND seq > reached GROUP BY value)
SELECT CAST(1 AS INTEGER) AS step, 'Главное меню' AS command, count(*) AS users FROM first
UNION ALL SELECT 2, 'Лавка', count(*) FROM second UNION ALL SELECT 3, 'Купить Кружку', count(*) FROM third
"""

_ERASED = "(^|[^0-9-])(100000001|100000002|100000003)([^0-9]|$)"
PARTICIPANT_ERASURE_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{t}' AS source, seq, key, value FROM {t}
WHERE NOT regexp_matches(coalesce(key, ''), '{_ERASED}') AND NOT regexp_matches(coalesce(value, ''), '{_ERASED}')
""" for t in ("command_log", "activity_log", "chat_lines", "profile_records"))
