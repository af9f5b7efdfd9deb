"""eventtally: live statistics over a chat bot's event topics, as Spark jobs.

The library computes each command's share of all commands, keyed averages of
integer amounts, activity counters, word counts, the running history of those
metrics, latest-value snapshots and reports, and bulk loads of JSON user
profiles.  Every job is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so the same logic runs over stored tables and over
Structured Streaming sources.

Layout:

* ``sources``   - reading topic dumps, streams and exported report files
* ``sinks``     - table, changelog and text-line writers
* ``functions`` - column expressions (strict integers, tokens, number text)
* ``operators`` - the metric, word, history, snapshot, profile and audit jobs
* ``plans``     - table-level jobs that read a folder of Parquet tables
* ``streaming`` - the streaming applications
"""

__version__ = "0.1.0"
