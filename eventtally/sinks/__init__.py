"""Writers: tables, per-batch changelogs and ``key value`` text exports."""

from eventtally.sinks.writers import (
    compact_changelog,
    latest_batch,
    read_changelog,
    write_changelog_batch,
    write_lines_by_metric,
    write_kafka,
    write_table,
)

__all__ = ["compact_changelog", "latest_batch", "read_changelog", "write_changelog_batch", "write_kafka", "write_lines_by_metric", "write_table"]
