"""Reading exported ``key value`` report folders back into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line splits at its last space: the key is everything before it (spaces
# included) and the value everything after.
_LINE = r"(?s)\A(.*) ([^ ]*)\z"


def export_lines_of(spark: SparkSession, root: str) -> DataFrame:
    """``(value, metric)``: the lines of an export root and their metric.

    An export with no lines has no ``metric=`` folders to discover; its
    metric column is then added as an empty text column.
    """
    lines = spark.read.option("lineSep", "\n").text(root)
    if "metric" not in lines.columns:
        lines = lines.withColumn("metric", F.lit(None).cast("string"))
    return lines.withColumn("metric", F.col("metric").cast("string"))


def read_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Lines of an export root as ``(metric, key, value)`` text.

    The root holds one folder per metric, ``metric=<topic>``, as written by
    :func:`eventtally.sinks.write_lines_by_metric`; partition discovery turns
    the folder name into the ``metric`` column.  Line terminators are not
    part of the value.
    """
    lines = export_lines_of(spark, root)
    return lines.select(
        "metric",
        F.regexp_extract("value", _LINE, 1).alias("key"),
        F.regexp_extract("value", _LINE, 2).alias("value"),
    )
