"""Writers for job outputs.

* Tables are Parquet folders written through Spark's commit protocol: a
  failed job commits no files, so a job that fails validation leaves no
  partial output.
* A changelog is a Parquet folder partitioned by micro-batch id.  Writing a
  batch replaces only that batch's partition (dynamic partition overwrite),
  so replaying a batch after a failure leaves the changelog unchanged.
* Compaction writes a changelog's current rows to a base table beside it.
  Readers take the newest base and the batches after it, and skip the batches
  that the base replaces.  A base appears whole when its write commits, so an
  interrupted compaction changes nothing.
* Text exports are UTF-8 ``key value`` lines, one folder per metric.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.records import newest_rows


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_changelog_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's records to a changelog, idempotently."""
    (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch")
     .parquet(path))


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table ``read`` gives, or None where nothing has been written yet."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _newest_base(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest base table of a changelog and the last batch that it replaces."""
    bases = read_if_written(lambda: spark.read.parquet(f"{path}_base"))
    upto = bases.agg(F.max("upto")).first()[0] if bases is not None else None
    if upto is None:
        return None, -1
    return bases.where(F.col("upto") == F.lit(upto)).withColumnRenamed("upto", "batch"), upto


def read_changelog(spark: SparkSession, path: str, keys: list[str], order: str = "batch",
                   upto: int | None = None) -> DataFrame:
    """The latest record per ``keys`` of a batch-partitioned changelog.

    By default later batches replace earlier ones.  With ``order="seq"`` the
    record with the largest ``seq`` wins in whatever batch it arrived.  Within
    a batch a key appears once.  ``upto`` leaves out the batches after it.
    """
    base, replaced = _newest_base(spark, path)
    log = spark.read.parquet(path)
    if base is not None:
        log = base.unionByName(log.where(F.col("batch") > F.lit(replaced)))
    if upto is not None:
        log = log.where(F.col("batch") <= F.lit(upto))
    # One number ranks by ``order`` and then by batch, since a replayed record may be in several.
    rank = F.col("batch").cast("decimal(38,0)")
    if order != "batch":
        rank = F.col(order).cast("decimal(19,0)") * F.lit(10 ** 15).cast("decimal(16,0)") + F.col("batch").cast("decimal(15,0)")
    return newest_rows(log.withColumn("__rank", rank), keys, "__rank").select(
        *keys, *[c for c in log.columns if c not in keys and c != "batch"])


def compact_changelog(spark: SparkSession, path: str, keys: list[str], order: str = "batch") -> None:
    """Replace the batches landed so far by one base table with a record per key.

    A maintenance job for long-running streams; repeating it, or running it
    while further batches land, is safe.  The replaced batches stay on disk
    until their owner deletes them; nothing reads them any more.
    """
    upto = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    if upto is None or upto <= _newest_base(spark, path)[1]:
        return
    # Batches that land from here on are not part of this base.
    (read_changelog(spark, path, keys, order, upto)
     .withColumn("upto", F.lit(upto).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(f"{path}_base"))


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """All records of the newest batch of a changelog (complete-mode output).

    The newest batch id is a single number; filtering on it prunes the
    changelog to one partition folder.
    """
    log = spark.read.parquet(path)
    newest = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(newest)).drop("batch")


def write_lines_by_metric(lines: DataFrame, root: str) -> str:
    """Write ``(metric, line)`` rows as text, one folder per metric.

    One job writes all metrics (``partitionBy``, folders ``metric=<topic>``),
    and overwriting ``root`` replaces the previous export as a whole, so
    rerunning leaves exactly one copy of each line.  Returns ``root``.
    """
    (lines.select("metric", "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")  # a metric without lines must not keep its old ones
     .option("lineSep", "\n").partitionBy("metric").text(root))
    return root


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str,
                key: str = "key", value: str = "value", options: dict | None = None) -> None:
    """Publish ``(key, value)`` rows as UTF-8 text records to a Kafka topic.

    For use on a batch (inside ``foreachBatch`` for a stream).  Kafka's sink
    delivers at least once, so consumers keep the latest value per key.
    Needs Spark's Kafka connector on the class path.
    """
    writer = (df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
