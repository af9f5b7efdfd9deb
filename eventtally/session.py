"""Session helpers: building a session and finding a shared working folder.

Jobs that write tables (quarantines, changelogs, exports) or cut lineage with
``checkpoint()`` need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced.  Only a local-mode session without one gets a fresh temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "eventtally",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces partitions at run time; its skew-join
    handling splits hot partitions.  The session time zone is UTC because the
    topic timestamps are UTC.  Shuffle partitions stay as the cluster sets them
    unless ``shuffle_partitions`` is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    Reads ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting.  When neither is set and the master is local, a new temporary
    folder is created and registered; on a cluster that is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs")
        configured = tempfile.mkdtemp(prefix="eventtally-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write, next to the checkpoint data.

    ``eventtally.workDir`` overrides it; otherwise it is a sibling folder of
    the session's checkpoint folder.
    """
    configured = spark.conf.get("eventtally.workDir", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base + "-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one job's outputs."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
