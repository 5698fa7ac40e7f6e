"""Session helpers: a configured local session and the shared state folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed
# partitions at run time, and timestamps are naive local time (timestamp_ntz), so
# the session time zone only matters for conversions and is pinned.  Joins are
# broadcast only when sizes are known: explicitly after a bounded count, or by
# adaptive execution from the measured size of a finished stage; the planner's
# estimate from file sizes is not used.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "signalscope", extra: dict | None = None) -> SparkSession:
    """A local session with the library's defaults (for tests and timing runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    path = tempfile.mkdtemp(prefix="signalscope-state-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A name not used before, below the state folder, for one run of a job.

    Nothing is created here: Spark's writers make the folder on whatever file system
    the state folder is on.
    """
    return f"{state_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
