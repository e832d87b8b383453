"""Session helpers: a sensible local session and the shared storage locations.

Library operators never change session settings.  Jobs that write tables or
checkpoints read two locations from the session:

* ``spark.checkpoint.dir`` - the shared folder for checkpoints and streaming
  progress.  It is set by the cluster; only when it is unset (local runs and
  tests) is a folder below the output root used instead.
* ``spark.patronage.output.dir`` - where jobs write their tables.  When unset,
  a ``patronage`` folder below ``spark.sql.warehouse.dir`` is used.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.patronage.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "patronage",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session tuned for small data and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/patronage"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder; registers one below the output root if unset."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def dataset_key(path: str) -> str:
    """Short stable digest naming per-dataset output and progress folders."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one input dataset."""
    return f"{output_root(spark)}/{job}/{dataset_key(data_dir)}"


def run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run of a job, below its output folder; names sort by time.

    Runs never replace each other's files, so a table returned by one can be read
    while others are running or after them.  Reading the output folder gives the
    rows of all runs, with their names in the column ``run``.
    """
    return f"{job_dir(spark, job, data_dir)}/run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"


def progress_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Streaming progress folder of one job over one input dataset."""
    return f"{checkpoint_root(spark)}/streams/{job}/{dataset_key(data_dir)}"
