"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables or save models put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must be
present; only a local session gets a fresh scratch folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dockcast") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pins what all jobs rely on: the UTC zone, and JSON documents that may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a fresh scratch folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return _strip_scheme(current)
    if configured:
        sc.setCheckpointDir(configured)
        return _strip_scheme(configured)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    scratch = tempfile.mkdtemp(prefix="dockcast-")
    sc.setCheckpointDir(scratch)
    return _strip_scheme(sc.getCheckpointDir() or scratch)


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, the same in every application.

    This is ``spark.checkpoint.dir`` as configured, scheme included, without the random
    subfolder that Spark adds for its own checkpoints. Only a local session may leave the
    setting out; it then gets one scratch folder for its lifetime.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="dockcast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def _strip_scheme(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared work folder."""
    root = os.path.join(work_dir(spark), "runs", job, uuid.uuid4().hex)
    if "://" not in root:
        os.makedirs(root, exist_ok=True)
    return root
