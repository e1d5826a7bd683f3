"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # HotSpot does not compile methods above 8000 bytes of bytecode; larger
    # generated stages run faster outside whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app_name: str = "pricelens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are handled in UTC; AQE is on so that small aggregates are
    broadcast at run time and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, models and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). On a cluster, jobs never fall
    back to a machine-local temporary folder: it would not be visible to other
    executors or survive their loss. Only a local-mode session without the
    setting gets a temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs")
        # A single-machine session (tests, notebooks) has no cluster folder;
        # its own temporary folder is shared by all of its executor threads.
        folder = tempfile.mkdtemp(prefix="pricelens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


WORKSPACE_CONF = "spark.pricelens.workspace"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'models')``.

    Setting ``spark.pricelens.workspace`` puts a session's tables, models and
    stores in a sub-folder of their own, apart from other sessions' work.
    """
    workspace = spark.conf.get(WORKSPACE_CONF, None)
    return "/".join([shared_folder(spark), "pricelens", *([workspace] if workspace else []), *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder for one run's output."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str | None:
    """The local filesystem path behind ``path`` when it is one, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
