"""Session helpers: building a session and locating the shared work folder.

Jobs that stage tables, write reports or cut lineage put their files under the
folder named by ``spark.checkpoint.dir``; on a cluster that is a shared file
system every executor can reach.  A local session without the setting gets a
fresh folder of its own, made once per session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "lotlens", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a machine-local
    temporary folder is only made for local sessions.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    try:
        configured = configured or spark.conf.get(_CHECKPOINT_KEY)
    except Exception:
        pass
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="lotlens-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for staged tables and reports under the shared folder."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "lotlens", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, unique to this call."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def folder_key(folder: str) -> str:
    """A short stable key of an input folder, so outputs of different inputs stay apart."""
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, job: str, folder: str) -> str:
    """The output folder of a job over an input folder: stable per (job, input), so a rerun
    replaces its own earlier output and never another input's."""
    return work_path(spark, job, folder_key(folder))
