"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "clvforge") -> SparkSession:
    """A session configured the way the jobs expect: UTC, and no web UI.

    The master, the number of shuffle partitions and everything else come from how the
    application is submitted; ``master`` is for running without a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one under the warehouse.

    The warehouse is storage that every executor can reach, so it stands in when the
    session names no checkpoint folder. Unlike the checkpoint directory Spark registers
    (which adds a folder per application), this path is the same for every run.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering :func:`shared_root` if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clvforge-{purpose}-{uuid.uuid4().hex[:12]}"


def published_location(spark: SparkSession, data_dir: str) -> str:
    """The star-schema location the full refresh of ``data_dir`` publishes to by default.

    It is stable for a source folder and library version, so reports find the tables a
    refresh published, and a release with other cleaning rules never reads tables an
    earlier one wrote. Every refresh replaces both tables whole.
    """
    from clvforge import __version__

    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/clvforge-published-{__version__}-{digest}"
