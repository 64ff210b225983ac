"""Session-level helpers: where lineage-cutting checkpoints and job outputs live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` (or a directory already set on the context) wins.
    Only a local-mode session without one gets a fresh private folder, so tests
    and laptops work while a cluster always uses the shared location.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a context handle (Spark Connect) use the setting as is.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running meridian jobs")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running meridian jobs"
            )
        configured = tempfile.mkdtemp(prefix="meridian-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/meridian-jobs/{label}-{uuid.uuid4().hex[:12]}"


def report_path(spark: SparkSession, name: str) -> str:
    """Where the table of a report lives: in the folder set as ``spark.meridian.reports.dir``, else in a fresh one."""
    root = spark.conf.get("spark.meridian.reports.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else job_dir(spark, name)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one-file Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
