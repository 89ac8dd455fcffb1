"""Lineage cuts and scratch folders in the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
writes to the folder named by ``spark.checkpoint.dir`` (shared storage on a
cluster), so a lost executor costs a re-read and not a replay of every
earlier round.  When that setting is absent a local session gets a fresh
temporary folder; a cluster session must configure it.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
        )
    folder = tempfile.mkdtemp(prefix="labelgauge-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written as a table, by default a new one under the checkpoint root, and read back.

    For small results that several branches of a job use: they are computed
    once, and Spark knows their true size when it chooses a join.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def without_failing_sets(checked: DataFrame, failing: F.Column) -> DataFrame:
    """Lines of datasets that have no ``failing`` line; each failing dataset is logged with its first.

    ``checked`` has set_id, line_no and error.  The failing datasets are saved
    first: there are few, so Spark sends them to the lines and moves no line.
    """
    first = F.min(F.struct("line_no", "error")).alias("first")
    failed = saved(checked.filter(failing).groupBy("set_id").agg(first), "failing-sets")
    for r in failed.orderBy("set_id").collect():
        log.warning("dataset %s: line %s: %s", r["set_id"], r["first"]["line_no"], r["first"]["error"])
    return checked.join(failed.select("set_id"), "set_id", "left_anti")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_dir(path: str) -> str | None:
    """The local file system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this run (never an input path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
