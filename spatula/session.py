"""Session-level helpers: where a run may write, and table lookup."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and run folders live there so that every executor sees
    them and a lost executor loses nothing.  Only a local-mode session without
    the setting gets a fresh temporary folder of its own; a cluster session must
    name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="spatula-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread_rows(df: DataFrame) -> DataFrame:
    """A table as read, dealt over every core when its scan has fewer tasks than cores.

    Geometry checks, repair, reprojection and text parsing are CPU-bound per
    row, while a small table stored as one or two large row groups scans as
    one or two tasks.  Such a table is repartitioned round-robin to one
    partition per core; a large table already scans as many tasks and is
    returned as it is, with no shuffle.  Pass a plain read: counting the
    partitions of a plan with exchanges would run them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def share_package_path(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it was loaded from.

    Needed only when the package is neither installed on the workers nor
    shipped with ``--py-files``; on a single machine the folder is shared.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    current = [p for p in env.get("PYTHONPATH", os.environ.get("PYTHONPATH", "")).split(os.pathsep) if p]
    if root not in current:
        env["PYTHONPATH"] = os.pathsep.join([root, *current])


def path_exists_or_false(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def share_with_workers() -> None:
    """:func:`share_package_path` for the active session, before a Python UDF is built."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        share_package_path(spark)
