"""Session helpers: a local session for scripts and tests, and the shared work folder.

Jobs that materialise steps (numbered tables, run outputs) write them under the
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read from
the session; only when it is unset, as on a laptop, is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "faunaflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect to run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised steps, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="faunaflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{work_root(spark).rstrip('/')}/faunaflow/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
