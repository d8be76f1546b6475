"""Materialised, restartable job runs.

A run writes each step's table under its own folder.  Every attempt at a step
writes to a fresh sub-folder, and a step counts as done once an attempt holds
Spark's ``_SUCCESS`` marker; a restarted run reads finished steps back instead
of recomputing them, so a stopped run never duplicates targets or changes ids.
Nothing is ever deleted: an unfinished attempt is simply ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class Run:
    """One run folder; ``run.step(name, build)`` returns the step's table, built at most once."""

    def __init__(self, spark: SparkSession, run_dir: str, stop_after: str | None = None):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.stop_after = stop_after
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.run_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def finished(self, name: str) -> str | None:
        """Path of a completed attempt of step ``name``, if any."""
        base = self._path(f"{self.run_dir}/{name}")
        if not self._fs.exists(base):
            return None
        for status in sorted(self._fs.listStatus(base), key=lambda s: s.getPath().getName()):
            p = status.getPath()
            if status.isDirectory() and self._fs.exists(self._path(p, "_SUCCESS")):
                return p.toString()
        return None

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read step ``name`` if done, else build it, write it to a new attempt, and read it back."""
        path = self.finished(name)
        if path is None:
            path = f"{self.run_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            build().write.mode("errorifexists").option("compression", "zstd").parquet(path)
        if self.stop_after in (name, name.removeprefix("_work/")):
            raise RunStopped(name)
        return self.spark.read.parquet(path)

    def work(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A working table of the run (kept apart from the targets under ``_work``)."""
        return self.step(f"_work/{name}", build)

    def is_complete(self, final_step: str) -> bool:
        return self.finished(final_step) is not None


class RunStopped(RuntimeError):
    """Raised after the step named by ``stop_after``, to stop a run between two steps."""
