"""Tables written between the steps of an operator, in the shared folder of the session.

A written table cuts lineage: later steps read it back after a lost executor instead of repeating the
work before it, and Spark knows its size when it chooses how to join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from faunaflow.session import new_run_dir


class Workspace:
    """A new folder below the session's checkpoint folder."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
