"""Carry decisions about documents back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    """Names a text among the rows that share its doc_id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where ``docs`` has such a column already."""
    taken = {c.lower() for c in docs.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't among ``rejected`` (doc_id, text_key), with all their columns.

    Only decisions are shuffled where Spark finds them small enough to send to every task.
    """
    id_, key = free_names(docs, "rejected_id", "rejected_key")
    gone = rejected.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key)).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col(id_)) & (text_key() == F.col(key)), "left_anti")
