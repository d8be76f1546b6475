"""Join rows to facts about their keys when a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of all rows are looked up in a broadcast table, of at most 1 / share rows.
HOT_SHARE = 0.001


def joined_by_key(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` to ``facts``, which has one row per ``key`` and in ``count`` how many rows hold it.

    Both should be written tables, since each is read twice. No task of the shuffled join gets a frequent key.
    """
    least = max(rows.count() * HOT_SHARE, 1)
    columns = [c for c in facts.columns if c != key]
    hot = rows.join(F.broadcast(facts.filter(F.col(count) > least)), key)
    names = facts.filter(F.col(count) > least).select(key)
    rare = rows.join(F.broadcast(names), key, "left_anti").join(facts.filter(F.col(count) <= least), key)
    return hot.select(*rows.columns, *columns).unionByName(rare.select(*rows.columns, *columns))
