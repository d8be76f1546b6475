"""Small lookup tables packed into an expression, for columns that all refer to one short list of ids."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A longer list isn't packed; callers join it instead.
MOST_IDS, MOST_SLOTS = 10_000, 50_000


class PackedTable:
    """Values by id in one constant array: an id lies at its remainder by a number that keeps all ids apart.

    Looking up costs one array access for each column, whatever their number, and no join.
    """

    def __init__(self, values: Mapping[int, object], slots: int, value_type: str):
        table: list[dict | None] = [None] * slots
        for k, v in values.items():
            table[k % slots] = {"k": k, "v": v}
        self.slots = slots
        self.table = F.from_json(F.lit(json.dumps(table)), f"array<struct<k: bigint, v: {value_type}>>")

    def _entry(self, ids: Column) -> Column:
        return F.get(self.table, F.pmod(ids, F.lit(self.slots)).cast("int"))

    def holds(self, ids: Column) -> Column:
        """Whether the list has the id; false for NULL."""
        return F.coalesce(self._entry(ids)["k"] == ids, F.lit(False))

    def value(self, ids: Column) -> Column:
        """The id's value; NULL for an id that the list lacks."""
        return F.when(self._entry(ids)["k"] == ids, self._entry(ids)["v"])


def short_list(rows: DataFrame, key: str, value: str) -> dict[int, object] | None:
    """The distinct keys of ``rows`` with a value each, or None if there are more than ``MOST_IDS``, which is as many as reach the driver."""
    found = rows.select(F.col(key).cast("long").alias("k"), F.col(value).alias("v")).filter("k IS NOT NULL")
    values = {r.k: r.v for r in found.dropDuplicates(["k"]).limit(MOST_IDS + 1).collect()}
    return values if len(values) <= MOST_IDS else None


def packed_table(rows: DataFrame, key: str, value: str) -> PackedTable | None:
    """The ``short_list`` of ``rows`` packed, or None if it is too long or its keys lie too unevenly."""
    values = short_list(rows, key, value)
    if values is None:
        return None
    value_type = rows.select(value).schema[0].dataType.simpleString()
    for slots in range(max(len(values), 1), min(MOST_SLOTS, 64 * len(values) + 64)):
        if len({k % slots for k in values}) == len(values):
            return PackedTable(values, slots, value_type)
    return None
