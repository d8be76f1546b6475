"""JSON objects for complement tables: keys with NULL values are kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(*cols: Column) -> Column:
    """``to_json`` of a struct of named columns, writing NULL members as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
