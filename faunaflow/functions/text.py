"""String expressions shared by the jobs.

Lists of distinct values are sorted by code point (the binary collation) and
joined with ', '; a list with no value is NULL, not the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def dlist(col: Column | str) -> Column:
    """Aggregate: distinct non-NULL values sorted and joined with ', '; NULL when none."""
    values = F.array_sort(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, LIST_SEPARATOR))


def join_sorted(values: Column) -> Column:
    """Join an array of strings after sorting and de-duplicating; NULL for an empty array."""
    clean = F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))
    return F.when(F.size(clean) > 0, F.array_join(clean, LIST_SEPARATOR))


def person_label(surname: Column | str, first_name: Column | str) -> Column:
    """'Surname First' exactly as stored; NULL when either part is NULL."""
    return F.concat(F.col(surname) if isinstance(surname, str) else surname, F.lit(" "),
                    F.col(first_name) if isinstance(first_name, str) else first_name)


def person_match_key(surname: Column | str, first_name: Column | str) -> Column:
    """Lower-cased 'surname first name' used to match free-text names; no trimming or folding."""
    return F.lower(person_label(surname, first_name))
