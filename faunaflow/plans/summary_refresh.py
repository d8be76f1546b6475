"""Keep a written observation summary up to date from the records that changed.

The summary is a written base and one small table of the rows that differ from it.  A refresh finds the
flat rows that changed records affect and writes those alone; the base is written anew only once the
differences have grown to a set share of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.tables import update_from
from faunaflow.plans.runs import Run

KEY = "id_counting"
ADDED, UPDATED, WITHDRAWN, KEPT = "added", "updated", "withdrawn", "kept"


@dataclass
class Summary:
    """Flat rows, one per counting: ``base`` as written, and ``changes`` since then with their ``change``."""

    base: DataFrame
    changes: DataFrame | None = None

    def rows(self) -> DataFrame:
        """The rows as they are now, with ``change``: added, updated or kept since the base was written."""
        kept = self.base.withColumn("change", F.lit(KEPT))
        if self.changes is None:
            return kept
        return kept.join(self.changes.select(KEY), KEY, "left_anti").unionByName(
            self.changes.filter(F.col("change") != WITHDRAWN)
        )


@dataclass
class RecordChanges:
    """What changed in the saved records; ``None`` means nothing.

    ``added`` holds flat rows of new countings.  ``events``, ``occurrences`` and ``countings`` hold the id of a
    changed record (``id_releve``, ``id_occurrence``, ``id_counting``) and the new values of any summary
    columns but the three ids; a NULL value is taken as such.  They apply to the added rows too.  ``withdrawn``
    holds the ``id_counting`` of deleted countings, which wins over every other change.
    """

    added: DataFrame | None = None
    events: DataFrame | None = None
    occurrences: DataFrame | None = None
    countings: DataFrame | None = None
    withdrawn: DataFrame | None = None


def affected_rows(current: DataFrame, changes: RecordChanges) -> DataFrame:
    """The flat rows that the changes add, alter or withdraw, with ``change``.

    Changes that ``current`` holds already affect nothing: a counting it has isn't added again, and equal values
    are no update.  Of several new values for one record the lowest are taken.
    """
    columns = current.columns
    updates = [("id_releve", changes.events), ("id_occurrence", changes.occurrences), (KEY, changes.countings)]
    updates = [(key, new, [c for c in new.columns if c != key]) for key, new in updates if new is not None]
    # Only columns that may change are kept twice while the rows are moved.
    changing = [KEY, *dict.fromkeys(c for _key, _new, values in updates for c in values)]
    rows = current.withColumn("_ff_old", F.struct(*changing))
    if changes.added is not None:
        # Looked up from the side of the new rows, so that the summary isn't shuffled for them.
        known = current.select(KEY).join(changes.added.select(KEY), KEY, "left_semi")
        rows = rows.unionByName(changes.added.join(known, KEY, "left_anti").select(*columns), allowMissingColumns=True)
    for key, new, values in updates:
        rows = update_from(rows, new, [key], values, values)
    gone = F.lit(False)
    if changes.withdrawn is not None:
        rows = rows.join(changes.withdrawn.select(KEY, F.lit(True).alias("_ff_gone")).distinct(), KEY, "left")
        gone = F.col("_ff_gone").isNotNull()
    is_new = F.col("_ff_old").isNull()
    change = (
        F.when(gone, F.when(~is_new, F.lit(WITHDRAWN)))
        .when(is_new, F.lit(ADDED))
        .when(~F.struct(*changing).eqNullSafe(F.col("_ff_old")), F.lit(UPDATED))
    )
    return rows.withColumn("change", change).filter("change IS NOT NULL").select(*columns, "change")


def refresh_summary(summary: Summary, changes: RecordChanges, run: Run, fold_share: float = 0.2) -> Summary:
    """The summary after ``changes``; writes the affected rows, and nothing if there are none.

    Earlier differences join the new ones, unless they hold more than ``fold_share`` of the base's rows: then they
    are first folded into a new base.
    """
    # Kept while it is written, so that looking for a first row doesn't move the summary once more.
    affected = affected_rows(summary.rows().drop("change"), changes).persist()
    try:
        return summary if affected.isEmpty() else _with_changes(summary, affected, run, fold_share)
    finally:
        affected.unpersist()


def _with_changes(summary: Summary, affected: DataFrame, run: Run, fold_share: float) -> Summary:
    """The summary with the ``affected`` rows written as changes of its base."""
    earlier = summary.changes
    if earlier is None:
        return Summary(summary.base, run.step("summary_changes", lambda: affected))
    if earlier.count() > fold_share * summary.base.count():
        base = run.step("summary", lambda: summary.rows().drop("change"))
        return Summary(base, run.step("summary_changes", lambda: affected))
    new = run.work("affected", lambda: affected)

    def together() -> DataFrame:
        before = earlier.select(KEY, F.col("change").alias("_ff_before"))
        since_base = (
            F.when(F.col("_ff_before") == ADDED, F.when(F.col("change") != WITHDRAWN, F.lit(ADDED)))
            .when(F.col("_ff_before") == WITHDRAWN, F.lit(UPDATED))
            .otherwise(F.col("change"))
        )
        latest = new.join(before, KEY, "left").withColumn("change", since_base).drop("_ff_before")
        return earlier.join(new.select(KEY), KEY, "left_anti").unionByName(latest.filter("change IS NOT NULL"))

    return Summary(summary.base, run.step("summary_changes", together))
