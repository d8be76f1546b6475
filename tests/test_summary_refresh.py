"""Refreshes of a written summary, compared with the same changes made to a plain dictionary.  All rows are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from faunaflow.plans.runs import Run
from faunaflow.plans.summary_refresh import RecordChanges, Summary, refresh_summary

COLUMNS = "id_counting bigint, id_occurrence bigint, id_releve bigint, id_dataset bigint, cd_nom bigint, count_min int"


def flat(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def changes_of(spark, rng, rows, new_ids):
    """Random changes as tables, and the rows that they leave."""
    after = dict(rows)
    added = [(i, 10 * i, i % 4, 1, rng.choice([5, None]), 1) for i in new_ids]
    for r in added:
        after.setdefault(r[0], r)
    events = {rng.randrange(4): rng.choice([7, 8, None])}
    occurrences = {10 * i: rng.choice([5, 6, None]) for i in rng.sample(sorted(after), 3)}
    countings = {i: rng.choice([1, 2, None]) for i in rng.sample(sorted(after), 3)}
    gone = rng.sample(sorted(after), 2) + [999]
    for i, (c, o, e, dataset, taxon, low) in after.items():
        after[i] = (c, o, e, events.get(e, dataset), occurrences.get(o, taxon), countings.get(c, low))
    after = {i: r for i, r in after.items() if i not in gone}
    return after, RecordChanges(
        added=flat(spark, added),
        events=spark.createDataFrame(list(events.items()), "id_releve bigint, id_dataset bigint"),
        occurrences=spark.createDataFrame(list(occurrences.items()), "id_occurrence bigint, cd_nom bigint"),
        countings=spark.createDataFrame(list(countings.items()), "id_counting bigint, count_min int"),
        withdrawn=spark.createDataFrame([(i,) for i in gone * 2], "id_counting bigint"),
    )


@pytest.mark.parametrize("fold_share", [0.0, 100.0])
def test_refreshes_equal_a_rebuild(spark, tmp_path, fold_share):
    rng = random.Random(3)
    rows = {i: (i, 10 * i, i % 4, 1, 5, 1) for i in range(1, 13)}
    first, summary = dict(rows), Summary(flat(spark, list(rows.values())))
    for step in range(3):
        rows, changes = changes_of(spark, rng, rows, range(20 + 5 * step, 23 + 5 * step))
        summary = refresh_summary(summary, changes, Run(spark, str(tmp_path / f"run-{step}")), fold_share)
        got = {r.id_counting: tuple(r) for r in summary.rows().collect()}
        assert {i: r[:-1] for i, r in got.items()} == rows
        if fold_share:
            for i, r in got.items():
                assert (r[-1] == "added") == (i not in first)
                assert r[-1] != "kept" or r[:-1] == first[i]
        again = str(tmp_path / f"again-{step}")
        assert refresh_summary(summary, changes, Run(spark, again), fold_share) is summary
        assert not os.path.exists(again)


def test_only_affected_rows_are_written(spark, tmp_path):
    summary = Summary(flat(spark, [(i, i, 1, 1, 5, 1) for i in range(100)]))
    new = RecordChanges(occurrences=spark.createDataFrame([(3, 6), (4, 5), (777, 6)], "id_occurrence bigint, cd_nom bigint"))
    out = refresh_summary(summary, new, Run(spark, str(tmp_path / "run")))
    assert [(r.id_counting, r.cd_nom, r.change) for r in out.changes.collect()] == [(3, 6, "updated")]
    assert out.rows().count() == 100


def test_nothing_changed_or_nothing_there(spark, tmp_path):
    run_dir = str(tmp_path / "run")
    empty = Summary(flat(spark, []))
    assert refresh_summary(empty, RecordChanges(), Run(spark, run_dir)) is empty
    withdrawn = spark.createDataFrame([(1,)], "id_counting bigint")
    assert refresh_summary(empty, RecordChanges(withdrawn=withdrawn), Run(spark, run_dir)) is empty
    assert not os.path.exists(run_dir)


def test_a_refresh_computes_the_summary_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(value):
        read.add(1)
        return value

    base = flat(spark, [(i, 10 * i, i % 4, 1, 5, 1) for i in range(12)]).withColumn("count_min", counted("count_min"))
    taxa = spark.createDataFrame([(10 * i, 6) for i in range(12)], "id_occurrence bigint, cd_nom bigint")
    refresh_summary(Summary(base), RecordChanges(occurrences=taxa), Run(spark, str(tmp_path / "run")))
    assert read.value == 12
