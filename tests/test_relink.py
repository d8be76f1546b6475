"""Relinking of made-up staging rows that lost their ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faunaflow.operators.relink import backfill_event_ids, backfill_occurrence_ids, relink_sightings
from faunaflow.operators.sightings import stamp_imported
from tests import builders as B


def test_rows_meet_their_saved_ids_in_one_join(spark):
    rows = [{"fid": 1}, {"fid": 2}, {"fid": 3, "id_releve": 7}, {"fid": 4}, {"fid": 5, "id_occurrence": 50}, {"fid": 6, "id_releve": 7}]
    stg = B.sighting_rows(spark, rows)
    events = spark.createDataFrame([(10, [1, 2]), (9, [2, 3, 5])], "id_releve bigint, fids_import array<bigint>")
    occurrences = spark.createDataFrame([(21, 1), (20, 1), (22, 3), (23, 4), (24, 5)], "id_occurrence bigint, fid_import bigint")
    day = F.lit(dt.date(2025, 1, 1))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = relink_sightings(stg, events, occurrences, day)
        assert sum(n > 6 for n in B.shuffled_columns(linked)) == 1
        found = {r.fid: (r.id_releve, r.id_occurrence, r.date_import is not None) for r in linked.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {1: (10, 20, True), 2: (9, None, False), 3: (7, 22, True), 4: (None, None, False), 5: (9, 50, True), 6: (7, None, False)}
    one_by_one = stamp_imported(backfill_occurrence_ids(backfill_event_ids(stg, events), occurrences), day)
    assert one_by_one.exceptAll(linked).count() == 0
