"""Ids parked in comments come back exactly, and the comments come back clean."""

from __future__ import annotations

import os
from faunaflow.plans.load_queries import ids_from_comments


def test_both_staging_tables_take_ids_from_saved_records(spark, tmp_path):
    """Made-up records: saved twice, held already, pointing nowhere, never filled in, too long, untagged."""
    for table, id_col in (("sighting_staging", "id_occurrence"), ("survey_staging", "id_observation")):
        spark.createDataFrame([(1, None), (2, 70), (3, None)], f"fid long, {id_col} long").write.parquet(f"{tmp_path}/{table}.parquet")
    records = [
        (101, "sightings", "seen [import:1]"), (102, "sightings", "[import:1]"), (103, "sightings", "[import:2] twice"),
        (104, "sightings", "gone [import:9]"), (105, "sightings", "empty [import:]"), (106, "sightings", " as typed "),
        (107, "sightings", "[import:99999999999999999999]"), (201, "sterf", "[import:3] in flight"),
    ]
    spark.createDataFrame(records, "id_record long, module_code string, comment string").write.parquet(f"{tmp_path}/saved_records.parquet")
    got = {tuple(r) for r in ids_from_comments(spark, str(tmp_path)).collect()}
    sightings = {(1, 101, "seen"), (2, 70, None), (3, None, None), (None, 102, None), (None, 103, "twice"),
                 (None, 104, "gone"), (None, 105, "empty"), (None, 106, " as typed "), (None, 107, None)}
    surveys = {(1, None, None), (2, 70, None), (3, 201, "in flight")}
    assert got == {("sighting_staging", *r) for r in sightings} | {("survey_staging", *r) for r in surveys}
