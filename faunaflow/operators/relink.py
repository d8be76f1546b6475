"""Find the saved records of staging rows that lost their ids, so that nothing is loaded twice.

Sightings are found by the ids of the staging rows that their event and occurrence were made
from, transect rows by the names, days and taxa of the four levels above them.  Ids that a row
still holds are kept for sightings and replaced for transects, as in the loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.sightings import stamp_imported
from faunaflow.operators.surveys import group_name, visit_day
from faunaflow.operators.tables import join_on_values, update_from, update_where


def backfill_event_ids(stg: DataFrame, events: DataFrame) -> DataFrame:
    """Rows without an event take the one saved with their fid; ``events`` has id_releve and fids_import."""
    saved = events.select("id_releve", F.explode("fids_import").alias("fid"))
    return update_from(stg, saved, ["fid"], ["id_releve"], ["id_releve"], F.col("id_releve").isNull())


def backfill_occurrence_ids(stg: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Rows with an event and no occurrence take the one saved with their fid; ``occurrences`` has id_occurrence and fid_import."""
    saved = occurrences.select("id_occurrence", F.col("fid_import").alias("fid"))
    lacking = F.col("id_releve").isNotNull() & F.col("id_occurrence").isNull()
    return update_from(stg, saved, ["fid"], ["id_occurrence"], ["id_occurrence"], lacking)


def relink_sightings(stg: DataFrame, events: DataFrame, occurrences: DataFrame, run_date: Column) -> DataFrame:
    """Staging rows with their saved event and occurrence; those with an occurrence are stamped as loaded.

    The same as both backfills in a row, but the staging rows meet the saved ids of both in one join.
    """
    nothing = F.lit(None).cast("long")
    saved = events.select(F.explode("fids_import").alias("fid"), F.col("id_releve").alias("_ff_event"), nothing.alias("_ff_occurrence"))
    saved = saved.unionByName(occurrences.select(
        F.col("fid_import").alias("fid"), nothing.alias("_ff_event"), F.col("id_occurrence").alias("_ff_occurrence")
    ))
    ids = saved.groupBy("fid").agg(F.min("_ff_event").alias("_ff_event"), F.min("_ff_occurrence").alias("_ff_occurrence"))
    out = join_on_values(stg, ids, ["fid"], "left").withColumn("id_releve", F.coalesce("id_releve", "_ff_event"))
    lacking = F.col("id_releve").isNotNull() & F.col("id_occurrence").isNull()
    out = update_where(out, lacking, {"id_occurrence": F.col("_ff_occurrence")})
    return stamp_imported(out.select(*stg.columns), run_date)


def relink_surveys(
    stg: DataFrame, groups: DataFrame, sites: DataFrame, visits: DataFrame, observations: DataFrame
) -> DataFrame:
    """Transect rows with their saved group, site, visit and observation; NULL where none is found.

    ``groups`` has id_sites_group and sites_group_name, ``sites`` id_base_site and base_site_name,
    ``visits`` id_base_visit, id_base_site and visit_day, ``observations`` id_observation, id_base_visit
    and cd_nom.  A visit is looked for at the row's site only, and an observation in its visit only.
    """
    out = stg.drop("id_sites_group", "id_base_site", "id_base_visit", "id_observation")
    out = out.withColumns({"sites_group_name": group_name(), "base_site_name": F.col("transect"), "visit_day": visit_day()})
    out = update_from(out, groups, ["sites_group_name"], ["id_sites_group"], ["id_sites_group"])
    out = update_from(out, sites, ["base_site_name"], ["id_base_site"], ["id_base_site"])
    at_site = F.col("id_base_site").isNotNull()
    out = update_from(out, visits, ["id_base_site", "visit_day"], ["id_base_visit"], ["id_base_visit"], at_site)
    in_visit = F.col("id_base_visit").isNotNull()
    out = update_from(out, observations, ["id_base_visit", "cd_nom"], ["id_observation"], ["id_observation"], in_visit)
    return out.select(*stg.columns)
