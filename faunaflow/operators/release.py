"""Apply a new release of the reference lists to staged sightings, all lists in one pass over the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.quality import delete_set_null
from faunaflow.operators.vocabulary import cascade_key_update, delete_set_default


@dataclass
class ReferenceRelease:
    """What a release drops, one table for each list with the list's own key, and the new ids of the terms that stay."""

    taxa: DataFrame  # cd_nom
    habitats: DataFrame  # cd_hab
    terms: DataFrame  # id_nomenclature
    datasets: DataFrame  # id_dataset
    persons: DataFrame  # id_role
    term_ids: DataFrame  # old_id, new_id


def apply_release(stg: DataFrame, terms: DataFrame, release: ReferenceRelease) -> DataFrame:
    """Staging rows after the release, with ``blocked_dataset`` and ``blocked_person``.

    Rows of dropped taxa go.  A dropped habitat becomes NULL, a dropped term the default of its column's
    type (NULL if there is none any more), and all remaining terms, those defaults included, get their new
    ids once.  The two added columns name the row's dataset and digitiser where the release would drop
    them: they are still in use and have to stay.  NULLs and ids unknown to a list stay.
    """
    out = stg.join(release.taxa.select("cd_nom").distinct(), "cd_nom", "left_anti").select(*stg.columns)
    out = delete_set_null(out, "cd_hab", release.habitats, "cd_hab")
    out = cascade_key_update(delete_set_default(out, terms, release.terms), release.term_ids)
    sets = release.datasets.select(F.col("id_dataset").alias("blocked_dataset")).distinct()
    people = release.persons.select(F.col("id_role").alias("blocked_person")).distinct()
    out = out.join(sets, F.col("id_dataset") == F.col("blocked_dataset"), "left")
    return out.join(people, F.col("id_digitiser") == F.col("blocked_person"), "left")


def links_after_release(links: DataFrame, updated: DataFrame, release: ReferenceRelease) -> DataFrame:
    """Dataset-to-site links without those of datasets that are dropped; a blocked dataset keeps its links."""
    blocked = updated.select(F.col("blocked_dataset").alias("id_dataset")).distinct()
    gone = release.datasets.select("id_dataset").join(blocked, "id_dataset", "left_anti")
    return links.join(gone, "id_dataset", "left_anti").select(*links.columns)
