"""Operators of the sighting load: work lists, fills, and the event/occurrence/counting builders.

A sighting staging row is one counting of one taxon.  Pending rows (validated,
not yet stamped) are grouped into survey events (who, when, where), each row
becomes an occurrence of its event and one counting of that occurrence.

Grouping keys are packed into one struct column: struct equality treats NULL
fields as equal, which is the grouping rule of the load (NULL groups with NULL).
Rows are linked to their group by ``(fid, id)`` pairs; fid lists are built only
for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.digest import row_digest
from faunaflow.functions.packed import packed_table
from faunaflow.functions.text import dlist, join_sorted, person_label
from faunaflow.functions.timefmt import hour_or_unknown
from faunaflow.operators.tables import assign_ids, update_where
from faunaflow.sources.schemas import COUNTING_TERMS, EVENT_TERMS, OCCURRENCE_TERMS

DEFAULT_TAXREF_VERSION = 17
PRESENCE_LABEL = "présence"
COUNT_LABEL = "dénombrement"

# The parts of the survey-event key, in the order of the event table.
EVENT_KEY = [
    "id_dataset",
    "id_digitiser",
    "observers_label",
    "observers_txt",
    *EVENT_TERMS,
    "grp_method",
    "date_min",
    "date_max",
    "cd_hab",
    "altitude_min",
    "altitude_max",
    "place_name",
    "meta_device_entry",
    "geom_local",
    "id_module",
]

# Staging columns the event builder reads (the key parts before the observer label is computed).
EVENT_INPUT = [c for c in EVENT_KEY if c != "observers_label"] + ["observers"]

# The parts of the occurrence key when equal occurrences of one event are merged.
OCCURRENCE_KEY = [
    "id_releve",
    *OCCURRENCE_TERMS,
    "determiner",
    "cd_nom",
    "nom_cite",
    "meta_v_taxref",
    "non_digital_proof",
    "comment",
]


def is_pending() -> Column:
    """Validated (``import_valid IS TRUE``) and not yet stamped."""
    return F.coalesce(F.col("import_valid"), F.lit(False)) & F.col("date_import").isNull()


def pending_rows(stg: DataFrame) -> DataFrame:
    """Rows waiting to be loaded; drafts, NULL ``import_valid`` and stamped rows are left out."""
    return stg.filter(is_pending())


def unlinked_rows(stg: DataFrame) -> DataFrame:
    """Rows with no occurrence yet, whatever their state."""
    return stg.filter(F.col("id_occurrence").isNull())


def fill_point_altitude(stg: DataFrame) -> DataFrame:
    """Pending points with a minimum and no maximum altitude take the minimum as maximum."""
    cond = (
        is_pending()
        & (F.col("geom_local.gtype") == F.lit("Point"))
        & F.col("altitude_min").isNotNull()
        & F.col("altitude_max").isNull()
    )
    return update_where(stg, cond, {"altitude_max": F.col("altitude_min")})


def default_observers(stg: DataFrame) -> DataFrame:
    """Pending rows with a NULL observer array list their digitiser; empty arrays stay empty."""
    cond = is_pending() & F.col("observers").isNull()
    return update_where(stg, cond, {"observers": F.array(F.col("id_digitiser"))})


def split_date_time(df: DataFrame) -> DataFrame:
    """Add ``date_min_day``, ``date_max_day``, ``hour_min``, ``hour_max``.

    A missing end takes the start; midnight means the hour is unknown (NULL).
    A missing start leaves only its own day and hour unknown.
    """
    start = F.col("date_min")
    end = F.coalesce(F.col("date_max"), start)
    return df.withColumns(
        {
            "date_min_day": F.to_date(start),
            "date_max_day": F.to_date(end),
            "hour_min": hour_or_unknown(start),
            "hour_max": hour_or_unknown(end),
        }
    )


def observer_labels(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``observers_label``: the sorted distinct 'Surname First' names of ``observers``.

    Unknown ids and NULL names give no label, and NULL or empty arrays give NULL.
    Names are looked up in a packed table, so the rows stay where they are.  With too
    many persons for that, labels are computed once per distinct observer array
    (rows of one field visit share theirs) and joined back.
    """
    names = persons.select("id_role", person_label("nom_role", "prenom_role").alias("_ff_label"))
    packed = packed_table(names.groupBy("id_role").agg(F.collect_set("_ff_label").alias("_ff_labels")), "id_role", "_ff_labels")
    if packed is not None:
        found = F.transform("observers", lambda i: F.coalesce(packed.value(i), F.array().cast("array<string>")))
        return rows.withColumn("observers_label", join_sorted(F.flatten(found)))
    arrays = rows.select("observers").filter(F.size("observers") > 0).distinct()
    pairs = arrays.select("observers", F.explode(F.array_distinct("observers")).alias("id_role"))
    labels = pairs.join(names, "id_role").groupBy("observers").agg(dlist("_ff_label").alias("observers_label"))
    return rows.join(labels, "observers", "left")


def group_key(key: Sequence[str]) -> Column:
    """The grouping key packed into one struct (NULL fields compare equal)."""
    return F.struct(*[F.col(c) for c in key]).alias("_ff_k")


def number_groups(rows: DataFrame, key: Sequence[str], order_first: Column, id_col: str, start: int) -> DataFrame:
    """Distinct values of ``key`` among ``rows``, numbered from ``start``: ``_ff_k``, ``first_fid``, ``id_col``.

    Groups are ordered by ``order_first`` (an expression over the key struct
    ``_ff_k``), then by their lowest fid.  The aggregation is partial on the map
    side, so a very large group costs one small record per task before the shuffle.
    """
    groups = rows.select("fid", group_key(key)).groupBy("_ff_k").agg(F.min("fid").alias("first_fid"))
    return assign_ids(groups, [order_first.asc_nulls_last(), F.asc_nulls_last("first_fid")], id_col, start)


def link_groups(
    rows: DataFrame, key: Sequence[str], numbered: DataFrame, id_col: str, out_col: str | None = None
) -> DataFrame:
    """``rows`` with the id of their group as ``out_col`` (default ``id_col``).

    A shuffle join on the key struct; AQE splits a skewed key's rows over several tasks.
    """
    ids = numbered.select("_ff_k", F.col(id_col).alias(out_col or id_col))
    return rows.withColumn("_ff_k", group_key(key)).join(ids, "_ff_k").drop("_ff_k")


def _grouped_ids(
    rows: DataFrame, key: Sequence[str], order_first: Column, id_col: str, start: int
) -> tuple[DataFrame, DataFrame]:
    numbered = number_groups(rows, key, order_first, id_col, start)
    members = link_groups(rows.select("fid", *key), key, numbered, id_col).select("fid", id_col)
    return numbered, members


def fid_lists(members: DataFrame, id_col: str) -> DataFrame:
    """Per group id, its member fids ascending (``fids_import``)."""
    return members.groupBy(id_col).agg(F.array_sort(F.collect_list("fid")).alias("fids_import"))


def build_events(rows: DataFrame, persons: DataFrame, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Group rows into survey events; returns ``(events, members)``.

    ``rows`` are the pending rows with no event, after defaults and fills.  The
    key has 17 parts compared NULL-equal; the raw start and end timestamps are
    grouped before the end is filled, so a NULL end and an end equal to the start
    make two events.  Events are numbered from ``start`` in order of (date of the
    start, lowest fid).  Typed observer text wins over the computed label.
    """
    labelled = observer_labels(rows, persons)
    numbered, members = _grouped_ids(labelled, EVENT_KEY, event_order(), "id_releve", start)
    return event_table(numbered), members


#: Stands for ``EVENT_KEY`` in numbering and linking; the start is there for the order.
SHORT_EVENT_KEY = ["event_digest", "date_min"]


def short_event_keys(rows: DataFrame) -> DataFrame:
    """``fid`` and ``SHORT_EVENT_KEY`` of labelled rows, so that shapes and texts needn't be moved to group them."""
    return rows.select("fid", row_digest(rows, EVENT_KEY).alias("event_digest"), "date_min")


def event_order() -> Column:
    """Events are numbered by the date of their start (then by lowest fid)."""
    return F.to_date(F.col("_ff_k.date_min"))


def event_table(numbered: DataFrame) -> DataFrame:
    """Event rows from numbered event keys."""
    return event_rows(numbered.select("id_releve", "_ff_k.*"))


def event_rows(rows: DataFrame, *carried: str) -> DataFrame:
    """Events from one labelled row each: typed observer text wins, a missing end takes the start."""
    return split_date_time(rows).select(
        "id_releve",
        "id_dataset",
        "id_digitiser",
        F.coalesce("observers_txt", "observers_label").alias("observers_txt"),
        *EVENT_TERMS,
        "grp_method",
        "date_min",
        F.coalesce("date_max", "date_min").alias("date_max"),
        "hour_min",
        "hour_max",
        "cd_hab",
        "altitude_min",
        "altitude_max",
        "place_name",
        "meta_device_entry",
        "id_module",
        "geom_local",
        *carried,
    )


def build_event_observers(rows: DataFrame) -> DataFrame:
    """Distinct (event, person) pairs of rows linked to an event; unknown ids are kept."""
    linked = rows.filter(F.col("id_releve").isNotNull())
    pairs = linked.select("id_releve", F.explode("observers").alias("id_role"))
    return pairs.filter(F.col("id_role").isNotNull()).distinct()


def with_filled_taxon(rows: DataFrame, taxa: DataFrame) -> DataFrame:
    """A missing cited name takes the taxon's valid name; a missing taxonomy version is 17."""
    names = taxa.select("cd_nom", F.col("nom_valide").alias("_ff_valid"))
    out = rows.join(names, "cd_nom", "left")
    return out.withColumns(
        {
            "nom_cite": F.coalesce("nom_cite", "_ff_valid"),
            "meta_v_taxref": F.coalesce(F.col("meta_v_taxref"), F.lit(DEFAULT_TAXREF_VERSION)),
        }
    ).drop("_ff_valid")


OCCURRENCE_COLUMNS = [
    "id_occurrence",
    "id_releve",
    *OCCURRENCE_TERMS,
    "determiner",
    "cd_nom",
    "nom_cite",
    "meta_v_taxref",
    "non_digital_proof",
    "comment",
]


def build_occurrences(rows: DataFrame, taxa: DataFrame, start: int = 1) -> DataFrame:
    """One occurrence per row linked to an event, numbered in order of (event, fid).

    ``rows`` are the pending rows with an event and no occurrence, after defaults.
    """
    filled = with_filled_taxon(rows, taxa)
    numbered = assign_ids(filled, ["id_releve", "fid"], "id_occurrence", start)
    return numbered.select(*OCCURRENCE_COLUMNS, F.col("fid").alias("fid_import"))


def build_grouped_occurrences(rows: DataFrame, taxa: DataFrame, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Rows of one event with equal taxon attributes share one occurrence; returns ``(occurrences, members)``."""
    filled = with_filled_taxon(rows, taxa)
    numbered, members = _grouped_ids(filled, OCCURRENCE_KEY, F.col("_ff_k.id_releve"), "id_occurrence", start)
    occ = numbered.select("id_occurrence", "_ff_k.*").select(*OCCURRENCE_COLUMNS)
    return occ, members


COUNTING_COLUMNS = ["id_counting", "id_occurrence", *COUNTING_TERMS, "count_min", "count_max"]


def presence_label() -> Column:
    """'présence' when the presence flag is true, else 'dénombrement' (false or NULL)."""
    return F.when(F.col("presence").eqNullSafe(True), F.lit(PRESENCE_LABEL)).otherwise(F.lit(COUNT_LABEL))


def build_countings(rows: DataFrame, start: int = 1) -> DataFrame:
    """One counting per row holding an occurrence, numbered in order of (occurrence, fid)."""
    numbered = assign_ids(rows, ["id_occurrence", "fid"], "id_counting", start)
    return numbered.select(
        *COUNTING_COLUMNS, presence_label().alias("presence_label"), F.col("fid").alias("fid_import")
    )


def stamp_imported(stg: DataFrame, run_date: Column) -> DataFrame:
    """Date every unstamped row that has an occurrence, whatever its ``import_valid``."""
    cond = F.col("id_occurrence").isNotNull() & F.col("date_import").isNull()
    return update_where(stg, cond, {"date_import": run_date})


def strip_lineage(df: DataFrame) -> DataFrame:
    """Drop the import lineage columns before publishing."""
    return df.drop(*[c for c in ("fids_import", "fid_import") if c in df.columns])
