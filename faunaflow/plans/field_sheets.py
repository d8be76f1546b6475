"""From the site species lists that staff typed into field sheets to loaded sightings.

Labels become ids, each line becomes a staging row, rows take the shape of their dataset's
site, and the sighting load does the rest.  Lines whose labels can't be resolved are
quarantined with the reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.lookups import crosswalk_taxa, fill_geometry_from_site, lookup_sheet_fields
from faunaflow.operators.tables import max_ids
from faunaflow.plans.load_queries import FIRST_RUN_DATE
from faunaflow.plans.reference_queries import SHEET_TERMS
from faunaflow.plans.runs import Run
from faunaflow.plans.sightings import SightingDims, import_sightings
from faunaflow.session import new_run_dir
from faunaflow.sources.schemas import SIGHTING_STAGING
from faunaflow.sources.tables import Tables


def taxa_by_regional_name(regional: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per lower-cased name of the regional list, the taxon of its first entry: regional_key, cd_nom."""
    entries = crosswalk_taxa(regional, taxa, "regional_name", "cd_nom")
    keyed = entries.groupBy(F.lower("regional_name").alias("regional_key"))
    # A struct keeps an entry without a taxon from giving way to a later one.
    first = keyed.agg(F.min_by(F.struct("cd_ref"), "id_regional").alias("first"))
    return first.select("regional_key", F.col("first.cd_ref").alias("cd_nom"))


def sheet_staging_rows(sheets: DataFrame, t: Tables) -> DataFrame:
    """Pending staging rows of field sheet lines; what no label gives stays NULL."""
    found = lookup_sheet_fields(sheets, t.datasets, t.persons, t.terms, SHEET_TERMS)
    names = taxa_by_regional_name(t.regional_taxa, t.taxa)
    found = found.join(names, F.lower("taxon_label") == F.col("regional_key"), "left")
    given = {
        "fid": F.col("id_line"),
        "id_import": F.col("line_no"),
        "source_import": F.col("sheet"),
        "import_valid": F.lit(True),
        "date_min": F.col("obs_date").cast("timestamp_ntz"),
        "nom_cite": F.col("taxon_label"),
    }
    for c in ("id_dataset", "id_digitiser", "cd_nom", "count_min", "count_max", "comment", *SHEET_TERMS):
        given[c] = F.col(c)
    return found.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SIGHTING_STAGING])


def field_sheet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all field sheets; per line, the ids found for it and those of the records made from it.

    The lines are loaded on their own, with ids that continue after those in the sighting staging table.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "field-sheet-load"))
    rows = run.work(
        "with_site_geometry",
        lambda: fill_geometry_from_site(sheet_staging_rows(t.field_sheets, t), t.dataset_areas, t.areas),
    )
    used = max_ids(t.sighting_staging, ["id_releve", "id_occurrence"])
    load = import_sightings(
        spark, rows.drop("id_area"), SightingDims.from_tables(t), run, FIRST_RUN_DATE, floors=used
    )
    lines = rows.select(F.col("fid").alias("id_line"), "id_dataset", "id_digitiser", "cd_nom", "id_area")
    ids = ["id_releve", "id_occurrence", "id_counting"]
    if load.rows is None:
        return lines.withColumns({c: F.lit(None).cast("long") for c in ids})
    return lines.join(load.rows.select(F.col("fid").alias("id_line"), *ids), "id_line", "left")
