"""Small hand-made tables for the tests.  All names, people and places are made up."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faunaflow.sources.schemas import SIGHTING_STAGING, SURVEY_STAGING, VOCABULARY_TYPES

TYPES = list(dict.fromkeys(VOCABULARY_TYPES.values()))


def point(x: float, y: float, srid: int = 2154) -> dict:
    return {"gtype": "Point", "srid": srid, "parts": [[[{"x": x, "y": y}]]]}


def shape(gtype: str, coords: list[tuple[float, float]], srid: int = 2154) -> dict:
    return {"gtype": gtype, "srid": srid, "parts": [[[{"x": float(x), "y": float(y)} for x, y in coords]]]}


def sighting_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Staging rows with every declared column; unspecified values are a valid, complete sighting."""
    base = {
        "import_valid": True,
        "id_dataset": 1,
        "id_digitiser": 1,
        "date_min": dt.datetime(2024, 9, 11, 15, 10),
        "cd_nom": 100,
        "count_min": 1,
        "count_max": 2,
        "presence": True,
        "observers": [1],
        "source_import": "made-up.csv",
        "non_digital_proof": "none",
        "meta_device_entry": "qgis",
        "id_module": 1,
        "geom_local": point(500500.0, 6800500.0),
    }
    full = []
    for r in rows:
        d = {f.name: None for f in SIGHTING_STAGING}
        d.update(base)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, SIGHTING_STAGING)


def survey_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for r in rows:
        d = {f.name: None for f in SURVEY_STAGING}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, SURVEY_STAGING)


def terms(spark: SparkSession) -> DataFrame:
    """Per vocabulary type t (1-based i): terms 100i (default), 100i+1, 100i+2 (inactive)."""
    rows = []
    for i, t in enumerate(TYPES, start=1):
        for j in range(3):
            rows.append(
                (100 * i + j, i, t, t.lower(), "made-up", str(j), f"{t}-{j}", f"{t} label {j}", None, j != 2, j == 0)
            )
    rows.append((9001, 99, "TYPE_SITE", "site", "made-up", "STERF", "STERF", "Transect", None, True, True))
    schema = (
        "id_nomenclature bigint, id_type bigint, type_mnemonique string, type_label string, type_source string, "
        "cd_nomenclature string, mnemonique string, label_default string, definition_default string, "
        "active boolean, is_default boolean"
    )
    return spark.createDataFrame(rows, schema)


def persons(spark: SparkSession) -> DataFrame:
    rows = [(1, "Martin", "Alex", "org", True), (2, "Durand", "Sam", "org", True), (3, "Petit", None, "org", True)]
    return spark.createDataFrame(rows, "id_role bigint, nom_role string, prenom_role string, organisme string, active boolean")


def taxa(spark: SparkSession) -> DataFrame:
    rows = [(100, 100, "Pieris rapae", "Pieris rapae", "Pieris rapae (L., 1758)", "Animalia", "Insectes", None, "ES")]
    schema = (
        "cd_nom bigint, cd_ref bigint, lb_nom string, nom_valide string, nom_complet string, regne string, "
        "group2_inpn string, group3_inpn string, rank string"
    )
    return spark.createDataFrame(rows, schema)


def habitats(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "A1", "Pelouse", 7)], "cd_hab bigint, lb_code string, lb_hab string, cd_typo int")


def datasets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "Inventaire test", "inv", True, 1), (2, "Suivi STERF test", "sterf", True, 1)],
        "id_dataset bigint, dataset_name string, dataset_shortname string, active boolean, id_acquisition_framework bigint",
    )


def terrain(spark: SparkSession, altitude: int = 40) -> DataFrame:
    rows = [(x, y, altitude) for x in range(495, 506) for y in range(6795, 6806)]
    return spark.createDataFrame(rows, "cell_x int, cell_y int, altitude int")


def shuffled_columns(df: DataFrame) -> list[int]:
    """How many columns the rows have at each shuffle of the plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text)]


def file_reads(df: DataFrame, first_column: str) -> int:
    """How many times the plan reads a Parquet table that begins with ``first_column``."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Scan parquet.*\nOutput \[\d+\]: \[{first_column}#", text))
