"""Declared schemas of the staging tables and the geometry type.

Column names and order are the data contract of the staging tables; they are
kept exactly as the loading database declares them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Geometry: part -> ring -> vertex, each vertex an (x, y) pair.  A point is a
# 1x1x1 nest, a line 1x1xn, a polygon ring repeats its first vertex when closed.
VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("gtype", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)
GEOMETRY_DDL = "struct<gtype:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"

# The 16 vocabulary columns of a sighting row and the vocabulary type each one
# must hold, in the declared column order: 3 go to the event, 9 to the
# occurrence and 4 to the counting.
VOCABULARY_TYPES: dict[str, str] = {
    "id_nomenclature_tech_collect_campanule": "TECHNIQUE_OBS",
    "id_nomenclature_grp_typ": "TYP_GRP",
    "id_nomenclature_geo_object_nature": "NAT_OBJ_GEO",
    "id_nomenclature_obs_technique": "METH_OBS",
    "id_nomenclature_determination_method": "METH_DETERMIN",
    "id_nomenclature_bio_condition": "ETA_BIO",
    "id_nomenclature_bio_status": "STATUT_BIO",
    "id_nomenclature_behaviour": "OCC_COMPORTEMENT",
    "id_nomenclature_naturalness": "NATURALITE",
    "id_nomenclature_observation_status": "STATUT_OBS",
    "id_nomenclature_source_status": "STATUT_SOURCE",
    "id_nomenclature_exist_proof": "PREUVE_EXIST",
    "id_nomenclature_life_stage": "STADE_VIE",
    "id_nomenclature_sex": "SEXE",
    "id_nomenclature_obj_count": "OBJ_DENBR",
    "id_nomenclature_type_count": "TYP_DENBR",
}
VOCABULARY_COLUMNS = list(VOCABULARY_TYPES)
EVENT_TERMS = VOCABULARY_COLUMNS[0:3]
OCCURRENCE_TERMS = VOCABULARY_COLUMNS[3:12]
COUNTING_TERMS = VOCABULARY_COLUMNS[12:16]

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SIGHTING_STAGING = _struct(
    [
        ("fid", _L),
        ("id_import", _L),
        ("source_import", _S),
        ("import_valid", _B),
        ("date_import", _D),
        ("id_dataset", _L),
        ("id_digitiser", _L),
        ("observers_txt", _S),
        ("date_min", _TS),
        ("date_max", _TS),
        ("place_name", _S),
        ("cd_hab", _L),
        ("altitude_min", _I),
        ("altitude_max", _I),
        ("id_nomenclature_tech_collect_campanule", _L),
        ("id_nomenclature_grp_typ", _L),
        ("grp_method", _S),
        ("id_nomenclature_geo_object_nature", _L),
        ("cd_nom", _L),
        ("nom_cite", _S),
        ("observers", T.ArrayType(_L)),
        ("determiner", _S),
        ("id_nomenclature_obs_technique", _L),
        ("id_nomenclature_determination_method", _L),
        ("id_nomenclature_bio_condition", _L),
        ("id_nomenclature_bio_status", _L),
        ("id_nomenclature_behaviour", _L),
        ("id_nomenclature_naturalness", _L),
        ("id_nomenclature_observation_status", _L),
        ("id_nomenclature_source_status", _L),
        ("id_nomenclature_exist_proof", _L),
        ("non_digital_proof", _S),
        ("presence", _B),
        ("count_min", _I),
        ("count_max", _I),
        ("id_nomenclature_life_stage", _L),
        ("id_nomenclature_sex", _L),
        ("id_nomenclature_obj_count", _L),
        ("id_nomenclature_type_count", _L),
        ("comment", _S),
        ("meta_device_entry", _S),
        ("meta_v_taxref", _I),
        ("id_module", _L),
        ("id_releve", _L),
        ("id_occurrence", _L),
        ("date_maj", _D),
        ("comment_releve", _S),
        ("geom_local", GEOMETRY),
    ]
)

SURVEY_STAGING = _struct(
    [
        ("fid", _L),
        ("transect", _S),
        ("annee", _I),
        ("num_passage", _I),
        ("visit_date_min", _TS),
        ("tp", _S),
        ("cn", _S),
        ("vt", _S),
        ("os_1", _S),
        ("os_2", _S),
        ("hab_1", _S),
        ("hab_2", _S),
        ("visit_comment", _S),
        ("determiner", _S),
        ("cd_nom", _L),
        ("nom_complet", _S),
        ("effectif", _I),
        ("obs_comment", _S),
        ("id_sites_group", _L),
        ("id_base_site", _L),
        ("id_base_visit", _L),
        ("id_observation", _L),
        ("geom_local", GEOMETRY),
    ]
)
