"""Hand-worked survey cases, staging loaders and id numbering."""

from __future__ import annotations

import datetime as dt
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.operators import surveys as V
from faunaflow.operators.tables import assign_ids
from faunaflow.session import new_run_dir
from tests import builders as B


def test_site_codes(spark):
    stg = B.survey_rows(spark, [{"fid": 1, "transect": "A_01"}, {"fid": 2, "transect": "A_T01"},
                                {"fid": 3, "transect": "A"}, {"fid": 4, "transect": None}])
    got = {r.fid: (r.sites_group_name, r.base_site_code) for r in V.parse_site_codes(stg).collect()}
    assert got == {1: ("A", "T01"), 2: ("A", "TT01"), 3: ("A", "T"), 4: (None, None)}


def test_group_match_prefers_exact_then_shortest(spark):
    stg = B.survey_rows(spark, [{"fid": 1, "transect": "G10_01", "id_sites_group": 5, "id_observation": 1},
                                {"fid": 2, "transect": "g1_01", "id_sites_group": 9, "id_observation": 2},
                                {"fid": 3, "transect": "G1_02"},
                                {"fid": 4, "transect": "Z_01"}])
    got = {r.sites_group_name: r.id_sites_group for r in V.match_transect_groups(stg).collect()}
    assert got == {"G1": 9, "Z": None}


def test_edge_flag_and_null_lists(spark):
    stg = B.survey_rows(spark, [{"fid": 1, "transect": "A_01", "os_1": "Forêts", "hab_2": None},
                                {"fid": 2, "transect": "A_01", "os_1": "Pelouses, pâturages", "hab_2": None},
                                {"fid": 3, "transect": "B_01", "hab_2": "Ca4c"}])
    got = {r.base_site_name: r for r in V.build_site_complements(stg).collect()}
    assert got["A_01"].lisiere == "Non" and got["A_01"].hab_2 is None
    assert got["A_01"].occ_sol == "Forêts, Pelouses, pâturages"
    assert got["B_01"].lisiere == "Oui" and got["B_01"].occ_sol is None


def test_one_visit_two_observers(spark):
    people = B.persons(spark)
    stg = B.survey_rows(spark, [
        {"fid": 1, "transect": "A_01", "visit_date_min": dt.datetime(2024, 9, 11, 15, 10), "determiner": "martin alex"},
        {"fid": 2, "transect": "A_01", "visit_date_min": dt.datetime(2024, 9, 11, 16, 0), "determiner": "DURAND SAM"},
        {"fid": 3, "transect": "A_01", "visit_date_min": dt.datetime(2024, 9, 11, 16, 0), "determiner": " Durand Sam"},
    ])
    ctx = spark.createDataFrame([(2, 7)], "id_module bigint, id_dataset bigint").crossJoin(
        spark.createDataFrame([(1, 2)], "id_nomenclature_tech_collect_campanule bigint, id_nomenclature_grp_typ bigint"))
    visits = V.build_visits(stg, people, ctx).collect()
    assert len(visits) == 1 and visits[0].visit_date_min == dt.datetime(2024, 9, 11, 15, 10)
    assert visits[0].id_digitiser == 1
    observers = sorted(r.id_role for r in V.build_visit_observers(stg, people).collect())
    assert observers == [1, 2]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.booleans()), min_size=1, max_size=60), st.integers(1, 7))
def test_ids_do_not_depend_on_partitioning(spark, items, parts):
    rows = [(i, k, None if nul else f"n{k}") for i, (k, nul) in enumerate(items)]
    df = spark.createDataFrame(rows, "fid long, k int, name string")
    a = {r.fid: r.id for r in assign_ids(df, ["name", "fid"], "id", 10, num_partitions=parts).collect()}
    b = {r.fid: r.id for r in assign_ids(df.repartition(3), ["name", "fid"], "id", 10, num_partitions=1).collect()}
    assert a == b
    expected = sorted(rows, key=lambda r: (r[2] is None, r[2] or "", r[0]))
    assert [a[r[0]] for r in expected] == list(range(10, 10 + len(rows)))
