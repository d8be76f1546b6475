"""A visit whose rows arrive in two batches ends up with one whole complement."""

from __future__ import annotations

import datetime as dt
import json
import time

from faunaflow.operators.surveys import transect_context
from faunaflow.streaming.intake import survey_complements, survey_intake
from tests import builders as B


def test_visit_split_over_batches_has_one_whole_complement(spark, tmp_path):
    """Made-up rows of one visit and, in the second batch, of another."""
    early = {"fid": 1, "transect": "AA_01", "visit_date_min": dt.datetime(2024, 6, 1, 9), "num_passage": 1, "annee": 2024, "hab_1": "meadow", "tp": "warm"}
    late = early | {"fid": 2, "visit_date_min": dt.datetime(2024, 6, 1, 11), "hab_1": "hedge", "tp": "hot"}
    other = late | {"fid": 3, "visit_date_min": dt.datetime(2024, 7, 1, 10)}
    for i, rows in enumerate(([early], [late, other])):
        B.survey_rows(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
        time.sleep(1.1)  # the stream reads files in order of their modification times
    modules = spark.createDataFrame([(2, "sterf")], "id_module long, module_code string")
    context = transect_context(spark, B.datasets(spark), modules, B.terms(spark))
    ids = {r.fid: r.id_base_visit for r in survey_intake(spark, f"{tmp_path}/landing/*", B.persons(spark), context, f"{tmp_path}/work").collect()}
    assert ids[1] == ids[2] != ids[3]
    found = survey_complements(spark, f"{tmp_path}/work", "visit").collect()
    data = {r.id_base_visit: json.loads(r.data) for r in found}
    assert len(found) == len(data) == 2
    assert [data[ids[1]][k] for k in ("heure_min", "hab_1", "id_nomenclature_tp")] == ["09:00:00", "hedge, meadow", "hot, warm"]
    assert [data[ids[3]][k] for k in ("heure_min", "hab_1", "id_nomenclature_tp")] == ["10:00:00", "hedge", "hot"]
    assert survey_complements(spark, f"{tmp_path}/work", "site").count() == 1
