"""Physical-plan checks: pruned scans, no cartesian products, Python only where shapes need it."""

from __future__ import annotations

import datetime as dt

import pytest
from faunaflow.plans import sighting_queries as G
from faunaflow.plans.runs import Run
from faunaflow.plans.sightings import SightingDims, import_sightings
from faunaflow.sources.tables import Tables
from tests import builders as B


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_for_ring_crossings(spark, small_dir):
    text = plan(G.invalid_geometries(spark, small_dir))
    assert "ArrowEvalPython" in text
    assert "BatchEvalPython" not in text


def test_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan(G.pending_sightings(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "IsNull(date_import)" in scan
    assert "comment" not in scan and "geom_local" not in scan


def test_a_load_moves_whole_rows_once(spark, small_dir, tmp_path):
    """Shapes and texts meet their ids in one join; all other steps shuffle a few columns at most."""
    widths = {}

    class Noted(Run):
        def step(self, name, build):
            def noted():
                df = build()
                widths[name.removeprefix("_work/")] = max(B.shuffled_columns(df), default=0)
                return df
            return super().step(name, noted)

    t = Tables(spark, small_dir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        import_sightings(spark, t.sighting_staging, SightingDims.from_tables(t), Noted(spark, str(tmp_path / "run")), dt.date(2025, 1, 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    wide = {name for name, n in widths.items() if n > 6}
    assert {"event_keys", "members", "numbered", "events", "staging"} <= set(widths)
    assert wide <= {"checked", "numbered", "quarantine"}, widths
