"""Field sheets and the regional species list find their ids, and what can't be found is listed."""

from __future__ import annotations
from faunaflow.plans.reference_queries import regional_taxa_crosswalk, sheet_lookups
from faunaflow.sources.tables import Tables


def test_the_delivered_list_has_gaps_to_complete(spark, mid_dir):
    out = regional_taxa_crosswalk(spark, mid_dir).cache()
    assert out.count() == Tables(spark, mid_dir).regional_taxa.count()
    assert 0 < out.filter("to_complete").count() < out.count() / 2
