"""Each job against an independently written DuckDB statement over the same tables."""

from __future__ import annotations

import pytest
from faunaflow.plans import reference_queries as R
from tests.conftest import duck, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_active_vocabulary_order(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(R.active_terms(spark, tables_dir))
    want = duck_rows(duck(tables_dir), R.ACTIVE_TERMS_SQL)
    assert got == want
