"""Repeated sightings: what counts as equal, and what is moved to find it.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from faunaflow.operators import quality
from tests import builders as B


@pytest.fixture
def shuffled_widths(spark, monkeypatch):
    """Column counts of the rows that each checkpointed plan shuffles, with every join as a shuffle join."""
    widths: list[int] = []

    def noted(df):
        widths.extend(B.shuffled_columns(df))
        return df

    monkeypatch.setattr(quality, "checkpoint", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield widths
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_whole_rows_are_not_shuffled(spark, shuffled_widths):
    found = quality.repeated_sightings(B.sighting_rows(spark, [{"fid": 1}, {"fid": 2}]))
    assert max(shuffled_widths + B.shuffled_columns(found)) <= 5
    assert [tuple(r) for r in found.collect()] == [(2, 1, False)]


def test_values_that_look_alike_are_told_apart(spark):
    day = dt.datetime(2024, 5, 1, 10, 0, 0)
    rows = [
        {"altitude_min": 5, "altitude_max": None}, {"altitude_min": None, "altitude_max": 5},
        {"observers": [1, None]}, {"observers": [None, 1]}, {"observers": []}, {"observers": None},
        {"comment": ""}, {"comment": None}, {"comment": "a "}, {"comment": "null"},
        {"date_min": day}, {"date_min": day.replace(microsecond=1)},
        {"geom_local": B.point(0.0, 1.0)}, {"geom_local": B.point(-0.0, 1.0), "date_import": dt.date(2024, 6, 1)},
    ]
    found = quality.repeated_sightings(B.sighting_rows(spark, [{"fid": i, **r} for i, r in enumerate(rows)]))
    # {"comment": None} is the plain row; only the two points at zero are equal.
    assert [tuple(r) for r in found.collect()] == [(12, 13, True)]
