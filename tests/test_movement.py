"""Distances and changes between successive events."""

import math

import pytest
from pyspark.sql import functions as F

from riskweave.operators.succession import with_previous
from riskweave.plans import movement
from tests.conftest import check_against_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    check_against_sql(spark, movement.location_travel, movement.LOCATION_TRAVEL_SQL, scale, ["UID"])
    check_against_sql(spark, movement.attribute_changes, movement.ATTRIBUTE_CHANGES_SQL, scale, ["UID", "unit", "attribute"])


def test_cell_centre_and_distance(spark):
    lat, lon = movement.cell_centre(F.col("cell"))
    got = spark.createDataFrame([("ezs4",), ("0000",), ("zzzz",)], "cell string").select(lat, lon).collect()
    half = (90 / 1024, 180 / 1024)
    # The cell ezs4 holds the point 42.6 N, 5.6 W.
    assert abs(got[0][0] - 42.6) <= half[0] and abs(got[0][1] + 5.6) <= half[1]
    assert tuple(got[1]) == (-90 + half[0], -180 + half[1]) and tuple(got[2]) == (90 - half[0], 180 - half[1])
    km = spark.range(1).select(movement.great_circle_km(
        F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon")), F.struct(F.lit(0.0).alias("lat"), F.lit(180.0).alias("lon"))))
    assert math.isclose(km.first()[0], math.pi * 6371)


def test_previous_row_across_days(spark):
    rows = [(1, 1, 5, "a"), (1, 1, 9, "b"), (1, 4, 2, "c"), (2, 4, 1, "d"), (1, 5, 0, "e")]
    got = with_previous(spark.createDataFrame(rows, "UID int, day int, second int, v string"), ["UID"], ["second"], ["v"])
    assert {r.v: r.previous and r.previous.v for r in got.collect()} == {"a": None, "b": "a", "c": "b", "d": None, "e": "c"}


def test_changes_of_places_are_counted_across_midnight_and_shuffled_by_event(spark):
    # Made-up events: a session from 23:58 to 00:03, and a later one on the second day.
    rows = [(1, 0, 1, 86280, 2878, "a"), (1, 0, 1, 86340, 2879, "b"), (1, 1, 2, 60, 2881, "c"), (1, 0, 2, 180, 2883, "c"),
            (1, 0, 2, 7200, 3000, "d"), (1, 0, 2, 7200, 3000, "d")]
    clocked = spark.createDataFrame(rows, "UID bigint, type int, day int, second int, minute_index int, ip1 string")
    changes = movement._changes(clocked.withColumns({c: F.lit(None).cast("string") for c in ("ip1_sub", "geo_code")}))
    got = {r.unit: (r.attribute, r.max, r.min, r.mean, r.median) for r in changes.collect()}
    assert got == {"day": ("ip1", 1, 1, 1.0, 1.0), "session": ("ip1", 2, 0, 1.0, 1.0)}
    plan = movement.attribute_changes(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "attribute" in line and "second" in line]
