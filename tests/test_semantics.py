"""Edge cases of time zones, unreadable tables and null keys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.jobs import flows
from footfall.plans import occupancy as occ
from footfall.plans import warehouse as wh

COLS = "site_name string, capacity_text string, as_of string"


@pytest.mark.parametrize("text,want", [
    ("2024-03-04T07:00:00+08:00", dt.datetime(2024, 3, 4, 7, 0)),
    ("2024-03-04T07:00:00Z", dt.datetime(2024, 3, 4, 15, 0)),
    ("2024-03-03T23:30:00+00:00", dt.datetime(2024, 3, 4, 7, 30)),
    ("2024-03-04T07:00:00", dt.datetime(2024, 3, 4, 7, 0)),
    ("not a time", None),
])
def test_instant_text_becomes_local_wall_time_once(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(
        tm.parse_instant_text("t").alias("ts")).first().ts
    assert got == want


def test_unreadable_table_is_an_error_not_an_empty_table(spark, tmp_path):
    table, lake = tmp_path / "table", tmp_path / "lake"
    os.makedirs(table)
    # A corrupt data file, made up for the test.
    (table / "part-0.parquet").write_bytes(b"this is not parquet")
    spark.createDataFrame([("a", "10", "2024-03-04 07:00:00")], COLS).write.parquet(
        str(lake / "f1"))
    with pytest.raises(Exception):
        flows.refresh_occupancy_table(spark, str(lake), str(table))
    assert sorted(os.listdir(table)) == ["part-0.parquet"]


def test_missing_table_starts_empty(spark, tmp_path):
    lake = tmp_path / "lake"
    spark.createDataFrame([("a", "10", "2024-03-04 07:00:00")], COLS).write.parquet(
        str(lake / "f1"))
    report = flows.refresh_occupancy_table(spark, str(lake), str(tmp_path / "new"))
    assert (report.n_existing, report.n_written) == (0, 1)


def test_null_site_names_never_match_a_listed_site(spark):
    rows = spark.createDataFrame([(None, "10", "2024-03-04 07:00:00"),
                                  ("a", "20", "2024-03-04 07:00:00")], COLS)
    venues = spark.createDataFrame([(None, 1.0, 2.0), ("b", 1.0, 2.0)],
                                   "site_name string, latitude double, longitude double")
    unlisted = {r.site_name for r in occ.unlisted_sites(rows, venues).collect()}
    assert unlisted == {"a"}
    facts = occ.facts_from_rows(rows)
    assert facts.filter(F.col("site_name").isNull()).count() == 0
    never = {r.site_name for r in occ.never_captured(venues, rows).collect()}
    assert "b" in never


def test_lake_delta_treats_nulls_as_equal(spark):
    table = spark.createDataFrame([("a", None, "2024-03-04 07:00:00")], COLS)
    lake = spark.createDataFrame([("a", None, "2024-03-04 07:00:00"),
                                  ("a", "5", "2024-03-04 07:00:00")], COLS)
    got = [tuple(r) for r in wh.lake_delta(lake, table, ["site_name", "capacity_text", "as_of"])
           .collect()]
    assert got == [("a", "5", "2024-03-04 07:00:00")]
