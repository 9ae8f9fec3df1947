"""Column functions: wall-time parsing, slot rounding and capacity text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions import text as tx
from footfall.functions import time as tm

D = dt.datetime


@pytest.mark.parametrize("text,want", [
    ("2024-03-04 07:15:00", D(2024, 3, 4, 7, 0)),
    ("2024-03-04 07:45:00", D(2024, 3, 4, 8, 0)),
    ("2024-03-04 08:15:00", D(2024, 3, 4, 8, 0)),
    ("2024-03-04 23:45:00", D(2024, 3, 5, 0, 0)),
    ("2024-03-04 07:15:00.000001", D(2024, 3, 4, 7, 30)),
    ("2024-03-04 07:14:59.999999", D(2024, 3, 4, 7, 0)),
    ("2024-03-04 00:00:00", D(2024, 3, 4, 0, 0)),
])
def test_round_to_slot_ties_to_even(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(
        tm.round_to_slot(F.to_timestamp_ntz("t")).alias("s")).first().s
    assert got == want


@pytest.mark.parametrize("text,want", [
    ("2024-03-04 07:01:02", D(2024, 3, 4, 7, 1, 2)),
    ("2024-02-30 07:00:00", None),
    ("2024-03-04 7:00:00", None),
    ("2024-03-04T07:00:00", None),
    ("2024-03-04 07:00:00 ", None),
    ("", None),
    (None, None),
])
def test_parse_wall_time_is_strict(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(
        tm.parse_wall_time("t").alias("ts")).first().ts
    assert got == want


@pytest.mark.parametrize("badge,text,pct", [
    ("45% full", "45", 45),
    ("45% Full", "45 Full", None),
    ("45 % full", "45", 45),
    ("\t100% full ", "100", 100),
    ("120% full", "120", None),
    ("4.5% full", "4.5", None),
    ("full", "", None),
    ("Closed", "Closed", None),
    ("007% full", "007", 7),
])
def test_capacity_text_and_pct(spark, badge, text, pct):
    row = spark.createDataFrame([(badge,)], "b string").select(
        tx.clean_capacity("b").alias("t")).select(
        "t", tx.capacity_pct("t").alias("p")).first()
    assert (row.t, row.p) == (text, pct)
