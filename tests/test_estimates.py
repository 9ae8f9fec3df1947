"""Estimates of lost captures: blind to their own date, aware of rain, better than the plain mean of other days."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.jobs import warehouse as jobs
from footfall.plans.estimates import estimates, lost_captures
from tests.compare import data_dir

ROWS = "site_name string, slot timestamp_ntz, occupancy_pct int, weather string"
RAIN = "site_name string, slot timestamp_ntz, value double"
START = dt.datetime(2024, 3, 4)


def _made_up(changed_day=None):
    """Three weeks of two sites, 12 points fuller in the rain; ``changed_day`` has other figures."""
    dice, other = random.Random(4), random.Random(5)
    rows, rain = [], []
    for site in ("A", "B"):
        for day in range(21):
            for half_hour in range(14, 46):
                slot = START + dt.timedelta(days=day, minutes=30 * half_hour)
                wet = dice.random() < 0.3
                pct = 20 + half_hour // 2 + 12 * wet + dice.randint(-2, 2)
                if day == changed_day:
                    pct = other.randint(0, 100)
                rain.append((site, slot, 0.4 * wet))
                if (day, half_hour) != (9, 20) and day != 12:
                    rows.append((site, slot, pct, "wet" if wet else "dry"))
    return rows, rain


def _estimates(spark, rows, rain):
    rows, venues = spark.createDataFrame(rows, ROWS), spark.createDataFrame([("A",), ("C",), ("A",)], "site_name string")
    found = estimates(rows, lost_captures(rows, venues), spark.createDataFrame(rain, RAIN)).collect()
    assert len(found) == len({(r.site_name, r.slot) for r in found})
    return {(r.site_name, r.slot): (r.actual_pct, r.estimated_pct) for r in found}


def test_no_figure_of_the_same_date_is_used(spark):
    plain, changed = (_estimates(spark, *_made_up(day)) for day in (None, 6))
    on_day = [k for k in plain if k[1].date() == (START + dt.timedelta(days=6)).date()]
    assert len(on_day) == 3 * 32
    assert all(abs(plain[k][1] - changed[k][1]) < 1e-9 for k in on_day)
    assert any(abs(plain[k][1] - changed[k][1]) > 0.1 for k in plain if k not in on_day)


def test_lost_captures_get_estimates_that_know_the_rain(spark):
    rows, rain = _made_up()
    found, wet = _estimates(spark, rows, rain), {(s, t): v > 0 for s, t, v in rain}
    lost = {k for k, (actual, _) in found.items() if actual is None}
    # Site A lacks one slot and one day; C is listed but was never captured.
    assert len([k for k in lost if k[0] == "A"]) == 33 and len([k for k in lost if k[0] == "C"]) == 21 * 32
    assert not [k for k in lost if k[0] == "B"]
    for site, slot in lost:
        if site == "A":
            want = 20 + slot.hour + 12 * wet[site, slot]
            assert abs(found[site, slot][1] - want) < 4


def test_odd_rows(spark):
    assert _estimates(spark, [], []) == {}
    alone = _estimates(spark, [("Z", START, 70, "unknown"), ("Z", START + dt.timedelta(minutes=30), None, "wet")], [])
    assert alone["Z", START] == (70, 50.0) and len(alone) == 1 + 2 * 32


def test_errors_are_no_greater_than_those_of_the_plain_mean(spark):
    found = jobs.lost_capture_estimates(spark, data_dir("sf0.01")).filter("actual_pct is not null").withColumns(
        {"weekday": tm.iso_weekday("slot"), "time": tm.time_of_day("slot")})
    pct = F.col("actual_pct")

    def others(*keys):
        w = Window.partitionBy(*keys)
        return F.try_divide(F.sum(pct).over(w) - pct, F.count(pct).over(w) - 1)

    plain = F.coalesce(others("site_name", "weekday", "time"), others("site_name", "time"), others("site_name"), F.lit(50.0))
    errors = found.select(F.abs(pct - F.col("estimated_pct")).alias("ours"), F.abs(pct - plain).alias("plain")).agg(F.avg("ours"), F.avg("plain")).first()
    assert errors[0] < 0.95 * errors[1]
