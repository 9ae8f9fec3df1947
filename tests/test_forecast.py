"""Occupancy forecast: held-out accuracy against the seasonal-mean baseline."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.jobs import occupancy as jobs
from footfall.plans import forecast as fc
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_seasonal_mean(spark, scale):
    root = data_dir(scale)
    ow = jobs.occupancy_weather(spark, root)
    pred = jobs.occupancy_forecast(spark, root)
    base = fc.seasonal_mean_baseline(ow)
    assert pred.count() == base.count()
    assert pred.filter((F.col("predicted_pct") < 0) | (F.col("predicted_pct") > 100)).count() == 0
    assert fc.mean_absolute_error(pred) <= fc.mean_absolute_error(base)


def test_baseline_matches_brute_force(spark):
    root = data_dir("sf0.01")
    ow = jobs.occupancy_weather(spark, root).toPandas()
    first_test = pd.to_datetime(ow.slot).dt.normalize().max() - pd.Timedelta(days=6)
    ow = ow[ow.occupancy_pct.notna()].copy()
    ow["day"] = pd.to_datetime(ow.slot).dt.normalize()
    ow["wd"] = pd.to_datetime(ow.slot).dt.weekday
    ow["tod"] = pd.to_datetime(ow.slot).dt.strftime("%H:%M")
    train, test = ow[ow.day < first_test], ow[ow.day >= first_test]
    cell = train.groupby(["site_name", "wd", "tod"]).occupancy_pct.mean().rename("p1")
    site = train.groupby("site_name").occupancy_pct.mean().rename("p2")
    t = test.join(cell, on=["site_name", "wd", "tod"]).join(site, on="site_name")
    want = (t.p1.fillna(t.p2).fillna(train.occupancy_pct.mean()) - t.occupancy_pct).abs().mean()
    got = fc.mean_absolute_error(fc.seasonal_mean_baseline(jobs.occupancy_weather(spark, root)))
    assert got == pytest.approx(want, rel=1e-9)


def test_only_training_rows_inform_the_model(spark):
    # Two weeks of one site at 10:00; the test week is wildly different.
    rows = []
    start = dt.datetime(2024, 3, 4, 10, 0)
    for d in range(21):
        pct = 40 if d < 14 else 95
        rows.append(("s", start + dt.timedelta(days=d), pct, "dry"))
    ow = spark.createDataFrame(rows, "site_name string, slot timestamp_ntz, "
                                     "occupancy_pct int, weather string")
    got = fc.forecast(ow).collect()
    assert len(got) == 7
    assert all(r.predicted_pct == 40.0 and r.actual_pct == 95 for r in got)


def test_test_window_ends_on_the_latest_fact_even_without_a_pct(spark):
    # Three weeks at 10:00, then a last day with only a closure (no pct).
    start = dt.datetime(2024, 3, 4, 10, 0)
    rows = [("s", start + dt.timedelta(days=d), 40, "dry") for d in range(21)]
    rows.append(("s", start + dt.timedelta(days=21), None, "unknown"))
    ow = spark.createDataFrame(rows, "site_name string, slot timestamp_ntz, "
                                     "occupancy_pct int, weather string")
    got = sorted(r.slot for r in fc.forecast(ow).collect())
    assert got == [start + dt.timedelta(days=d) for d in range(15, 21)]
