"""Lasting changes, rain intervals and stored summaries against plain versions on made-up rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.plans import changes
from footfall.plans.occupancy import facts_from_rows
from footfall.plans.profiles import profile_clusters
from footfall.plans.summaries import daily_summaries, period_reports, read_summaries, renew_summaries

START = dt.datetime(2024, 3, 4)
FACTS = "site_name string, slot timestamp_ntz, occupancy_pct int, weather string"
ROWS = "site_name string, capacity_text string, as_of string"


def test_cuts_equal_trying_all(monkeypatch):
    monkeypatch.setattr(changes, "LEAST_DAYS", 2)
    dice = np.random.default_rng(1)
    for _ in range(150):
        n = int(dice.integers(1, 12))
        values = dice.integers(0, 3, n) * dice.choice([1.0, 8.0]) + (np.arange(n) >= n // 2) * dice.choice([0, 3])
        noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
        ways = []
        for c in range(n if n >= 4 else 1):
            for cuts in itertools.combinations(range(1, n), c):
                edges = [0, *cuts, n]
                if n < 4 or min(np.diff(edges)) >= 2:
                    cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 4 * np.log(n) * noise * c
                    ways.append((cost, c, list(cuts)))
        least = min(w[0] for w in ways)
        assert changes.best_cuts(values) == min((c, cuts) for cost, c, cuts in ways if cost <= least + 1e-6)[1]


def test_a_planted_shift_is_found_and_steady_sites_have_none(spark):
    dice = random.Random(2)
    rows = []
    for day in range(42):
        for half_hour in range(14, 46):
            slot = START + dt.timedelta(days=day, minutes=30 * half_hour)
            usual = 30 + 5 * slot.weekday() + half_hour % 7 + dice.randint(-3, 3)
            rows += [("steady", slot, usual, None), ("busier", slot, usual + 15 * (day >= 20), None)]
    rows += [("once", START, 5, None), ("closed", START, None, None)]
    got = changes.occupancy_shifts(spark.createDataFrame(rows, FACTS)).orderBy("site_name", "first_day").collect()
    assert [(r.site_name, r.n_days) for r in got] == [("busier", 20), ("busier", 22), ("once", 1), ("steady", 42)]
    assert got[1].first_day == (START + dt.timedelta(days=20)).date() and 14 < got[1].shift < 16
    assert got[0].shift is None and got[3].shift is None


def test_interval_ends_leave_the_right_share_of_all_resamples():
    dice = np.random.default_rng(5)
    for seed in range(12):
        n = 5
        wet = dice.random((n, 6)) < 0.5
        pct = dice.integers(0, 60, (n, 6))
        days = np.stack([wet, wet * pct, ~wet, ~wet * pct], axis=1).astype(float)
        every = np.array([changes._rain_effects(days[list(draw)].sum(axis=0)) for draw in itertools.product(range(n), repeat=n)]).round(9)
        every = every[~np.isnan(every)]
        effect, low, high = changes.rain_effect_interval(days, seed)
        assert np.mean(every < low) <= 0.035 and np.mean(every <= low) >= 0.015
        assert np.mean(every > high) <= 0.035 and np.mean(every >= high) >= 0.015
        assert low <= effect <= high


def test_rain_intervals_hold_the_planted_effect_in_any_order(spark):
    dice, rows = random.Random(3), []
    for site in range(30):
        for day in range(30):
            mood = dice.gauss(0, 3)
            for half_hour in range(14, 46, 3):
                wet = dice.random() < 0.4
                slot = START + dt.timedelta(days=day, minutes=30 * half_hour)
                rows.append((f"s{site:02}", slot, round(40 + half_hour % 5 + mood + 8 * wet + dice.gauss(0, 3)), "wet" if wet else "dry"))
    rows += [("dry", START, 5, "dry"), ("unknown", START, 5, "unknown")]
    found = changes.rain_effect_intervals(spark.createDataFrame(rows, FACTS)).orderBy("site_name").collect()
    assert len(found) == 30 and all(r.n_days == 30 for r in found)
    assert sum(r.low <= 8 <= r.high for r in found) >= 25 and all(r.high - r.low < 8 for r in found)
    dice.shuffle(rows)
    assert changes.rain_effect_intervals(spark.createDataFrame(rows, FACTS).repartition(5)).orderBy("site_name").collect() == found


def _by_hand(rows):
    facts = facts_from_rows(rows).filter("occupancy_pct is not null").toPandas()
    day = pd.to_datetime(facts.slot).dt.normalize()
    out = {}
    firsts = {"week": day - pd.to_timedelta(day.dt.weekday, unit="D"), "month": day.dt.to_period("M").dt.start_time, "all": pd.Series(day.min(), day.index)}
    for period, first in firsts.items():
        for names in (facts.site_name, pd.Series(None, facts.index, dtype=object)):
            for (start, site), own in facts.groupby([first, names.fillna("(all)")]):
                pct = np.sort(own.occupancy_pct.to_numpy())
                at = lambda q: int(pct[int(np.ceil(q * len(pct) / 100)) - 1])
                out[period, start.date(), None if site == "(all)" else site] = (len(pct), day[own.index].nunique(), round(pct.mean(), 9), at(50), at(90))
    return out


def test_reports_from_renewed_summaries_equal_those_from_all_rows(spark, tmp_path):
    dice, path = random.Random(4), str(tmp_path / "summaries")

    def rows(n, first, last):
        at = lambda: START + dt.timedelta(minutes=dice.randint(first * 1440, last * 1440))
        return [(dice.choice("abc"), dice.choice(["Closed", str(dice.randint(0, 100))]), at().strftime("%Y-%m-%d %H:%M:20")) for _ in range(n)]

    old, late = rows(900, 0, 50), rows(60, 10, 13) + [("a", "7", "2024-03-15 23:50:00"), ("new", "9", "2024-05-09 08:00:00"), ("a", "1", "no time")]
    before, new = spark.createDataFrame(old, ROWS), spark.createDataFrame(late, ROWS)
    renew_summaries(before, before, path)
    untouched = tmp_path / "summaries" / "day=2024-03-05"
    files = sorted(f.name for f in untouched.iterdir())
    renew_summaries(before.unionByName(new), new, path)
    assert sorted(f.name for f in untouched.iterdir()) == files
    got = {(r.period, r.first_day, r.site_name): (r.n_obs, r.n_days, round(r.mean_pct, 9), r.p50, r.p90) for r in period_reports(read_summaries(spark, path)).collect()}
    assert got == _by_hand(before.unionByName(new))


def test_reports_without_summaries(spark, tmp_path):
    assert period_reports(read_summaries(spark, str(tmp_path / "none"))).count() == 0
    assert daily_summaries(spark.createDataFrame([], FACTS)).count() == 0


@pytest.mark.parametrize("equal", [13, 40])
def test_clusters_of_equal_profiles_end(spark, equal):
    profile = [0.1 * i + 1 / 3 for i in range(32)]
    rows = [(f"s{i:02}", profile) for i in range(equal)]
    got = profile_clusters(spark.createDataFrame(rows, "site_name string, profile array<double>"))
    sizes = {r.cluster: r["count"] for r in got.groupBy("cluster").count().collect()}
    assert set(sizes) == set(range(5)) and sum(sizes.values()) == equal
    assert got.select(F.countDistinct("site_name")).first()[0] == equal
