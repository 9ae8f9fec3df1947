"""Station history as intervals, and rain blended from several stations, against plain versions."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from footfall.operators.nearest import nearest_few
from footfall.plans.rainfall import blended_rainfall
from footfall.plans.station_history import intervals, store_history, stations_on
from tests.geodesy import vincenty

LISTS = "run_date date, station_id string, station_name string, latitude double, longitude double"
DAY = dt.date(2024, 2, 27)


def test_intervals_give_back_every_list(spark):
    # Made-up stations that come, go, move and change their names; some days have no response.
    dice = random.Random(6)
    versions = [("A", "One", 1.0, 2.0), ("A", "Two", 1.0, 2.0), ("A", "Two", 1.5, 2.0), (None, None, None, None), ("B", "One", 3.0, 4.0)]
    days = [DAY + dt.timedelta(days=i) for i in range(60) if i % 9 != 4]
    lists = {d: {v for v in versions if dice.random() < 0.7} for d in days}
    rows = [(d, *v) for d, held in lists.items() for v in held] * 2
    found = intervals(spark.createDataFrame([(d,) for d in days] * 2, "run_date date"), spark.createDataFrame(rows, LISTS)).cache()
    asked = [DAY + dt.timedelta(days=i) for i in range(-2, 70)]
    got = {d: set() for d in asked}
    for r in stations_on(found, spark.createDataFrame([(d,) for d in asked], "date date")).collect():
        assert tuple(r[1:]) not in got[r.date]
        got[r.date].add(tuple(r[1:]))
    for d in asked:
        before = [x for x in days if x <= d]
        assert got[d] == (lists[before[-1]] if before else set())
    assert sum(r.n_days for r in found.collect()) == len(rows) // 2
    assert stations_on(found.limit(0), spark.createDataFrame([], "date date")).count() == 0


def _body(stations, readings):
    return json.dumps({"code": 0, "data": {
        "stations": [{"id": i, "name": i, "location": {"latitude": la, "longitude": lo}} for i, la, lo in stations],
        "readings": [{"timestamp": at, "data": [{"stationId": s, "value": v} for s, v in values]} for at, values in readings],
    }})


RESPONSES = "run_date date, requested_at timestamp_ntz, body string"


def test_history_is_stored_and_replaced(spark, tmp_path):
    day = lambda i, stations: (DAY + dt.timedelta(days=i), dt.datetime(2024, 3, 1, 8, i), _body(stations, []))
    first = [day(0, [("A", 1.0, 2.0)]), day(1, [("A", 1.0, 2.0), ("B", 1.0, 3.0)])]
    assert store_history(spark.createDataFrame(first, RESPONSES), str(tmp_path / "h")).count() == 2
    stored = store_history(spark.createDataFrame([*first, day(2, [("B", 1.0, 3.0)])], RESPONSES), str(tmp_path / "h"))
    assert sorted((r.station_id, r.valid_from, r.valid_to, r.n_days) for r in stored.collect()) == [
        ("A", DAY, DAY + dt.timedelta(days=1), 2), ("B", DAY + dt.timedelta(days=1), None, 2)]


@pytest.mark.parametrize("start_m", [None, 50.0])
def test_nearest_few_equal_comparing_all(spark, start_m):
    dice = np.random.default_rng(3)
    place = lambda: [float(x) for x in dice.uniform([1.2, 103.6], [1.5, 104.0])]
    targets = [(g, f"s{dice.integers(12)}", i, *place()) for g in (1, 2) for i in range(25)] + [(3, "far", 0, 40.0, -70.0), (3, "near", 1, 1.3, 103.8)]
    queries = [(i, int(dice.integers(1, 5)), *place()) for i in range(80)] + [(900, 1, *targets[0][3:])]
    got = {r.q: [tuple(f) for f in r.found] for r in nearest_few(
        spark.createDataFrame(queries, "q int, g int, latitude double, longitude double"),
        spark.createDataFrame(targets, "g int, id string, pos int, latitude double, longitude double"), ["g"], "id", "pos", 3, start_m).collect()}
    assert set(got) == {q for q, g, *_ in queries if g != 4}
    for q, g, la, lo in queries:
        best = {}
        for _, name, pos, a, o in (t for t in targets if t[0] == g):
            found = (0.0 if (a, o) == (la, lo) else float(vincenty(la, lo, a, o)), pos)
            best[name] = min(best.get(name, found), found)
        want = sorted((d, pos, name) for name, (d, pos) in best.items())[:3]
        assert [f[1:] for f in got.get(q, [])] == [w[1:] for w in want]
        assert np.allclose([f[0] for f in got.get(q, [])], [w[0] for w in want], atol=1e-2)


def test_blended_rain_of_made_up_stations(spark):
    stations = [("A", 1.30, 103.80), ("B", 1.31, 103.80), ("C", 1.33, 103.80), ("D", 1.40, 103.80), ("E", None, None)]
    readings = [("2024-02-27T08:00:00+08:00", [("A", 1.0), ("B", 4.0), ("C", 0.0), ("D", 9.0), ("E", 50.0), ("X", 50.0)]),
                ("2024-02-27T08:05:00+08:00", [("A", 2.0), ("B", None)]), ("2024-02-27T09:00:00+08:00", [("C", 3.0), ("D", 1.0)])]
    rows = [(DAY, dt.datetime(2024, 2, 27, 9), _body(stations, readings))] * 2
    venues = spark.createDataFrame([("P", 1.30, 103.80), ("Q", 1.305, 103.80), ("Q", 1.305, 103.80), ("R", None, 1.0)], "site_name string, latitude double, longitude double")
    got = {(r.site_name, r.slot.hour): r for r in blended_rainfall(venues, spark.createDataFrame(rows, RESPONSES)).collect()}
    assert set(got) == {("P", 8), ("P", 9), ("Q", 8), ("Q", 9)}
    assert (got["P", 8].rain_mm, got["P", 8].n_stations, got["P", 8].nearest_m) == (2.0, 3, 0.0)
    away = vincenty([1.305] * 3, [103.8] * 3, [1.30, 1.31, 1.33], [103.8] * 3)
    assert got["Q", 8].rain_mm == pytest.approx(np.average([2.0, 4.0, 0.0], weights=1 / away**2), rel=1e-6)
    away = vincenty([1.305] * 2, [103.8] * 2, [1.33, 1.40], [103.8] * 2)
    assert got["Q", 9].n_stations == 2 and got["Q", 9].rain_mm == pytest.approx(np.average([3.0, 1.0], weights=1 / away**2), rel=1e-6)
