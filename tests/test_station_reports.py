"""Reports on rain stations, from made-up responses of one day."""

import datetime as dt
import json

import pytest

from footfall.jobs import rainfall as jobs
from footfall.plans import rainfall
from footfall.sources.schemas import RAIN_RESPONSES

DAY = dt.date(2024, 2, 27)


def at(hour, minute=0):
    return dt.datetime(2024, 2, 27, hour, minute)


def body(stations, readings):
    return json.dumps({"code": 0, "data": {
        "stations": [{"id": i, "name": name, "location": {"latitude": 1.3, "longitude": 103.8}} for i, name in stations],
        "readings": [{"timestamp": f"2024-02-{time}:00+08:00", "data": [{"stationId": s, "value": v} for s, v in values]} for time, values in readings],
    }})


@pytest.fixture
def folder(spark, tmp_path):
    last = [("A", "One"), ("B", "One"), ("D", "Three")]
    responses = [
        (DAY, at(7), body([("A", "One"), ("B", "One"), ("C", "Two")], [("27T07:00", [("A", 1.0), ("B", None)])])),
        (DAY, at(7, 30), body(last, [("27T07:05", [("A", 2.0), ("A", 5.0), ("X", 3.0)])])),
        (DAY, at(8), "{"),
        (DAY, at(8, 30), "{"),
        (DAY, at(8, 30), body(last, [("28T00:00", [("A", 4.0)]), ("27T07:00", [("A", 1.0)])])),
    ]
    spark.createDataFrame(responses, RAIN_RESPONSES).write.parquet(str(tmp_path / "rain_responses.parquet"))
    return str(tmp_path)


def test_silent_stations_are_listed_but_report_no_value(spark, folder):
    assert sorted(map(tuple, jobs.silent_stations(spark, folder).collect())) == [(DAY, "B", "One"), (DAY, "D", "Three")]


def test_list_changes_name_stations_missing_from_some_responses(spark, folder):
    got = jobs.station_list_changes(spark, folder).collect()
    assert sorted((r.station_id, r.n_listed, r.n_responses) for r in got) == [("C", 1, 3), ("D", 2, 3)]


def test_names_of_several_stations(spark, folder):
    assert list(map(tuple, jobs.station_name_collisions(spark, folder).collect())) == [(DAY, "One", 2, ["A", "B"])]


def test_missing_responses_tell_unusable_from_absent(spark, folder):
    got = {r.requested_at: r.has_invalid for r in jobs.missing_rain_responses(spark, folder).collect()}
    expected = {at(h, m) for h in range(7, 23) for m in (0, 30)} - {at(7), at(7, 30), at(8, 30)}
    assert got == {t: t == at(8) for t in expected}


def test_daily_totals_take_one_value_a_reading_time(spark, folder):
    got = {(r.station_id, r.day.day): (r.total_mm, r.n_readings, r.max_mm) for r in jobs.station_daily_rainfall(spark, folder).collect()}
    assert got == {("A", 27): (6.0, 2, 5.0), ("X", 27): (3.0, 1, 3.0), ("A", 28): (4.0, 1, 4.0)}


def test_far_assignments_and_service_areas(spark):
    rows = [(DAY, "P", "A", "One", 5000.0), (DAY, "Q", "A", "One", 5000.5), (DAY, "R", "B", "Two", 10.0), (DAY, "S", None, None, None)]
    found = spark.createDataFrame(rows, "run_date date, site_name string, station_id string, station_name string, distance_m double")
    assert list(map(tuple, rainfall.far_assignments(found).collect())) == [rows[1]]
    areas = {r.station_id: (r.station_name, r.n_sites, r.max_distance_m, r.mean_distance_m) for r in rainfall.service_areas(found).collect()}
    assert areas == {"A": ("One", 2, 5000.5, 5000.25), "B": ("Two", 1, 10.0, 10.0)}
