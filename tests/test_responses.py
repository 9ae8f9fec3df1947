"""Rainfall responses: bodies rendered from known rows parse back exactly; bad ones are kept as rejects."""

import datetime as dt
import json

import pytest

from footfall.operators import responses as rsp
from footfall.plans import rainfall as rf

# Stations, readings and bodies below are made up for the test.
DAY = dt.date(2024, 3, 4)
STATIONS = [("S1", "North Road", 1.30, 103.80), ("S2", "Bay Walk", 1.35, 103.85),
            ("S3", "North Road", 1.40, 103.90)]


def _body(stations, readings):
    return json.dumps({
        "code": 0,
        "data": {
            "stations": [{"id": i, "name": n, "location": {"latitude": la, "longitude": lo}}
                         for i, n, la, lo in stations],
            "readings": [{"timestamp": ts, "data": [{"stationId": s, "value": v} for s, v in d]}
                         for ts, d in readings],
        },
    })


def _responses(spark):
    early = _body(STATIONS[:2], [("2024-03-04T07:00:00+08:00", [("S1", 0.0), ("S2", 0.2)])])
    late = _body(STATIONS, [("2024-03-04T22:30:00+08:00", [("S1", 1.5), ("S3", 0.0),
                                                           ("S9", 4.0)])])
    rows = [(DAY, dt.datetime(2024, 3, 4, 7, 0), early),
            (DAY, dt.datetime(2024, 3, 4, 22, 30), late),
            (DAY, dt.datetime(2024, 3, 4, 8, 0), late[: len(late) // 2]),  # cut short
            (DAY, dt.datetime(2024, 3, 4, 8, 30), json.dumps({"code": 17, "errorMsg": "x"}))]
    return spark.createDataFrame(
        rows, "run_date date, requested_at timestamp_ntz, body string")


def test_readings_round_trip(spark):
    valid = rsp.valid_responses(_responses(spark))
    got = sorted((r.station_id, r.reading_ts, r.value) for r in rsp.readings(valid).collect())
    assert got == [("S1", dt.datetime(2024, 3, 4, 7, 0), 0.0),
                   ("S1", dt.datetime(2024, 3, 4, 22, 30), 1.5),
                   ("S2", dt.datetime(2024, 3, 4, 7, 0), 0.2),
                   ("S3", dt.datetime(2024, 3, 4, 22, 30), 0.0),
                   ("S9", dt.datetime(2024, 3, 4, 22, 30), 4.0)]


def test_rejects_keep_reason_and_code(spark):
    got = sorted((r.requested_at.hour, r.requested_at.minute, r.reason, r.error_code)
                 for r in rsp.rejects(_responses(spark)).collect())
    assert got == [(8, 0, "unparseable", None), (8, 30, "no_data", 17)]


def test_last_station_list_is_the_days_latest_valid_response(spark):
    lists = rsp.last_station_lists(rsp.valid_responses(_responses(spark)))
    got = sorted((r.station_pos, r.station_id, r.station_name) for r in lists.collect())
    assert got == [(0, "S1", "North Road"), (1, "S2", "Bay Walk"), (2, "S3", "North Road")]


def test_namesake_stations_attach_by_name_but_not_by_id(spark):
    venues = spark.createDataFrame([("site", 1.3001, 103.8001)],
                                   "site_name string, latitude double, longitude double")
    by_name = {(r.nearest_station, r.value, r.slot)
               for r in rf.site_rainfall(venues, _responses(spark)).collect()}
    # S1 is the nearest; S3 shares its name, so its reading attaches too.
    assert by_name == {("North Road", 0.0, dt.datetime(2024, 3, 4, 7, 0)),
                       ("North Road", 1.5, dt.datetime(2024, 3, 4, 22, 30)),
                       ("North Road", 0.0, dt.datetime(2024, 3, 4, 22, 30))}
    by_id = {(r.station_id, r.value, r.slot)
             for r in rf.site_rainfall(venues, _responses(spark), match_on="id").collect()}
    assert by_id == {("S1", 0.0, dt.datetime(2024, 3, 4, 7, 0)),
                     ("S1", 1.5, dt.datetime(2024, 3, 4, 22, 30))}


def test_a_silent_or_unusable_namesake_adds_no_row(spark):
    stations = [*STATIONS[:1], ("S3", "North Road", 1.40, 103.90), (None, "North Road", 1.31, 103.81),
                ("S5", "North Road", None, 103.80)]
    body = _body(stations, [("2024-03-04T09:00:00+08:00", [("S1", 1.0), ("S5", 7.0)])])
    responses = spark.createDataFrame([(DAY, dt.datetime(2024, 3, 4, 9, 0), body)],
                                      "run_date date, requested_at timestamp_ntz, body string")
    venues = spark.createDataFrame([("near", 1.3001, 103.8001), ("nowhere", None, None)],
                                   "site_name string, latitude double, longitude double")
    got = {tuple(r)[1:] for r in rf.site_rainfall(venues, responses).collect()}
    assert got == {("near", "North Road", 1.0, dt.datetime(2024, 3, 4, 9, 0)),
                   ("nowhere", None, None, None)}


@pytest.mark.parametrize("match_on", ["name", "id"])
def test_site_rainfall_is_distinct_before_the_join(spark, match_on):
    # One site listed at two points that share a station: its rows come once, without comparing all joined rows.
    body = _body(STATIONS, [("2024-03-04T09:00:00+08:00", [("S1", 1.0), ("S1", 1.0), ("S1", 2.0)])])
    responses = spark.createDataFrame([(DAY, dt.datetime(2024, 3, 4, 9, i), body) for i in (0, 1)],
                                      "run_date date, requested_at timestamp_ntz, body string")
    venues = spark.createDataFrame([("site", 1.3001, 103.8001), ("site", 1.3002, 103.8001)],
                                   "site_name string, latitude double, longitude double")
    rain = rf.site_rainfall(venues, responses, match_on)
    assert sorted(r.value for r in rain.collect()) == [1.0, 2.0]
    above_join = rain._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Aggregate" not in above_join


def test_fallback_takes_the_nearest_station_that_reported_in_the_slot(spark):
    venues = spark.createDataFrame([("site", 1.3001, 103.8001), ("nowhere", None, None)],
                                   "site_name string, latitude double, longitude double")
    body = _body(STATIONS, [("2024-03-04T07:00:00+08:00", [("S1", 0.5), ("S2", 0.2)]),
                            ("2024-03-04T07:05:00+08:00", [("S1", 0.8)]),
                            ("2024-03-04T08:00:00+08:00", [("S1", None), ("S2", 0.4), ("S3", 9.0)]),
                            ("2024-03-04T09:00:00+08:00", [("S9", 4.0)])])
    responses = spark.createDataFrame([(DAY, dt.datetime(2024, 3, 4, 9, 0), body)],
                                      "run_date date, requested_at timestamp_ntz, body string")
    got = {(r.site_name, r.slot.hour, r.station_id, r.value)
           for r in rf.rainfall_with_fallback(venues, responses).collect()}
    assert got == {("site", 7, "S1", 0.8), ("site", 8, "S2", 0.4)}


def test_a_body_must_be_one_whole_json_value(spark):
    good = _body(STATIONS, [("2024-03-04T22:30:00+08:00", [("S1", 1.5)])])
    ends = ["", " \n", "]", "], junk", "][", ",1", ",", "}", " x", "]]", '],"end"]']
    rows = [(DAY, dt.datetime(2024, 3, 4, 7, i), good + end) for i, end in enumerate(ends)]
    rows += [(DAY, dt.datetime(2024, 3, 4, 8, i), body) for i, body in enumerate(["", "[", "]", "null", "1,2", None])]
    got = rsp.parse_responses(spark.createDataFrame(rows, "run_date date, requested_at timestamp_ntz, body string"))
    status = [r.status for r in got.orderBy("requested_at").collect()]
    assert status[: len(ends)] == ["valid"] * 2 + ["unparseable"] * (len(ends) - 2)
    assert status[len(ends) :] == ["unparseable"] * 3 + ["no_data", "unparseable", "no_data"]
