"""Scheduled flows: what is stored, what a rerun replaces and what is set aside."""

import datetime as dt
import json

import pytest

from footfall.jobs import flows
from footfall.plans import capture as cap
from footfall.plans import rainfall as rf
from footfall.plans import warehouse as wh
from footfall.plans.dashboard import dashboard
from footfall.sources.schemas import OCCUPANCY_LAKE, RAIN_RESPONSES, SITE_RAINFALL_DAILY, VENUES

# Pages, site names, stations and responses below are made up for the test.
DAY, NEXT = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def _at(minute, second=0):
    return dt.datetime(2024, 3, 4, 1, minute, second, tzinfo=dt.timezone.utc)  # 09:00 local and later


def _page(*cards):
    shown = "".join('<div class="chakra-card__body"><p class="chakra-text">%s</p>%s</div>' % (
        name, "" if badge is None else f'<span class="chakra-badge">{badge}</span>') for name, badge in cards)
    return f'<html><span class="chakra-badge">x</span>{shown}</html>'


def _capture(spark, folder, pages, **options):
    df = spark.createDataFrame(pages, "page_id long, captured_at timestamp, html string")
    return flows.store_captures(spark, df, f"{folder}/snapshots", f"{folder}/rejects", **options)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_run_replaces_the_snapshot_of_its_minute_only(spark, tmp_path):
    rows = _capture(spark, tmp_path, [
        (1, _at(0, 40), _page(("a", "20% full"), ("a", "20% full"))), (2, _at(0, 10), _page(("a", "10% full"), ("b", "5%"))),
        (3, _at(0, 50), _page(("a", None))), (4, _at(30), _page(("a", "30% full"))), (5, _at(45), "<html>")])
    assert [r.capacity_text for r in rows.orderBy("page_id", "card_pos").collect()] == ["20", "20", "10", "5", "30"]
    key = "data/2024-03-04/gym_2024-03-04_%s.parquet"
    first = (key % "0900", "a", "20", "2024-03-04 09:00:40")
    assert _rows(cap.read_snapshots(spark, f"{tmp_path}/snapshots")) == [
        first, first, (key % "0930", "a", "30", "2024-03-04 09:30:00")]
    rejects = spark.read.parquet(f"{tmp_path}/rejects").select("page_id", "card_pos", "reason")
    assert _rows(rejects) == [(3, 0, "no_badge"), (5, None, "truncated")]

    _capture(spark, tmp_path, [(6, _at(30, 5), _page(("a", "Closed")))])
    assert _rows(cap.read_snapshots(spark, f"{tmp_path}/snapshots")) == [
        first, first, (key % "0930", "a", "Closed", "2024-03-04 09:30:05")]
    with pytest.raises(ValueError, match="no badge"):
        _capture(spark, tmp_path / "strict", [(3, _at(0), _page(("a", None)))], strict=True)
    assert not (tmp_path / "strict").exists()


def _response(day, value, stations=(("S1", "North", 1.30), ("S2", "South", 1.20)), station="S1"):
    body = {"code": 0, "data": {
        "stations": [{"id": i, "name": n, "location": {"latitude": lat, "longitude": 103.8}} for i, n, lat in stations],
        "readings": [{"timestamp": f"{day}T09:00:00+08:00", "data": [{"stationId": station, "value": value}]}]}}
    return day, dt.datetime.combine(day, dt.time(9)), json.dumps(body)


def _venues(spark):
    return spark.createDataFrame([("a", 1.31, 103.8), ("b", 1.19, 103.8), ("c", None, None)], VENUES)


def test_daily_rainfall_replaces_its_dates_and_sets_bad_responses_aside(spark, tmp_path):
    days, rejects = str(tmp_path / "days"), str(tmp_path / "rejects")

    def store(*responses, **options):
        flows.store_daily_rainfall(_venues(spark), spark.createDataFrame(responses, RAIN_RESPONSES), days, rejects, **options)
        return _rows(spark.read.schema(SITE_RAINFALL_DAILY).parquet(days).select("run_date", "site_name", "nearest_station", "value"))

    silent = [("b", "South", None), ("c", None, None)]
    bad = (DAY, dt.datetime(2024, 3, 4, 10), '{"code": 4, "data": null}')
    assert store(_response(DAY, 0.2), _response(NEXT, 1.0), bad) == sorted(
        [(d, *row) for d, v in ((DAY, 0.2), (NEXT, 1.0)) for row in [("a", "North", v), *silent]], key=str)
    assert [len(list(p.glob("*.parquet"))) for p in (tmp_path / "days").glob("run_date=*")] == [1, 1]
    assert _rows(spark.read.parquet(rejects).select("run_date", "reason", "error_code")) == [(DAY, "no_data", 4)]
    assert (NEXT, "a", "North", 3.0) in (again := store(_response(NEXT, 3.0))) and len(again) == 6
    assert (DAY, "a", "North", 0.2) in again
    with pytest.raises(ValueError, match="not valid"):
        store(bad, strict=True)


def test_backfill_replaces_answered_days_only(spark, tmp_path):
    lake, columns = str(tmp_path / "lake"), "file_key string, site_name string, value double, run_date date"
    spark.createDataFrame([("old", "x", 9.0, DAY), ("old", "x", 9.0, NEXT), ("old", "x", 9.0, NEXT)], columns).write.partitionBy(
        "run_date").parquet(lake)
    archive = spark.createDataFrame([_response(DAY, 0.4), (NEXT, dt.datetime(2024, 3, 5, 9), "{")], RAIN_RESPONSES)
    for _ in range(2):
        flows.backfill_rainfall(_venues(spark), archive, lake, str(tmp_path / "rejects"))
        new = "rainfall/rainfall_2024-03-04.parquet"
        assert _rows(spark.read.schema(columns).parquet(lake)) == [
            ("old", "x", 9.0, NEXT), ("old", "x", 9.0, NEXT),
            (new, "a", 0.4, DAY), (new, "b", None, DAY), (new, "c", None, DAY)]


def test_repairs_name_the_rows_of_moved_sites(spark):
    moved = spark.createDataFrame([("a", 1.32, 103.8), ("b", 1.33, 103.8), ("c", None, None)], VENUES)
    got = rf.point_repairs(_venues(spark), moved, spark.createDataFrame([_response(DAY, 0.2)], RAIN_RESPONSES))
    assert _rows(got) == [("add", DAY, "b", "North", 0.2, dt.datetime(2024, 3, 4, 9)), ("remove", DAY, "b", "South", None, None)]


def test_compacted_days_give_the_same_table(spark, tmp_path):
    row = ("a", "10", "2024-03-04 07:00:00")
    rows = [("f1", _at(0), *row), ("f1", _at(0), *row), ("f2", _at(0), *row), ("f2", _at(0), "a", None, "2024-03-04 07:00:00"),
            ("f2", _at(0), "b", "1", "no day")]
    lake = spark.createDataFrame(rows, OCCUPANCY_LAKE)
    assert _rows(wh.compact_days(lake, f"{tmp_path}/new")) == [(None, 1, 1, 1), (DAY, 2, 4, 2)]
    lake.write.parquet(f"{tmp_path}/old")
    for name in ("old", "new"):
        flows.refresh_occupancy_table(spark, f"{tmp_path}/{name}", f"{tmp_path}/table-{name}")
    old, new = (wh.OCCUPANCY_TABLE.read(spark, f"{tmp_path}/table-{name}") for name in ("old", "new"))
    assert _rows(old) == _rows(new) and old.count() == 3


def test_dashboard_keeps_every_fact_once(spark):
    nine, ten = dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 4, 10)
    facts = spark.createDataFrame([("a", nine, 10), ("a", ten, None), ("b", nine, 5)], "site_name string, slot timestamp_ntz, occupancy_pct int")
    venues = spark.createDataFrame([("a", 1.3, 103.8), ("a", 1.2, 103.9), ("a", 1.0, None)], VENUES)
    rain = spark.createDataFrame([("a", nine, 0.0), ("a", nine, 0.2), ("a", nine, None), ("a", ten, 0.0), ("b", None, 1.0)],
                                 "site_name string, slot timestamp_ntz, value double")
    assert _rows(dashboard(facts, venues, rain)) == [
        ("a", ten, None, 1, "10:00", 1.2, 103.9, 0.0, "dry"), ("a", nine, 10, 1, "09:00", 1.2, 103.9, 0.2, "wet"),
        ("b", nine, 5, 1, "09:00", None, None, None, "unknown")]
