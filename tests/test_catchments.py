"""Station catchments: local Voronoi cells against a brute-force construction."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import responses as rsp
from footfall.operators.voronoi import clipped_cells, cut, ring_area, voronoi_cell
from footfall.plans.catchments import catchment_parts, catchment_sites
from footfall.plans.rainfall import usable_stations
from footfall.sources.tables import Tables
from tests.compare import data_dir
from tests.geodesy import vincenty

BOX = (0.0, 0.0, 10_000.0, 6_000.0)


def _sites(spark, pts):
    rows = [("d", i, float(x), float(y), *BOX) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(
        rows, "g string, _sid long, x double, y double, "
              "xmin double, ymin double, xmax double, ymax double")


@pytest.mark.parametrize("start", [400.0, 20_000.0])
def test_local_cells_equal_brute_force(spark, start):
    rng = np.random.default_rng(3)
    pts = rng.uniform([0, 0], [10_000, 6_000], size=(40, 2))
    pts[5] = pts[4] + [0.5, 0.0]  # two very close sites
    got = {r._sid: r.cell for r in clipped_cells(
        _sites(spark, pts), ["g"], start, 12_000.0).collect()}
    assert sorted(got) == list(range(len(pts)))
    total = 0.0
    for i, (x, y) in enumerate(pts):
        others = np.delete(pts, i, axis=0)
        want = voronoi_cell(x, y, others[:, 0], others[:, 1], BOX)
        assert got[i].area == pytest.approx(want["area"], rel=1e-9, abs=1e-6)
        total += got[i].area
    assert total == pytest.approx(10_000.0 * 6_000.0, rel=1e-9)


def test_cells_hold_their_nearest_points():
    rng = np.random.default_rng(5)
    pts = rng.uniform([0, 0], [10_000, 6_000], size=(15, 2))
    probes = rng.uniform([0, 0], [10_000, 6_000], size=(300, 2))
    nearest = np.argmin(((probes[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2), axis=1)
    for i, (x, y) in enumerate(pts):
        others = np.delete(pts, i, axis=0)
        cell = voronoi_cell(x, y, others[:, 0], others[:, 1], BOX)
        poly = np.column_stack([cell["xs"], cell["ys"]])
        for p in probes[nearest == i]:
            edges = np.roll(poly, -1, axis=0) - poly
            cross = edges[:, 0] * (p[1] - poly[:, 1]) - edges[:, 1] * (p[0] - poly[:, 0])
            assert np.all(cross >= -1e-6) or np.all(cross <= 1e-6)


def test_single_site_gets_the_whole_box():
    cell = voronoi_cell(5.0, 5.0, [], [], (0.0, 0.0, 10.0, 20.0))
    assert cell["area"] == pytest.approx(200.0)


def test_a_cut_through_bays_gives_separate_parts():
    comb = np.array([[0, 0], [5, 0], [5, 3], [4, 3], [4, 1], [3, 1], [3, 3], [2, 3], [2, 1], [1, 1], [1, 3], [0, 3]], float)
    for ring in (comb, comb[::-1], np.vstack([comb, comb[:1]])):
        teeth = cut(ring, np.array([0.0, -1.0]), -2.0)
        assert sorted(ring_area(part) for part in teeth) == pytest.approx([1.0, 1.0, 1.0])
        spine = cut(ring, np.array([0.0, 1.0]), 2.0)
        assert [ring_area(part) for part in spine] == pytest.approx([8.0])


def _inside(ring, lon, lat):
    crossed = np.zeros(len(lon), bool)
    for p, q in zip(ring, np.roll(ring, -1, axis=0)):
        if p[1] != q[1]:
            crossed ^= ((p[1] > lat) != (q[1] > lat)) & (lon < p[0] + (q[0] - p[0]) * (lat - p[1]) / (q[1] - p[1]))
    return crossed


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_land_belongs_to_its_nearest_station(spark, scale):
    t = Tables(spark, data_dir(scale))
    rings = [np.array([(p.longitude, p.latitude) for p in r.ring if None not in (p.latitude, p.longitude)])
             for r in t.region_outlines.collect()]
    corners = np.vstack(rings)
    lon, lat = np.random.default_rng(7).uniform(corners.min(axis=0) - 0.01, corners.max(axis=0) + 0.01, (400, 2)).T
    land = np.any([_inside(ring, lon, lat) for ring in rings], axis=0)
    lists = usable_stations(rsp.last_station_lists(rsp.valid_responses(t.rain_responses)))
    day = lists.agg(F.max("run_date")).first()[0]
    stations = lists.filter(F.col("run_date") == day).collect()
    away = vincenty(lat[:, None], lon[:, None], [s.t_latitude for s in stations], [s.t_longitude for s in stations])
    points = spark.createDataFrame(
        [(day, str(i), float(a), float(o), stations[int(away[i].argmin())].station_id) for i, (a, o) in enumerate(zip(lat, lon))],
        "run_date date, site_name string, site_latitude double, site_longitude double, station_id string")
    parts = catchment_parts(t.rain_responses, t.region_outlines)
    found = {int(r.site_name): r.catchment_id for r in catchment_sites(points, parts).collect()}
    assert len(found) == 400
    strays = 0
    for i in range(400):
        if (found[i] is not None) != land[i]:
            strays += 1  # a point on the outline itself
        elif land[i]:
            own = min(d for d, s in zip(away[i], stations) if s.station_id == found[i])
            assert own <= away[i].min() + 50
    assert strays <= 1
