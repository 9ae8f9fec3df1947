"""Geodesic distance and the spatial joins against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.geo import with_geodesic_distance
from footfall.jobs import geocode as geo_jobs
from footfall.jobs import rainfall as rain_jobs
from footfall.operators import nearest as nearest_module
from footfall.operators.nearest import nearest_target, pairs_within
from footfall.plans.rainfall import nearest_of_sets
from tests.compare import data_dir
from tests.geodesy import vincenty


def test_geodesic_distance_matches_vincenty(spark):
    rng = np.random.default_rng(11)
    n = 4000
    lat1 = rng.uniform(-70, 70, n)
    lon1 = rng.uniform(-180, 180, n)
    lat2 = lat1 + rng.uniform(-1, 1, n)
    lon2 = lon1 + rng.uniform(-1, 1, n)
    lat2[:300] = rng.uniform(-70, 70, 300)  # long lines take the iterative branch
    lon2[:300] = rng.uniform(-180, 180, 300)
    lat2[300], lon2[300] = lat1[300], lon1[300]  # coincident points
    pdf = pd.DataFrame({"a": lat1, "b": lon1, "c": lat2, "d": lon2})
    pdf.loc[301, "c"] = None
    got = with_geodesic_distance(spark.createDataFrame(pdf), "a", "b", "c", "d").toPandas()
    want = vincenty(got.a, got.b, got.c, got.d)
    assert got.distance_m[300] == 0.0
    assert np.isnan(got.distance_m[301]) or got.distance_m[301] is None
    ok = got.c.notna().to_numpy()
    assert np.nanmax(np.abs(got.distance_m.to_numpy()[ok] - want[ok])) < 1e-3


def _brute_nearest(queries: pd.DataFrame, targets: pd.DataFrame) -> dict:
    out = {}
    for _, q in queries.iterrows():
        t = targets[targets.g == q.g]
        if t.empty or pd.isna(q.lat):
            out[q.qid] = None
            continue
        d = vincenty(np.full(len(t), q.lat), np.full(len(t), q.lon), t.t_lat, t.t_lon)
        order = np.lexsort((t.pos.to_numpy(), d))
        out[q.qid] = t.tid.to_numpy()[order[0]]
    return out


@pytest.mark.parametrize("start_m,broadcast_max_rows", [
    (30.0, 200_000), (5_000.0, 200_000), (None, 200_000), (None, 0), (500.0, 0)])
def test_nearest_target_equals_brute_force(spark, start_m, broadcast_max_rows):
    rng = np.random.default_rng(2)
    targets = pd.DataFrame({
        "g": rng.integers(0, 3, 60), "pos": np.arange(60), "tid": [f"t{i}" for i in range(60)],
        "t_lat": rng.uniform(1.2, 1.5, 60), "t_lon": rng.uniform(103.6, 104.0, 60),
    })
    targets.loc[5, ["t_lat", "t_lon"]] = targets.loc[4, ["t_lat", "t_lon"]].to_numpy()  # a tie
    queries = pd.DataFrame({
        "qid": np.arange(200), "g": rng.integers(0, 4, 200),
        "lat": rng.uniform(1.1, 1.6, 200), "lon": rng.uniform(103.5, 104.1, 200),
    })
    queries.loc[0, ["lat", "lon"]] = targets.loc[4, ["t_lat", "t_lon"]].to_numpy()
    queries.loc[0, "g"] = targets.loc[4, "g"]
    queries.loc[1, "lat"] = None
    got = nearest_target(
        spark.createDataFrame(queries).withColumnRenamed("lat", "latitude")
        .withColumnRenamed("lon", "longitude"),
        spark.createDataFrame(targets).withColumnRenamed("t_lat", "t_latitude")
        .withColumnRenamed("t_lon", "t_longitude"),
        group_cols=["g"], payload_cols=["tid"], order_col="pos", start_m=start_m,
        broadcast_max_rows=broadcast_max_rows,
    ).select("qid", "tid").collect()
    assert len(got) == len(queries)
    want = _brute_nearest(queries, targets)
    assert {r.qid: r.tid for r in got} == want
    assert want[0] == "t4"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_assignment_equals_brute_force(spark, scale):
    root = data_dir(scale)
    lists = rain_jobs.rain_station_lists(spark, root).filter(
        F.col("station_id").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()).toPandas()
    venues = spark.read.parquet(f"{root}/venues.parquet").select(
        "site_name", "latitude", "longitude").distinct().toPandas()
    got = rain_jobs.site_station_assignment(spark, root).toPandas()
    run_dates = spark.read.parquet(f"{root}/rain_responses.parquet").select(
        "run_date").distinct().count()
    assert len(got) == len(venues) * run_dates
    checked = 0
    for r in got.itertuples():
        day = lists[lists.run_date == r.run_date]
        if pd.isna(r.site_latitude) or pd.isna(r.site_longitude) or day.empty:
            assert pd.isna(r.station_id)
            continue
        d = vincenty(np.full(len(day), r.site_latitude), np.full(len(day), r.site_longitude),
                     day.latitude, day.longitude)
        best = np.lexsort((day.station_pos.to_numpy(), d))[0]
        assert r.station_id == day.station_id.to_numpy()[best]
        assert r.distance_m == pytest.approx(d[best], abs=1e-3)
        checked += 1
    assert checked > 0


def test_pairs_within_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    pts = pd.DataFrame({"id": np.arange(150), "lat": rng.uniform(1.30, 1.34, 150),
                        "lon": rng.uniform(103.80, 103.84, 150)})
    df = spark.createDataFrame(pts)
    a = df.select(F.col("id").alias("a"), F.col("lat").alias("la"), F.col("lon").alias("oa"))
    b = df.select(F.col("id").alias("b"), F.col("lat").alias("lb"), F.col("lon").alias("ob"))
    got = {(r.a, r.b) for r in pairs_within(a, b, 500.0, "la", "oa", "lb", "ob").collect()}
    i, j = np.meshgrid(np.arange(150), np.arange(150), indexing="ij")
    d = vincenty(pts.lat.to_numpy()[i], pts.lon.to_numpy()[i], pts.lat.to_numpy()[j],
                 pts.lon.to_numpy()[j])
    want = {(int(x), int(y)) for x, y in zip(i[d <= 500.0], j[d <= 500.0])}
    assert got == want


def test_nearby_sites_are_symmetric_and_within_a_kilometre(spark):
    got = geo_jobs.nearby_sites(spark, data_dir("sf0.01")).collect()
    assert all(r.site_a < r.site_b and r.distance_m <= 1000.0 for r in got)


def test_the_nearest_search_copies_targets_alone_and_spreads_the_queries(spark, monkeypatch):
    copied = []
    plain = nearest_module.neighbour_cells
    monkeypatch.setattr(nearest_module, "neighbour_cells", lambda point, size: copied.append(point) or plain(point, size))
    sites = spark.range(40).selectExpr("concat('s', id) as site_name", "1.3 + id / 1000 as latitude", "103.8D as longitude").coalesce(1)
    stations = "array(named_struct('station_pos', 0L, 'station_id', 'a', 'station_name', 'A', 't_latitude', 1.3D, 't_longitude', 103.8D))"
    sets = spark.range(3).selectExpr("cast(id as string) as station_set", f"{stations} as stations")
    found = nearest_of_sets(sites, sets)
    assert found.filter("station_id = 'a'").count() == 120
    assert set(copied) == {"_tp"}
    assert found.select(F.spark_partition_id()).distinct().count() > 1
