"""Catchment areas of the rain stations: the land nearest to each station per run date.

A site belongs to the catchment of its nearest station, so the catchments
are the Voronoi cells of the day's station list (the last valid response's,
as the rainfall job uses), clipped to the outlines of the network's regions.
Cells are built in one local plane per region (equirectangular at the
region's centre, metres per degree from the WGS-84 radii of curvature
there). For regions some 30 km across, borders are within 50 m of the true
ones; the error grows with the square of the extent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import WGS84_A, WGS84_E2
from footfall.operators import responses as rsp
from footfall.operators.voronoi import clipped_cells, parts_in_cells
from footfall.plans.rainfall import usable_stations


def _metres_per_degree(lat0: F.Column) -> tuple[F.Column, F.Column]:
    """(metres per degree of latitude, of longitude) at latitude ``lat0``."""
    phi = F.radians(lat0)
    w = F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.sin(phi) * F.sin(phi))
    meridian = F.lit(WGS84_A * (1 - WGS84_E2)) / (w * w * w)
    normal = F.lit(WGS84_A) / w
    per_rad = math.pi / 180.0
    return meridian * per_rad, normal * F.cos(phi) * per_rad


def station_points(lists: DataFrame) -> DataFrame:
    """The distinct station points of each run date; the station listed first there owns a shared one."""
    return usable_stations(lists).groupBy(
        "run_date", F.col("t_latitude").alias("latitude"), F.col("t_longitude").alias("longitude")
    ).agg(F.min(F.struct("station_pos", "station_id")).alias("_s")).select(
        "run_date", "latitude", "longitude", F.col("_s.station_id").alias("station_id"))


def region_frames(outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The local plane of each region with its box, and the regions' rings in that plane.

    Corners without both coordinates are skipped and repeated rings count once.
    """
    rings = outlines.select("region", F.filter(
        "ring", lambda p: p["latitude"].isNotNull() & p["longitude"].isNotNull()
    ).alias("ring")).distinct().filter(F.size("ring") >= 3)
    lat, lon = F.col("ring.latitude"), F.col("ring.longitude")
    frame = rings.groupBy("region").agg(
        F.min(F.array_min(lat)).alias("lat_lo"), F.max(F.array_max(lat)).alias("lat_hi"),
        F.min(F.array_min(lon)).alias("lon_lo"), F.max(F.array_max(lon)).alias("lon_hi"),
    ).withColumns({"lat0": F.expr("(lat_lo + lat_hi) / 2"), "lon0": F.expr("(lon_lo + lon_hi) / 2")})
    m_lat, m_lon = _metres_per_degree(F.col("lat0"))
    frame = frame.withColumns({"m_lat": m_lat, "m_lon": m_lon}).selectExpr(
        "region", "lat0", "lon0", "m_lat", "m_lon",
        "(lon_lo - lon0) * m_lon as xmin", "(lat_lo - lat0) * m_lat as ymin",
        "(lon_hi - lon0) * m_lon as xmax", "(lat_hi - lat0) * m_lat as ymax",
    )
    flat = rings.join(frame, "region").selectExpr(
        "region", "transform(ring, p -> (p.longitude - lon0) * m_lon) as ring_x",
        "transform(ring, p -> (p.latitude - lat0) * m_lat) as ring_y")
    return frame, flat


def catchment_parts(responses: DataFrame, outlines: DataFrame) -> DataFrame:
    """Per run date and station that owns land: ``parts`` (rings of longitude, latitude) and ``area_km2``."""
    lists = rsp.last_station_lists(rsp.valid_responses(responses)).persist()
    frame, rings = region_frames(outlines)
    # A region holds a station, so none farther from it than its own extent owns land there.
    # There are few regions, each with a plane of its own for the stations around it.
    sites = station_points(lists).join(frame).withColumns({
        "x": F.expr("(longitude - lon0) * m_lon"), "y": F.expr("(latitude - lat0) * m_lat"),
        "extent": F.expr("xmax - xmin + ymax - ymin"),
    }).filter("x between xmin - extent and xmax + extent and y between ymin - extent and ymax + extent")
    sites = sites.withColumn("_sid", F.monotonically_increasing_id()).checkpoint()
    lists.unpersist()
    widest = sites.agg(F.max("extent"), F.count_distinct("run_date", "region"), F.count("*")).first()
    extent = widest[0] or 1.0
    start = 2.0 * extent / math.sqrt(max(widest[2] / max(widest[1], 1), 1.0))
    cells = clipped_cells(sites, ["run_date", "region"], start, 5.0 * extent)
    parts = cells.join(rings, "region").select(
        "run_date", "station_id", "lat0", "lon0", "m_lat", "m_lon",
        F.inline(parts_in_cells("cell.xs", "cell.ys", "ring_x", "ring_y")))
    corners = F.expr("zip_with(xs, ys, (x, y) -> struct(lon0 + x / m_lon as lon, lat0 + y / m_lat as lat))")
    return parts.groupBy("run_date", "station_id").agg(
        F.collect_list(corners).alias("parts"), (F.sum("area") / 1e6).alias("area_km2"))


def catchments(responses: DataFrame, outlines: DataFrame) -> DataFrame:
    """The land nearest to each listed station per run date, as WKT with longitude first.

    Stations that own no land are absent.
    """
    names = usable_stations(rsp.last_station_lists(rsp.valid_responses(responses))).groupBy(
        "run_date", "station_id").agg(F.min(F.struct("station_pos", "station_name")).alias("_n"))
    corner = "p -> format_string('%.7f %.7f', p.lon, p.lat)"
    ring = f"concat('((', array_join(transform(concat(r, slice(r, 1, 1)), {corner}), ', '), '))')"
    wkt = F.expr(f"concat('MULTIPOLYGON(', array_join(transform(parts, r -> {ring}), ', '), ')')")
    return catchment_parts(responses, outlines).join(names, ["run_date", "station_id"]).select(
        "run_date", "station_id", F.col("_n.station_name").alias("station_name"),
        wkt.alias("polygon"), "area_km2")


TILE_DEGREES = 0.05


def catchment_sites(assignment: DataFrame, parts: DataFrame) -> DataFrame:
    """The catchment that holds each assigned site's point, next to its nearest station.

    ``assignment`` is that of ``station_assignment``, ``parts`` that of
    ``catchment_parts``. Sites meet only catchments that share a map tile.
    """
    sites = assignment.filter(F.col("station_id").isNotNull()).select(
        "run_date", "site_name", "site_latitude", "site_longitude", F.col("station_id").alias("nearest_id"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()
    tiles = parts.select("run_date", "station_id", F.explode("parts").alias("r")).selectExpr(
        "*", f"explode(sequence(floor(array_min(r.lon) / {TILE_DEGREES}), floor(array_max(r.lon) / {TILE_DEGREES}))) as tx",
    ).selectExpr(
        "*", f"explode(sequence(floor(array_min(r.lat) / {TILE_DEGREES}), floor(array_max(r.lat) / {TILE_DEGREES}))) as ty")
    # A point is inside when a line from it crosses the border an odd number of times.
    crossed = """(p, q) -> (p.lat > site_latitude) <> (q.lat > site_latitude) and site_longitude <
        p.lon + (q.lon - p.lon) * (site_latitude - p.lat) / nullif(q.lat - p.lat, 0)"""
    inside = f"size(filter(zip_with(r, concat(slice(r, 2, size(r)), slice(r, 1, 1)), {crossed}), x -> x)) % 2 = 1"
    held = sites.selectExpr(
        "*", f"floor(site_longitude / {TILE_DEGREES}) as tx", f"floor(site_latitude / {TILE_DEGREES}) as ty",
    ).join(tiles, ["run_date", "tx", "ty"]).filter(inside).groupBy("_row").agg(
        F.min("station_id").alias("catchment_id"))
    return sites.join(held, "_row", "left").select(
        "run_date", "site_name", "site_latitude", "site_longitude", "catchment_id", "nearest_id",
        (F.col("catchment_id") == F.col("nearest_id")).alias("agrees"))
