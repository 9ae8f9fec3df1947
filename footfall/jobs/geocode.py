"""Site-list jobs over a data folder: geocoding, fixes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import geocode as geo
from footfall.plans import occupancy as occ
from footfall.session import scratch_path
from footfall.sources.lake import read_site_list, write_site_list
from footfall.sources.tables import Tables


def geocode_sites(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Geocode the roster, apply hand fixes, write the site list CSV and return it as read back.

    ``out_path`` defaults to a fresh folder under the session's checkpoint folder.
    """
    t = Tables(spark, root)
    sites = geo.geocode(t.site_roster, t.geo_candidates, t.point_fixes)
    path = out_path or scratch_path(spark, "site-list")
    write_site_list(sites, path)
    return read_site_list(spark, path)


def apply_point_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Venues with hand fixes applied; ``fixed`` marks corrected rows."""
    t = Tables(spark, root)
    return geo.apply_fixes(t.venues, t.point_fixes)


def geocode_misses(spark: SparkSession, root: str) -> DataFrame:
    """Roster names the gazetteer cannot place."""
    t = Tables(spark, root)
    return geo.geocode_misses(t.site_roster, t.geo_candidates, t.point_fixes)


def shared_point_sites(spark: SparkSession, root: str) -> DataFrame:
    """Different sites geocoded to exactly the same point."""
    return geo.shared_points(Tables(spark, root).venues)


def candidate_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each listed point and every gazetteer candidate of its name."""
    t = Tables(spark, root)
    return geo.candidate_distances(t.venues, t.geo_candidates)


def nearby_sites(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of listed sites within one kilometre."""
    return geo.nearby_sites(Tables(spark, root).venues)


def quiet_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For each busy cell, the nearest much quieter site within 3 km."""
    t = Tables(spark, root)
    cells = occ.heatmap(occ.facts(t.occupancy_store, t.occupancy_lake))
    return geo.quiet_alternatives(cells, t.venues)
