"""Rainfall reports over a data folder, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import flows
from footfall.operators import responses as rsp
from footfall.plans import catchments as ct
from footfall.plans import rainfall as rf
from footfall.plans import station_history as hs
from footfall.plans.geocode import apply_fixes
from footfall.session import scratch_path
from footfall.sources.schemas import SITE_RAINFALL_DAILY
from footfall.sources.tables import Tables


def site_rainfall_daily(spark: SparkSession, root: str, out_path: str | None = None,
                        strict: bool = False) -> DataFrame:
    """For each run date, every site's nearest-station readings aligned to half-hour slots.

    Stores one file per run date, and the unusable responses, under
    ``out_path`` (by default a fresh folder under the session's checkpoint
    folder) and returns the stored days.
    """
    t, out = Tables(spark, root), out_path or scratch_path(spark, "site-rainfall")
    flows.store_daily_rainfall(t.venues, t.rain_responses, f"{out}/days", f"{out}/rejects", strict)
    return spark.read.schema(SITE_RAINFALL_DAILY).parquet(f"{out}/days").select(*SITE_RAINFALL_DAILY.names)


def rainfall_point_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall rows to remove and to add after hand fixes moved sites."""
    t = Tables(spark, root)
    fixed = apply_fixes(t.venues, t.point_fixes).select("site_name", "latitude", "longitude")
    return rf.point_repairs(t.venues, fixed, t.rain_archive.unionByName(t.rain_responses))


def site_rainfall_by_station_id(spark: SparkSession, root: str) -> DataFrame:
    """As the daily job, but only the winning station itself attaches (joined by id)."""
    t = Tables(spark, root)
    return rf.site_rainfall(t.venues, t.rain_responses, match_on="id").select(
        "run_date", "site_name", "nearest_station", "station_id", "value", "slot"
    )


def site_station_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Nearest rain station and distance for every site and run date."""
    t = Tables(spark, root)
    return rf.station_assignment(t.venues, t.rain_responses).drop("station_pos")


def far_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose nearest station is more than 5 km away."""
    t = Tables(spark, root)
    return rf.far_assignments(rf.station_assignment(t.venues, t.rain_responses))


def station_service_areas(spark: SparkSession, root: str) -> DataFrame:
    """Sites served by each station per run date, with farthest and mean distance."""
    t = Tables(spark, root)
    return rf.service_areas(rf.station_assignment(t.venues, t.rain_responses))


def rain_response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses that cannot be used, with the reason."""
    return rsp.rejects(Tables(spark, root).rain_responses)


def rain_station_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, the station list of the day's last valid response."""
    valid = rsp.valid_responses(Tables(spark, root).rain_responses)
    return rsp.last_station_lists(valid)


def rain_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading entry of valid responses with its local reading time."""
    valid = rsp.valid_responses(Tables(spark, root).rain_responses)
    return rsp.readings(valid)


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Listed stations that report no reading on their run date."""
    return rf.silent_stations(Tables(spark, root).rain_responses)


def station_list_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations that come and go between a day's responses."""
    return rf.station_list_changes(Tables(spark, root).rain_responses)


def station_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Station names shared by several station ids in a day's list."""
    from pyspark.sql import functions as F

    lists = rain_station_lists(spark, root).filter(
        F.col("station_id").isNotNull() & F.col("station_name").isNotNull()
    )
    return (
        lists.groupBy("run_date", "station_name")
        .agg(F.array_sort(F.collect_set("station_id")).alias("station_ids"))
        .withColumn("n_ids", F.size("station_ids").cast("long"))
        .filter(F.col("n_ids") >= 2)
        .select("run_date", "station_name", "n_ids", "station_ids")
    )


def unlisted_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading entries whose station is missing from the same response's list."""
    return rf.unlisted_station_readings(Tables(spark, root).rain_responses)


def missing_rain_responses(spark: SparkSession, root: str) -> DataFrame:
    """Expected half-hour requests without a usable response."""
    return rf.missing_responses(Tables(spark, root).rain_responses)


def station_daily_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Total rainfall per station and local day."""
    return rf.station_daily_rainfall(Tables(spark, root).rain_responses)


def rainfall_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall per site and slot from the nearest station that reported in that slot."""
    t = Tables(spark, root)
    return rf.rainfall_with_fallback(t.venues, t.rain_responses)


def station_catchments(spark: SparkSession, root: str) -> DataFrame:
    """The land nearest to every rain station per run date, as polygons."""
    t = Tables(spark, root)
    return ct.catchments(t.rain_responses, t.region_outlines)


def station_catchment_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites inside each station's catchment, checked against the nearest-station assignment."""
    t = Tables(spark, root)
    return ct.catchment_sites(rf.station_assignment(t.venues, t.rain_responses),
                              ct.catchment_parts(t.rain_responses, t.region_outlines))


def rain_request_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every expected half-hour rainfall request per run date, with stored counts and output key."""
    return rf.request_schedule(Tables(spark, root).rain_responses)


def blended_site_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Rain per site and slot from the three nearest reporting stations, archived days included."""
    t = Tables(spark, root)
    return rf.blended_rainfall(t.venues, t.rain_archive.unionByName(t.rain_responses))


def station_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Store the daily station lists as validity intervals, and return them as stored."""
    t, path = Tables(spark, root), table_path or scratch_path(spark, "station-history")
    return hs.store_history(t.rain_archive.unionByName(t.rain_responses), path)
