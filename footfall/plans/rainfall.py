"""Rainfall per site: nearest station assignment and slot-aligned readings.

For each run date the job uses the station list of that day's last valid
response, gives every site its nearest station on the WGS-84 ellipsoid (ties
to the station listed first), attaches every listed station sharing the
winner's name, and aligns the day's readings to half-hour slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.operators import responses as rsp
from footfall.operators.nearest import nearest_target
from footfall.operators.reporting import nearest_reporting


def station_sets(stations: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct sets of stations among the groups of ``keys``, and the groups of each.

    One row per group: ``keys``, ``station_set`` (a digest of the stations'
    positions, ids, names and points) and the ``stations`` themselves, which
    come from one response and are few. Most days list the same stations, so
    a search per set does the work of many searches per day.
    """
    fields = ["station_pos", "station_id", "station_name", "t_latitude", "t_longitude"]
    return stations.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct(*fields))).alias("stations")
    ).withColumn("station_set", F.sha2(F.to_json("stations"), 256))


def nearest_of_sets(sites: DataFrame, sets: DataFrame) -> DataFrame:
    """The nearest station to every site in each distinct ``station_set`` of ``sets``.

    Every site is paired with every set, since each pair has an answer of its
    own. A null set, or a site without a point, gives nulls.
    """
    distinct = sets.groupBy("station_set").agg(F.first("stations").alias("stations"))
    targets = distinct.select("station_set", F.inline("stations"))
    # Sites alone are small and would stay in one task, which their pairs with all sets outgrow.
    spread = sites.repartition(sites.sparkSession.sparkContext.defaultParallelism, "site_name")
    return nearest_target(
        spread.crossJoin(distinct.select("station_set")), targets,
        group_cols=["station_set"],
        payload_cols=["station_id", "station_name", "station_pos"],
        order_col="station_pos",
    )


def usable_stations(lists: DataFrame) -> DataFrame:
    """Listed stations with an id and both coordinates, as nearest-search targets."""
    return lists.filter(
        F.col("station_id").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        "run_date", "station_pos", "station_id", "station_name",
        F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"),
    )


def station_assignment(venues: DataFrame, responses: DataFrame,
                       lists: DataFrame | None = None) -> DataFrame:
    """Nearest usable station for each run date and each distinct venues row.

    Run dates are those of the stored responses. Sites with a null coordinate,
    and days without a usable station, get nulls. ``lists`` may pass in the
    day's station lists when the caller has them already.
    """
    if lists is None:
        lists = rsp.last_station_lists(rsp.valid_responses(responses))
    sites = venues.select("site_name", "latitude", "longitude").distinct()
    # Stations per run date: small, and read by the search and by the dates.
    days = responses.select("run_date").distinct().join(
        station_sets(usable_stations(lists), ["run_date"]), "run_date", "left").persist()
    nearest = nearest_of_sets(sites, days).withColumnRenamed("station_set", "_set")
    out = days.select("run_date", "station_set").join(
        nearest, F.col("station_set").eqNullSafe(F.col("_set")))
    return out.select(
        "run_date", "site_name",
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
        "station_id", "station_name", "distance_m", "station_pos",
    )


def site_rainfall(venues: DataFrame, responses: DataFrame, match_on: str = "name") -> DataFrame:
    """Rainfall readings of each site's nearest station per run date, aligned to slots.

    ``match_on='name'`` (the default) attaches every listed station sharing
    the winner's name; ``match_on='id'`` attaches only the winner and adds
    its ``station_id``. A site without a station, or none of whose stations
    has readings, gives one row with null value and slot.
    Rows are distinct.
    """
    valid = rsp.valid_responses(responses)
    # Stations per run date: small, and used by both the search and the name lookup.
    lists = rsp.last_station_lists(valid).persist()
    assigned = station_assignment(venues, responses, lists).select(
        "run_date", "site_name", F.col("station_name").alias("nearest_station"), "station_id",
    )
    # Responses repeat each other's readings, and sites share stations: distinct before the join.
    reads = rsp.readings(valid).filter(F.col("station_id").isNotNull()).select(
        "run_date", "station_id", "value", tm.round_to_slot("reading_ts").alias("slot"),
    ).distinct()
    # Both sides are distinct, so what they join to is too; it is far larger than either.
    if match_on == "id":
        rows = assigned.distinct().join(reads, ["run_date", "station_id"], "left")
        keys = ["run_date", "site_name", "nearest_station", "station_id"]
    elif match_on == "name":
        names = usable_stations(lists).select(
            "run_date", "station_id", F.col("station_name").alias("nearest_station")).distinct()
        reads = names.join(reads, ["run_date", "station_id"]).drop("station_id").distinct()
        rows = assigned.drop("station_id").distinct().join(reads, ["run_date", "nearest_station"], "left")
        keys = ["run_date", "site_name", "nearest_station"]
    else:
        raise ValueError("match_on must be 'name' or 'id'")
    return rows.select(*keys, "value", "slot")


def answered_days(responses: DataFrame) -> DataFrame:
    """The run dates with a valid response."""
    return rsp.valid_responses(responses).select("run_date").distinct()


def backfilled_days(venues: DataFrame, archive: DataFrame) -> DataFrame:
    """Site rainfall of the run dates with a valid archived response, with the day's object key."""
    key = F.format_string(DAILY_OBJECT_KEY, F.date_format("run_date", "yyyy-MM-dd"))
    return site_rainfall(venues, archive.join(answered_days(archive), "run_date", "left_semi")).select(
        key.alias("file_key"), "run_date", "site_name", "nearest_station", "value", "slot")


def point_repairs(venues: DataFrame, fixed: DataFrame, responses: DataFrame) -> DataFrame:
    """Rainfall rows that only the old site points give (``remove``) or only the fixed ones (``add``)."""
    columns = ["run_date", "site_name", "nearest_station", "value", "slot"]
    old = site_rainfall(venues, responses).select(*columns, F.lit("remove").alias("change"))
    new = site_rainfall(fixed, responses).select(*columns, F.lit("add").alias("change"))
    # Both sides are distinct, so a row found twice is in both.
    return old.unionByName(new).groupBy(*columns).agg(
        F.count("*").alias("_n"), F.first("change").alias("change")
    ).filter("_n = 1").select("change", *columns)


def far_assignments(assignment: DataFrame, limit_m: float = 5000.0) -> DataFrame:
    """Assignments whose station is more than ``limit_m`` metres away."""
    return assignment.filter(F.col("distance_m") > limit_m).select(
        "run_date", "site_name", "station_id", "station_name", "distance_m"
    )


def service_areas(assignment: DataFrame) -> DataFrame:
    """Per run date and station: sites served, farthest and mean distance."""
    return (
        assignment.filter(F.col("station_id").isNotNull())
        .groupBy("run_date", "station_id")
        .agg(
            F.max("station_name").alias("station_name"),
            F.count(F.lit(1)).alias("n_sites"),
            F.max("distance_m").alias("max_distance_m"),
            F.avg("distance_m").alias("mean_distance_m"),
        )
    )


def silent_stations(responses: DataFrame) -> DataFrame:
    """Stations in a day's list that report no reading with a value that day."""
    valid = rsp.valid_responses(responses)
    lists = rsp.last_station_lists(valid).filter(F.col("station_id").isNotNull())
    reporting = (
        rsp.readings(valid)
        .filter(F.col("station_id").isNotNull() & F.col("value").isNotNull())
        .select("run_date", "station_id")
        .distinct()
    )
    w = Window.partitionBy("run_date", "station_id").orderBy("station_pos")
    first = lists.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return first.join(reporting, ["run_date", "station_id"], "left_anti").select(
        "run_date", "station_id", "station_name"
    )


def station_list_changes(responses: DataFrame) -> DataFrame:
    """Stations listed by some but not all of a day's valid responses."""
    valid = rsp.valid_responses(responses).withColumn("_rid", F.monotonically_increasing_id())
    per_day = valid.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max("requested_at").alias("_last_at"),
    )
    listed = valid.select(
        "run_date", "requested_at", "_rid",
        F.explode(F.array_distinct(F.transform("_b.data.stations", lambda s: s["id"])))
        .alias("station_id"),
    ).filter(F.col("station_id").isNotNull())
    counted = listed.join(per_day, "run_date").groupBy("run_date", "station_id").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.first("n_responses").alias("n_responses"),
        F.max(F.col("requested_at") == F.col("_last_at")).alias("in_last"),
    )
    return counted.filter(F.col("n_listed") < F.col("n_responses")).select(
        "run_date", "station_id", "n_listed", "n_responses", "in_last"
    )


def unlisted_station_readings(responses: DataFrame) -> DataFrame:
    """Count of reading entries per run date and station id missing from their body's list."""
    valid = rsp.valid_responses(responses)
    return rsp.unlisted_station_entries(valid).groupBy("run_date", "station_id").agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def missing_responses(responses: DataFrame) -> DataFrame:
    """Expected half-hour requests (07:00-22:30) of each run date without a valid response."""
    p = rsp.parse_responses(responses)
    seen = p.groupBy("run_date", "requested_at").agg(
        F.max(F.col("status") == "valid").alias("_has_valid"),
        F.max(F.col("status") != "valid").alias("_has_invalid"),
    )
    expected = responses.select("run_date").distinct().select(
        "run_date", F.explode(tm.day_slots("run_date")).alias("requested_at")
    )
    joined = expected.join(seen, ["run_date", "requested_at"], "left")
    return joined.filter(F.coalesce(F.col("_has_valid"), F.lit(False)) == F.lit(False)).select(
        "run_date", "requested_at",
        F.coalesce(F.col("_has_invalid"), F.lit(False)).alias("has_invalid"),
    )


def station_daily_rainfall(responses: DataFrame) -> DataFrame:
    """Total rainfall per station and local day; one value (the greatest) per reading time."""
    reads = rsp.readings(rsp.valid_responses(responses)).filter(
        F.col("station_id").isNotNull()
        & F.col("reading_ts").isNotNull()
        & F.col("value").isNotNull()
    )
    per_time = reads.groupBy("station_id", "reading_ts").agg(F.max("value").alias("value"))
    return per_time.groupBy("station_id", F.to_date("reading_ts").alias("day")).agg(
        F.sum("value").alias("total_mm"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("value").alias("max_mm"),
    )


def rainfall_with_fallback(venues: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run date, site and slot: the nearest station that reported in that slot.

    Only stations of the day's list with an id and coordinates count; the
    value is the greatest of that station's readings in the slot. Slots in
    which no listed station reported are absent.
    """
    return reports_near(venues, responses, 1).select("run_date", "site_name", "slot", F.inline("found")).select(
        "run_date", "site_name", "slot", "station_id", "distance_m", "value")


def reports_near(venues: DataFrame, responses: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest stations reporting in each slot, ``found``, for every distinct site with a point.

    A station reports with the greatest of its readings in the slot.
    """
    valid = rsp.valid_responses(responses)
    reads = rsp.readings(valid).filter("station_id is not null and value is not null").groupBy(
        "run_date", tm.round_to_slot("reading_ts").alias("slot"), "station_id").agg(F.max("value").alias("value"))
    sites = venues.select("site_name", "latitude", "longitude").distinct().filter("latitude is not null and longitude is not null")
    return nearest_reporting(sites, usable_stations(rsp.last_station_lists(valid)), reads.filter("slot is not null"), k)


def blended_rainfall(venues: DataFrame, responses: DataFrame, k: int = 3) -> DataFrame:
    """Rain at each site and slot from its ``k`` nearest reporting stations, weighted by 1 / distance squared.

    Stations at the site itself decide alone, by their plain mean. A station
    reports with the greatest of its readings in the slot. Sites without a point
    and slots without a reporting station are left out.
    """
    values = reports_near(venues, responses, k).select("run_date", "site_name", "latitude", "longitude", "slot", F.inline("found"))
    here, weight = F.col("distance_m") == 0, 1 / F.col("distance_m") ** 2
    weighted = F.sum(F.when(~here, F.col("value") * weight)) / F.sum(F.when(~here, weight))
    return values.groupBy("run_date", "site_name", F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"), "slot").agg(
        F.coalesce(F.avg(F.when(here, F.col("value"))), weighted).alias("rain_mm"),
        F.count("*").cast("int").alias("n_stations"), F.min("distance_m").alias("nearest_m"))


# Request time parameter: local wall time in ISO-8601 form without an offset.
REQUEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Object key of a run date's site rainfall file.
DAILY_OBJECT_KEY = "rainfall/rainfall_%s.parquet"


def request_schedule(responses: DataFrame) -> DataFrame:
    """The half-hour requests (07:00-22:30) of every run date, with what is stored for each.

    One row per run date and expected request: the request time as a
    parameter text, how many stored responses carry that time (any status),
    and the object key the day's rainfall file is written under. A
    collector or backfill works through the rows with ``n_stored = 0``.
    """
    stored = responses.groupBy("run_date", "requested_at").agg(
        F.count(F.lit(1)).alias("n_stored"))
    expected = responses.select("run_date").distinct().select(
        "run_date", F.explode(tm.day_slots("run_date")).alias("requested_at"))
    return expected.join(stored, ["run_date", "requested_at"], "left").select(
        "run_date", "requested_at",
        F.date_format("requested_at", REQUEST_TIME_FORMAT).alias("request_time"),
        F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
        F.format_string(DAILY_OBJECT_KEY, F.date_format("run_date", "yyyy-MM-dd"))
        .alias("output_key"),
    )
