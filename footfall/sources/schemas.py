"""Declared schemas of every stored input and of the tables the jobs keep.

Nothing is inferred: every read names its schema, so a changed upstream file
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

# Geocoded site list (one row per site in practice).
VENUES = T.StructType([
    T.StructField("site_name", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

# Site names as typed by the operator.
SITE_ROSTER = T.StructType([T.StructField("site_name", S)])

# Gazetteer answers: up to a few ranked candidate points per name.
GEO_CANDIDATES = T.StructType([
    T.StructField("site_name", S),
    T.StructField("rank", T.IntegerType()),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

# Hand corrections of site coordinates.
POINT_FIXES = VENUES

# Stored capacity pages, one per listing page and capture run.
CAPACITY_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", S),
])

# Occupancy rows as the capture writes them and the warehouse stores them.
OCCUPANCY = T.StructType([
    T.StructField("site_name", S),
    T.StructField("capacity_text", S),
    T.StructField("as_of", S),
])

# Occupancy snapshot rows in the lake, with the object they came from.
OCCUPANCY_LAKE = T.StructType([
    T.StructField("file_key", S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("site_name", S),
    T.StructField("capacity_text", S),
    T.StructField("as_of", S),
])

# Rainfall per site and slot as the warehouse stores it.
SITE_RAINFALL = T.StructType([
    T.StructField("site_name", S),
    T.StructField("nearest_station", S),
    T.StructField("value", D),
    T.StructField("slot", T.TimestampNTZType()),
])

# Daily rainfall files in the lake.
RAINFALL_LAKE = T.StructType([
    T.StructField("file_key", S),
    T.StructField("site_name", S),
    T.StructField("nearest_station", S),
    T.StructField("value", D),
    T.StructField("slot", T.TimestampNTZType()),
    T.StructField("run_date", T.DateType()),
])

# Site rainfall of one run date, as the daily job writes it.
SITE_RAINFALL_DAILY = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("site_name", S),
    T.StructField("nearest_station", S),
    T.StructField("value", D),
    T.StructField("slot", T.TimestampNTZType()),
])

# Stored responses of the rainfall service, one per request.
RAIN_RESPONSES = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("body", S),
])

# Land outlines: corner points in order, joined by straight lines in degrees.
REGION_OUTLINES = T.StructType([
    T.StructField("region", S),
    T.StructField("ring", T.ArrayType(T.StructType([
        T.StructField("latitude", D),
        T.StructField("longitude", D),
    ]))),
])

# The parts of a rainfall response body that the jobs read.
RESPONSE_BODY = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(T.StructType([
            T.StructField("id", S),
            T.StructField("name", S),
            T.StructField("location", T.StructType([
                T.StructField("latitude", D),
                T.StructField("longitude", D),
            ])),
        ]))),
        T.StructField("readings", T.ArrayType(T.StructType([
            T.StructField("timestamp", S),
            T.StructField("data", T.ArrayType(T.StructType([
                T.StructField("stationId", S),
                T.StructField("value", D),
            ]))),
        ]))),
    ])),
])

TABLES = {
    "venues": VENUES,
    "site_roster": SITE_ROSTER,
    "geo_candidates": GEO_CANDIDATES,
    "point_fixes": POINT_FIXES,
    "capacity_pages": CAPACITY_PAGES,
    "occupancy_lake": OCCUPANCY_LAKE,
    "occupancy_store": OCCUPANCY,
    "rainfall_lake": RAINFALL_LAKE,
    "rain_archive": RAIN_RESPONSES,
    "rain_responses": RAIN_RESPONSES,
    "region_outlines": REGION_OUTLINES,
}
