"""The table behind the dashboard: every observation with its place, calendar fields and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import time as tm


def dashboard(facts: DataFrame, venues: DataFrame, rain: DataFrame) -> DataFrame:
    """One row per fact, with its site's point and the most rain that ``rain`` holds for its slot.

    Of several points of a site the smallest latitude, then longitude,
    counts. Facts without a point or rain keep nulls there; their weather is
    ``unknown``.
    """
    points = venues.filter("latitude is not null and longitude is not null").groupBy("site_name").agg(
        F.min(F.struct("latitude", "longitude")).alias("_p"))
    wettest = rain.groupBy("site_name", "slot").agg(F.max("value").alias("rain_mm"))
    weather = F.when(F.col("rain_mm") > 0, "wet").when(F.col("rain_mm") == 0, "dry").otherwise("unknown")
    return facts.join(points, "site_name", "left").join(wettest, ["site_name", "slot"], "left").select(
        "site_name", "slot", "occupancy_pct", tm.iso_weekday("slot").alias("weekday"),
        tm.time_of_day("slot").alias("time_of_day"), "_p.latitude", "_p.longitude", "rain_mm",
        weather.alias("weather"))
