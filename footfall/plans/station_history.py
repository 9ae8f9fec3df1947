"""Daily station lists kept as validity intervals, so that a past date gives the stations valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators import responses as rsp
from footfall.sources.lake import current_version, replace_table

VERSION = ["station_id", "station_name", "latitude", "longitude"]
HISTORY = "station_id string, station_name string, latitude double, longitude double, valid_from date, valid_to date, n_days int"


def intervals(days: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per station version and run of successive listed days that all hold it.

    ``days`` has the ``run_date`` of every listed day, ``lists`` the versions of
    each. A run ends on the day before the next listed day; the last one is open.
    """
    # One row per date.
    order = Window.orderBy("run_date")
    numbered = days.distinct().select(
        "run_date", F.row_number().over(order).alias("number"), F.date_sub(F.lead("run_date").over(order), 1).alias("until"))
    held = lists.select("run_date", *VERSION).distinct().join(numbered, "run_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*VERSION).orderBy("number"))
    return held.withColumn("run", run).groupBy(*VERSION, "run").agg(
        F.min("run_date").alias("valid_from"), F.max_by("until", "number").alias("valid_to"), F.count("*").cast("int").alias("n_days"),
    ).drop("run")


def store_history(responses: DataFrame, path: str) -> DataFrame:
    """Write the intervals of all valid responses as the table at ``path``, and read them back."""
    valid = rsp.valid_responses(responses)
    found = intervals(valid.select("run_date"), rsp.last_station_lists(valid))
    replace_table(found.withColumn("from_year", F.year("valid_from")), path, "from_year")
    spark = responses.sparkSession
    return spark.read.schema(HISTORY + ", from_year int").parquet(current_version(spark, path)).drop("from_year")


def stations_on(history: DataFrame, dates: DataFrame) -> DataFrame:
    """The stations valid on each ``date`` of ``dates``; none before the first listed day.

    Intervals and dates meet by month, so no date is compared with all intervals.
    """
    asked = dates.select("date").distinct()
    last = asked.agg(F.max("date").alias("last"))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(F.coalesce("valid_to", "last"), "month"), F.expr("interval 1 month"))
    by_month = history.join(F.broadcast(last)).filter("valid_from <= last").withColumn("month", F.explode(months))
    return asked.withColumn("month", F.trunc("date", "month")).join(by_month, "month").filter(
        "valid_from <= date and (valid_to is null or valid_to >= date)").select("date", *VERSION)
