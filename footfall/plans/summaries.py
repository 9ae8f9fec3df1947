"""Stored daily summaries of occupancy, and period reports made from them alone.

A summary holds how often each whole percentage occurred at a site on a date. At
most 48 observations make it small, and summaries merge by adding their counts,
so counts, means and percentiles of any period come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.plans.occupancy import facts_from_rows, numeric, typed
from footfall.sources.lake import read_table_or_empty, write_partitions

SUMMARIES = "site_name string, counts array<struct<pct:int,n:int>>, day date"


def daily_summaries(facts: DataFrame) -> DataFrame:
    """One row per site and date with a numeric observation."""
    by_value = numeric(facts).groupBy("site_name", F.to_date("slot").alias("day"), F.col("occupancy_pct").alias("pct")).agg(
        F.count("*").cast("int").alias("n"))
    return by_value.groupBy("site_name", "day").agg(F.array_sort(F.collect_list(F.struct("pct", "n"))).alias("counts"))


def renew_summaries(rows: DataFrame, new_rows: DataFrame, path: str) -> None:
    """Summarise anew the dates that ``new_rows`` touch, and no others.

    ``rows`` are all occupancy rows, the new ones included; both have site_name,
    capacity_text and as_of. Rows added to a date never take away its last
    observation, so a renewed date always has a summary if it had one.
    """
    touched = typed(new_rows).select(F.to_date("slot").alias("_day")).distinct().checkpoint()
    # A capture just before midnight counts for the next date.
    near = touched.select(F.explode(F.array("_day", F.date_sub("_day", 1))).alias("_day")).distinct()
    own = rows.withColumn("_day", tm.parse_date_prefix("as_of")).join(near, "_day", "left_semi")
    facts = facts_from_rows(own).withColumn("_day", F.to_date("slot")).join(touched, "_day", "left_semi")
    write_partitions(daily_summaries(facts).repartition("day"), path, ["day"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, SUMMARIES)


def period_reports(summaries: DataFrame) -> DataFrame:
    """Occupancy by ISO week, calendar month and all time, for each site and (null site_name) all together."""
    first = summaries.agg(F.min("day").alias("first"))
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("first_day"))
    periods = F.array(period("week", tm.iso_week_start("day")), period("month", F.trunc("day", "month")), period("all", F.col("first")))
    # Every summary counts for its site and for all sites.
    dated = summaries.join(F.broadcast(first)).select(F.inline(periods), "day", "counts", F.explode(F.array("site_name", F.lit(None))).alias("site_name"))
    group = ["period", "first_day", "site_name"]
    days = dated.select(*group, "day").distinct().groupBy(*group).agg(F.count("*").alias("n_days"))
    by_value = dated.select(*group, F.inline("counts")).groupBy(*group, "pct").agg(F.sum("n").alias("n"))
    # At most 101 values in a group.
    whole, upto = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("pct")
    ranked = by_value.withColumns({"n_obs": F.sum("n").over(whole), "below": F.sum("n").over(upto)})
    at = lambda percent: F.min(F.when(F.col("below") * 100 >= F.col("n_obs") * percent, F.col("pct")))
    found = ranked.groupBy(*group).agg(
        F.sum("n").alias("n_obs"), (F.sum(F.col("pct") * F.col("n")) / F.sum("n")).alias("mean_pct"), at(50).alias("p50"), at(90).alias("p90"))
    same = [found[c].eqNullSafe(days[c]) for c in group]
    return found.join(days, same).select(*[found[c] for c in group], "n_obs", "n_days", "mean_pct", "p50", "p90")
