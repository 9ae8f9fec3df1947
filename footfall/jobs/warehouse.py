"""Warehouse checks over a data folder: what the next load adds and what it reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.capture import occupancy_facts_with_pages
from footfall.plans import changes
from footfall.plans import rainfall as rf
from footfall.plans import warehouse as wh
from footfall.plans.dashboard import dashboard
from footfall.plans.estimates import estimates, lost_captures
from footfall.session import scratch_path
from footfall.sources.lake import current_version, replace_table
from footfall.sources.tables import Tables


def lake_delta(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows the occupancy table does not hold yet."""
    t = Tables(spark, root)
    return wh.lake_delta(t.occupancy_lake, t.occupancy_store, wh.OCCUPANCY_TABLE.columns)


def lake_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """The incoming, existing-distinct, written and new row counts of the next load."""
    t = Tables(spark, root)
    return wh.load_counts(t.occupancy_store, t.occupancy_lake, wh.OCCUPANCY_TABLE.columns)


def late_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files that landed more than an hour after their capture."""
    return wh.late_files(Tables(spark, root).occupancy_lake)


def compact_snapshot_days(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge snapshot files into one file per day; files and rows of each day before and after."""
    return wh.compact_days(Tables(spark, root).occupancy_lake, out_path or scratch_path(spark, "snapshot-days"))


def known_rain(spark: SparkSession, root: str) -> DataFrame:
    """The most rain known for each site and slot, as ``value``: stored, archived and new days together."""
    t, columns = Tables(spark, root), ["site_name", "slot", "value"]
    rain = (
        t.rainfall_lake.join(rf.answered_days(t.rain_archive), "run_date", "left_anti").select(*columns)
        .unionByName(rf.backfilled_days(t.venues, t.rain_archive).select(*columns))
        .unionByName(rf.site_rainfall(t.venues, t.rain_responses).select(*columns))
    )
    return rain.groupBy("site_name", "slot").agg(F.max("value").alias("value"))


def _labelled_facts(spark: SparkSession, root: str, rain: DataFrame) -> DataFrame:
    rows = dashboard(occupancy_facts_with_pages(spark, root), Tables(spark, root).venues, rain)
    return rows.select("site_name", "slot", "occupancy_pct", "weather")


def rain_effect_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each site's rain effect over all known weather, with a 95 percent interval."""
    return changes.rain_effect_intervals(_labelled_facts(spark, root, known_rain(spark, root)))


def lost_capture_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy estimated for lost captures, and for known ones to judge the estimates by."""
    venues, rain = Tables(spark, root).venues, known_rain(spark, root).checkpoint()
    rows = _labelled_facts(spark, root, rain).checkpoint()
    return estimates(rows, lost_captures(rows, venues), rain)


def dashboard_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Refresh the dashboard's table from all raw inputs and return it.

    Archived responses replace the stored rain of their days. The old table
    serves until the new one is complete; ``table_path`` defaults to a fresh
    folder under the session's checkpoint folder.
    """
    path = table_path or scratch_path(spark, "dashboard")
    rows = dashboard(occupancy_facts_with_pages(spark, root), Tables(spark, root).venues, known_rain(spark, root))
    replace_table(rows.withColumn("slot_date", F.to_date("slot")), path, "slot_date")
    return spark.read.parquet(current_version(spark, path)).select(*rows.columns)
