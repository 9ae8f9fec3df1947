"""Capture jobs over a data folder: stored pages to occupancy rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import flows
from footfall.plans import capture as cap
from footfall.plans import changes
from footfall.plans import occupancy as occ
from footfall.plans import summaries as sm
from footfall.session import scratch_path
from footfall.sources.tables import Tables


def capacity_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every site card of the kept stored pages, as raw name and badge text."""
    return cap.capacity_cards(Tables(spark, root).capacity_pages)


def capacity_card_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pages and cards the capture cannot use, with the reason."""
    return cap.card_rejects(Tables(spark, root).capacity_pages)


def capture_occupancy(spark: SparkSession, root: str, out_path: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Occupancy snapshot rows of the stored pages, cleaned and stamped.

    Stores the snapshots and rejects under ``out_path``, by default a fresh
    folder under the session's checkpoint folder.
    """
    out = out_path or scratch_path(spark, "captures")
    return flows.store_captures(spark, Tables(spark, root).capacity_pages, f"{out}/snapshots",
                                f"{out}/rejects", strict=strict)


def snapshot_day_files(spark: SparkSession, root: str, out_path: str | None = None,
                       strict: bool = False) -> DataFrame:
    """The stored snapshots after capturing the pages: one per run and minute, with its object key."""
    out = out_path or scratch_path(spark, "captures")
    capture_occupancy(spark, root, out, strict)
    return cap.read_snapshots(spark, f"{out}/snapshots")


def occupancy_facts_with_pages(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy facts over the table, the lake and the pages not yet captured."""
    t = Tables(spark, root)
    captured = cap.capture(t.capacity_pages).select(*occ.OBS_COLS)
    rows = occ.observations(t.occupancy_store, t.occupancy_lake).unionByName(captured)
    return occ.facts_from_rows(rows)


def occupancy_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days between which a site became lastingly busier or quieter."""
    return changes.occupancy_shifts(occupancy_facts_with_pages(spark, root))


def occupancy_period_reports(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """Weekly, monthly and all-time reports from stored daily summaries.

    The table and the lake are summarised first; then the pages not yet captured
    come in, and only the dates they touch are summarised again.
    """
    t, path = Tables(spark, root), summaries_path or scratch_path(spark, "daily-summaries")
    stored = occ.observations(t.occupancy_store, t.occupancy_lake)
    sm.renew_summaries(stored, stored, path)
    captured = cap.capture(t.capacity_pages).select(*occ.OBS_COLS).checkpoint()
    sm.renew_summaries(stored.unionByName(captured), captured, path)
    return sm.period_reports(sm.read_summaries(spark, path))
