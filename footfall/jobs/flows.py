"""The scheduled flows: capture or compute, land in the lake, then load the warehouse.

Each flow takes its inputs as DataFrames and its storage locations as
paths, and returns the :class:`~footfall.plans.warehouse.LoadReport` of the
load it ends with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import responses as rsp
from footfall.operators.html_cards import extract_cards
from footfall.plans import capture as cap
from footfall.plans import rainfall as rf
from footfall.plans import warehouse as wh
from footfall.plans.names import with_one_name
from footfall.session import scratch_path
from footfall.sources.lake import replace_table, write_partitions


def refresh_occupancy_table(spark: SparkSession, lake_prefix: str, table_path: str) -> wh.LoadReport:
    """Fold every occupancy snapshot under ``lake_prefix`` into the occupancy table."""
    return wh.refresh_table(spark, wh.OCCUPANCY_TABLE, lake_prefix, table_path)


def refresh_rainfall_table(spark: SparkSession, lake_prefix: str, table_path: str) -> wh.LoadReport:
    """Fold every daily rainfall file under ``lake_prefix`` into the rainfall table."""
    return wh.refresh_table(spark, wh.RAINFALL_TABLE, lake_prefix, table_path)


def store_captures(spark: SparkSession, pages: DataFrame, snapshots: str, rejects: str,
                   replace_minute: bool = True, strict: bool = False) -> DataFrame:
    """Capture stored pages: one snapshot per run under its day folder, rejects set aside.

    Of runs in the same local minute the last one replaces the others as a
    whole, unless ``replace_minute`` is false: then their rows share a
    snapshot. Unusable pages and cards go to ``rejects`` with the reason;
    ``strict`` fails on a card without name or badge before anything is
    stored. Returns the rows of every run (see ``capture``).
    """
    # The pages are parsed once; what they hold is small and read three times.
    parsed = scratch_path(spark, "cards")
    extract_cards(pages).write.parquet(parsed)
    cards = spark.read.parquet(parsed)
    rejected = cards.filter(F.col("reason").isNotNull())
    if strict and not rejected.filter(F.col("card_pos").isNotNull()).isEmpty():
        raise ValueError("A card has no name or no badge")
    cap.write_by_minute(rejected.select("page_id", "card_pos", "reason", "captured_at"), rejects)
    stored = cap.snapshot_rows(cap.latest_runs(cards) if replace_minute else cards, keep_time=True)
    cap.write_by_minute(stored.drop("page_id", "card_pos"), snapshots)
    return cap.snapshot_rows(cards)


def capture_and_load_occupancy(spark: SparkSession, pages: DataFrame, lake_prefix: str,
                               table_path: str, rejects: str,
                               snapshot_folder: str = "captures") -> wh.LoadReport:
    """Capture stored pages into snapshots under the lake, then refresh the occupancy table.

    Every run's rows reach the table, also those of runs in the same minute.
    ``rejects`` lies outside the lake, where the load does not read it.
    """
    store_captures(spark, pages, f"{lake_prefix.rstrip('/')}/{snapshot_folder}", rejects,
                   replace_minute=False)
    return refresh_occupancy_table(spark, lake_prefix, table_path)


def repair_site_names(spark: SparkSession, venues: DataFrame, table_path: str) -> None:
    """Bring each site's rows in the occupancy table under one name; the old table serves until the new one is whole."""
    spec = wh.OCCUPANCY_TABLE
    rows = spec.read(spark, table_path).select(*spec.columns)
    replace_table(spec.with_partition(with_one_name(rows, venues)), table_path, spec.partition_col)


def store_daily_rainfall(venues: DataFrame, responses: DataFrame, days: str, rejects: str,
                         strict: bool = False) -> None:
    """Compute site rainfall and store one file per run date, replacing only those dates.

    Unusable responses go to ``rejects`` by run date, with the reason;
    ``strict`` fails on one before anything is stored.
    """
    _set_aside(responses, rejects, strict)
    write_partitions(rf.site_rainfall(venues, responses).repartition("run_date"), days, ["run_date"])


def _set_aside(responses: DataFrame, rejects: str, strict: bool) -> None:
    unusable = rsp.rejects(responses)
    if strict and not unusable.isEmpty():
        raise ValueError("A stored response is not valid")
    write_partitions(unusable.repartition("run_date"), rejects, ["run_date"])


def backfill_rainfall(venues: DataFrame, archive: DataFrame, lake: str, rejects: str,
                      strict: bool = False) -> None:
    """Compute past days from archived responses and replace those days in the rainfall lake.

    ``lake`` is partitioned by ``run_date``; its rows carry their object key.
    Days without a valid archived response stay as they are.
    """
    _set_aside(archive, rejects, strict)
    write_partitions(rf.backfilled_days(venues, archive).repartition("run_date"), lake, ["run_date"])


def rainfall_then_load(spark: SparkSession, venues: DataFrame, responses: DataFrame,
                       lake_prefix: str, table_path: str, rejects: str,
                       daily_folder: str = "daily") -> wh.LoadReport:
    """Compute site rainfall of the response days, land each day in the lake, then load.

    Each computed run date replaces only its own lake partition; ``rejects``
    lies outside the lake.
    """
    store_daily_rainfall(venues, responses, f"{lake_prefix.rstrip('/')}/{daily_folder}", rejects)
    return refresh_rainfall_table(spark, lake_prefix, table_path)
