"""Capture: stored capacity pages to cleaned, time-stamped occupancy snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import text as tx
from footfall.functions import time as tm
from footfall.operators.card_layout import learned_marks
from footfall.operators.html_cards import extract_cards
from footfall.sources.lake import write_partitions
from footfall.sources.schemas import OCCUPANCY

# Object key of a capture run's snapshot: its local day (twice) and minute.
SNAPSHOT_OBJECT_KEY = "data/%s/gym_%s_%s.parquet"
CAPTURE_MINUTE = ["capture_date", "capture_hhmm"]


def capacity_cards(pages: DataFrame) -> DataFrame:
    """Every card of every kept page as raw name and badge text (fields may be null)."""
    cards = extract_cards(pages)
    return cards.filter(F.col("card_pos").isNotNull()).select(
        "page_id", "card_pos", "site_name", "badge"
    )


def card_rejects(pages: DataFrame) -> DataFrame:
    """Rejected pages (``truncated``, ``not_ready``) and cards (``no_name``, ``no_badge``)."""
    cards = extract_cards(pages)
    return cards.filter(F.col("reason").isNotNull()).select(
        "page_id", "card_pos", "reason", "captured_at"
    )


def snapshot_rows(cards: DataFrame, keep_time: bool = False) -> DataFrame:
    """Usable cards as occupancy rows: cleaned capacity text, stamped with the capture time.

    ``as_of`` is the page's capture instant as local wall time, the same for
    every card of one capture run. ``keep_time`` also keeps ``captured_at``.
    """
    good = cards.filter(F.col("card_pos").isNotNull() & F.col("reason").isNull())
    return good.select(
        "page_id", "card_pos", "site_name",
        tx.clean_capacity("badge").alias("capacity_text"),
        tm.format_wall_time(tm.instant_to_local("captured_at")).alias("as_of"),
        *(["captured_at"] if keep_time else []),
    )


def capture(pages: DataFrame) -> DataFrame:
    """Occupancy snapshot rows of stored pages, one per usable card."""
    return snapshot_rows(extract_cards(pages, ready_only=True))


def capture_redesigned(pages: DataFrame, venues: DataFrame) -> DataFrame:
    """As :func:`capture`, for pages whose class names are not known: those are learned from listed site names."""
    marks = learned_marks(pages, venues)
    if marks is None:
        return capture(pages.limit(0))
    return snapshot_rows(extract_cards(pages, ready_only=True, marks=marks))


def with_capture_minute(rows: DataFrame) -> DataFrame:
    """Add the local day (``yyyy-MM-dd``) and minute (``HHmm``) of ``captured_at``."""
    local = tm.format_wall_time(tm.instant_to_local("captured_at"))
    return rows.withColumns({
        "capture_date": F.substring(local, 1, 10),
        "capture_hhmm": F.concat(F.substring(local, 12, 2), F.substring(local, 15, 2)),
    })


def latest_runs(cards: DataFrame) -> DataFrame:
    """Usable cards of the last capture run with any, for each local minute."""
    good = with_capture_minute(cards.filter(F.col("card_pos").isNotNull() & F.col("reason").isNull()))
    last = F.max("captured_at").over(Window.partitionBy(*CAPTURE_MINUTE))
    return good.withColumn("_last", last).filter("captured_at = _last").select(*cards.columns)


def write_by_minute(rows: DataFrame, folder: str) -> None:
    """Store rows with a ``captured_at`` as one file per capture minute, replacing that minute's file.

    Layout: ``capture_date=<yyyy-MM-dd>/capture_hhmm=<HHmm>/`` under ``folder``.
    """
    stamped = with_capture_minute(rows).drop("captured_at")
    write_partitions(stamped.repartition(*CAPTURE_MINUTE), folder, CAPTURE_MINUTE)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored snapshot row with the object key of its snapshot."""
    schema = ", ".join([*(f"{c} string" for c in OCCUPANCY.names), *(f"{c} string" for c in CAPTURE_MINUTE)])
    key = F.format_string(SNAPSHOT_OBJECT_KEY, "capture_date", "capture_date", "capture_hhmm")
    return spark.read.schema(schema).parquet(folder).select(key.alias("file_key"), *OCCUPANCY.names)
