"""Streaming warehouse loads: keep a table duplicate-free as files land.

No watermark is used: a file is accepted however late it lands, because the
table itself is the state that decides whether a row is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.html_cards import extract_cards
from footfall.plans import capture as cap
from footfall.plans.warehouse import OCCUPANCY_TABLE, RAINFALL_TABLE, TableSpec
from footfall.sources.lake import write_partitions
from footfall.sources.schemas import CAPACITY_PAGES, OCCUPANCY_LAKE, RAINFALL_LAKE
from footfall.streaming.common import adaptive, append_new_rows, file_stream, run_until_caught_up


def _merge_writer(stream: DataFrame, spec: TableSpec, table_path: str, checkpoint: str):
    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch, table_path, spec.columns, spec.partition_col,
                        spec.partition_of, spec.stored_schema)

    return stream.writeStream.foreachBatch(adaptive(merge_batch)).option("checkpointLocation", checkpoint)


def stream_occupancy_merge(spark: SparkSession, landing: str, table_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append each landed snapshot file's new rows to the occupancy table, once."""
    stream = file_stream(spark, landing, OCCUPANCY_LAKE, max_files_per_trigger)
    run_until_caught_up(_merge_writer(stream, OCCUPANCY_TABLE, table_path, checkpoint))


def stream_rainfall_merge(spark: SparkSession, landing: str, table_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append each landed daily rainfall file's new rows to the rainfall table, once."""
    stream = file_stream(spark, landing, RAINFALL_LAKE, max_files_per_trigger)
    run_until_caught_up(_merge_writer(stream, RAINFALL_TABLE, table_path, checkpoint))


def stream_page_capture(spark: SparkSession, landing: str, table_path: str, rejects_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Capture pages as their files land; append new snapshot rows and quarantine rejects.

    Rejects of a batch are written to their own ``batch_id`` partition, so a
    replayed batch replaces rather than repeats them.
    """
    stream = file_stream(spark, landing, CAPACITY_PAGES, max_files_per_trigger)
    spec = OCCUPANCY_TABLE

    def capture_batch(batch: DataFrame, batch_id: int) -> None:
        cards = extract_cards(batch).persist()
        rejects = cards.filter(F.col("reason").isNotNull()).select(
            "page_id", "card_pos", "reason", "captured_at", F.lit(batch_id).alias("batch_id")
        )
        write_partitions(rejects, rejects_path, ["batch_id"])
        rows = cap.snapshot_rows(cards)
        append_new_rows(rows, table_path, spec.columns, spec.partition_col,
                        spec.partition_of, spec.stored_schema)
        cards.unpersist()

    writer = stream.writeStream.foreachBatch(adaptive(capture_batch)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
