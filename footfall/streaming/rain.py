"""Streaming rainfall: keep each run date's site rainfall current as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators import responses as rsp
from footfall.plans import rainfall as rf
from footfall.sources.lake import read_table_or_empty, write_partitions
from footfall.sources.schemas import RAIN_RESPONSES
from footfall.streaming.common import adaptive, file_stream, replace_partitions_staged, run_until_caught_up


def stream_rain_responses(spark: SparkSession, landing: str, venues: DataFrame,
                          seen_path: str, output_path: str, rejects: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Recompute a run date's site rainfall whenever responses of that date arrive.

    Each batch's responses are stored under ``seen_path`` in their own
    (run_date, batch_id) partition, so a replayed batch replaces itself. The
    dates a batch touches are then recomputed from every response seen for
    them, and replace only those dates in the output. Invalid bodies go to
    ``rejects`` with the reason, partitioned in the same way.
    """
    stream = file_stream(spark, landing, RAIN_RESPONSES, max_files_per_trigger)
    seen_schema = T.StructType(RAIN_RESPONSES.fields + [T.StructField("batch_id", T.LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        dates = [r[0] for r in batch.select("run_date").distinct().collect()]
        write_partitions(batch, seen_path, ["run_date", "batch_id"])
        unusable = rsp.rejects(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(unusable, rejects, ["run_date", "batch_id"])
        batch.unpersist()
        if not dates:
            return
        responses = read_table_or_empty(spark, seen_path, seen_schema).filter(
            F.col("run_date").isin(dates)
        ).select("run_date", "requested_at", "body")
        daily = rf.site_rainfall(venues, responses).withColumn("part_date", F.col("run_date"))
        replace_partitions_staged(daily, output_path, ["part_date"])

    writer = stream.writeStream.foreachBatch(adaptive(process)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
