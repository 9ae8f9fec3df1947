"""Stateful streaming views of the occupancy lake.

The latest captures and the alerts are streaming aggregations whose state store
holds one row per key (a site, or a site and day), checkpointed with the
stream. Update output mode emits only the keys a batch changed, and
``foreachBatch`` writes them into the view table, replacing just the touched
partitions. The day summary needs every distinct row, so it keeps those in a
table by day and not in the state store. Late files are accepted: all three give the same answer in any arrival order, so no watermark is needed and no
row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import text as tx
from footfall.functions import time as tm
from footfall.plans.warehouse import OCCUPANCY_TABLE
from footfall.sources.lake import read_table_or_empty, write_partitions
from footfall.sources.schemas import OCCUPANCY_LAKE
from footfall.streaming.common import (
    adaptive, append_new_rows, file_stream, gathered, replace_partitions_staged, run_until_caught_up,
)

SITE_BUCKETS = 64


def _typed(stream: DataFrame) -> DataFrame:
    ts = tm.parse_wall_time("as_of")
    return stream.select(
        "site_name", "capacity_text", "as_of",
        tx.capacity_pct("capacity_text").alias("occupancy_pct"),
        ts.alias("as_of_ts"),
    )


def _upsert(updates: DataFrame, table_path: str, keys: list[str], partition_col: str) -> None:
    """Replace the rows of ``keys`` present in ``updates``, rewriting only their partitions."""
    spark = updates.sparkSession
    updates = gathered(updates)
    parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
    # Null keys and days match null ones: their rows are replaced and kept like all others.
    touched = F.col(partition_col).isin([p for p in parts if p is not None])
    if None in parts:
        touched = F.coalesce(touched, F.lit(True))
    existing = read_table_or_empty(spark, table_path, updates.schema).filter(touched)
    new = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    kept = existing.join(new, same, "left_anti")
    replace_partitions_staged(kept.unionByName(updates), table_path, [partition_col])
    updates.unpersist()


def stream_latest_occupancy(spark: SparkSession, landing: str, table_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep each site's latest numeric observation (ties: higher pct) as snapshot files land.

    The table is partitioned by a hash bucket of the site name, so a batch
    rewrites only the buckets of the sites it changed.
    """
    rows = _typed(file_stream(spark, landing, OCCUPANCY_LAKE, max_files_per_trigger)).filter(
        F.col("site_name").isNotNull() & F.col("as_of_ts").isNotNull()
        & F.col("occupancy_pct").isNotNull()
    )
    key = tm.epoch_seconds("as_of_ts") * 128 + F.col("occupancy_pct")
    latest = rows.groupBy("site_name").agg(F.max(key).alias("_key"))

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        as_of_ts = tm.from_epoch_seconds(F.floor(F.col("_key") / 128))
        updates = batch.select(
            "site_name",
            tm.format_wall_time(as_of_ts).alias("as_of"),
            tm.round_to_slot(as_of_ts).alias("slot"),
            (F.col("_key") % 128).cast("int").alias("occupancy_pct"),
            F.pmod(F.xxhash64("site_name"), F.lit(SITE_BUCKETS)).cast("int").alias("site_bucket"),
        )
        _upsert(updates, table_path, ["site_name"], "site_bucket")

    writer = (
        latest.writeStream.outputMode("update").foreachBatch(adaptive(write_batch))
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


def stream_site_day_summary(spark: SparkSession, landing: str, table_path: str, rows_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Per site and day: distinct rows, numeric rows and their mean, over the whole stream.

    The distinct rows seen so far are kept in an occupancy table at
    ``rows_path``, by day, so a file seen twice or a copied file counts once.
    A batch summarises the days it touches anew, rows without a day included.
    """
    stream = file_stream(spark, landing, OCCUPANCY_LAKE, max_files_per_trigger)
    spec = OCCUPANCY_TABLE

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch, rows_path, spec.columns, spec.partition_col, spec.partition_of,
                        spec.stored_schema)
        days = [r[0] for r in spec.with_partition(batch).select(spec.partition_col).distinct().collect()]
        touched = F.col(spec.partition_col).isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col(spec.partition_col).isNull()
        summary = (
            spec.read(spark, rows_path)
            .filter(touched & F.col("site_name").isNotNull())
            .withColumn("occupancy_pct", tx.capacity_pct("capacity_text"))
            .groupBy("site_name", F.col(spec.partition_col).alias("day"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count("occupancy_pct").alias("n_numeric"),
                F.avg("occupancy_pct").alias("mean_pct"),
            )
        )
        write_partitions(summary.withColumn("part_day", F.col("day")).hint("rebalance", "part_day"), table_path, ["part_day"])

    writer = stream.writeStream.foreachBatch(adaptive(write_batch)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


def stream_crowding_alerts(spark: SparkSession, landing: str, table_path: str,
                           checkpoint: str, threshold: int = 90,
                           max_files_per_trigger: int | None = None) -> None:
    """One alert per site and day: the earliest capture at or above ``threshold`` percent.

    Ties on capture time go to the higher pct. A late file with an earlier
    crowded capture replaces the alert of that day.
    """
    rows = _typed(file_stream(spark, landing, OCCUPANCY_LAKE, max_files_per_trigger)).filter(
        F.col("site_name").isNotNull() & F.col("as_of_ts").isNotNull()
        & (F.col("occupancy_pct") >= threshold)
    )
    key = tm.epoch_seconds("as_of_ts") * 128 + (127 - F.col("occupancy_pct"))
    first = rows.groupBy("site_name", F.to_date("as_of_ts").alias("day")).agg(
        F.min(key).alias("_key")
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = batch.select(
            "site_name", "day",
            tm.format_wall_time(tm.from_epoch_seconds(F.floor(F.col("_key") / 128))).alias("as_of"),
            (127 - F.col("_key") % 128).cast("int").alias("occupancy_pct"),
            F.col("day").alias("part_day"),
        )
        _upsert(updates, table_path, ["site_name", "day"], "part_day")

    writer = (
        first.writeStream.outputMode("update").foreachBatch(adaptive(write_batch))
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
