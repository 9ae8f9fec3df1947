"""Warehouse loads: fold lake files into duplicate-free tables.

A load is a set union, not an upsert: the new table holds the distinct rows
of the old table and of every lake file (whole-row comparison, nulls equal),
so a corrected value sits beside the old one and rerunning a load changes
nothing. Tables are partitioned by a date so streaming loads can read only
the dates a batch touches (rows without a date go to the null partition).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions import time as tm
from footfall.sources.lake import (
    append_to_table, current_version, lake_has_files, read_table_or_empty, replace_table, scan_lake,
    write_partitions,
)
from footfall.sources.schemas import OCCUPANCY, SITE_RAINFALL


@dataclass(frozen=True)
class TableSpec:
    """Columns of a warehouse table and the date column it is partitioned by."""

    schema: T.StructType
    partition_col: str
    partition_of: callable

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            self.schema.fields + [T.StructField(self.partition_col, T.DateType())]
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(self.partition_col, self.partition_of())

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_table_or_empty(spark, current_version(spark, path), self.stored_schema)


def _as_of_day() -> Column:
    return tm.parse_date_prefix("as_of")


def _slot_day() -> Column:
    return F.to_date("slot")


OCCUPANCY_TABLE = TableSpec(OCCUPANCY, "as_of_date", _as_of_day)
RAINFALL_TABLE = TableSpec(SITE_RAINFALL, "slot_date", _slot_day)


@dataclass(frozen=True)
class LoadReport:
    """Rows in the lake, distinct rows before the load and after it, and whether it wrote."""

    n_incoming: int
    n_existing: int
    n_written: int
    replaced: bool


def refresh_table(spark: SparkSession, spec: TableSpec, lake_prefix: str, table_path: str,
                  lake_schema: T.StructType | None = None) -> LoadReport:
    """Fold every ``.parquet`` object under ``lake_prefix`` into the table at ``table_path``.

    Only a missing table counts as empty; other read errors propagate and
    leave the table as it was. Nothing is written when the lake holds no
    files or the result has no rows. Rows that the table lacks are added to
    their dates and stored rows stay where they are, so a load that fails
    loses none and can simply run again. A table that came with repeated rows
    is replaced once by its distinct rows.
    """
    existing = spec.read(spark, table_path).select(*spec.columns)
    if not lake_has_files(spark, lake_prefix):
        return LoadReport(0, existing.distinct().count(), 0, False)
    incoming = scan_lake(spark, lake_prefix, lake_schema or spec.schema).select(*spec.columns)
    if incoming.isEmpty() and existing.isEmpty():
        return LoadReport(0, 0, 0, False)
    # One aggregation gives the figures and the new rows.
    merged = _tagged_rows(existing, incoming, spec.columns).persist(StorageLevel.DISK_ONLY)
    got = merged.agg(
        F.sum("_lake").alias("n_incoming"),
        F.count(F.when(F.col("_stored") > 0, True)).alias("n_existing"),
        F.count(F.lit(1)).alias("n_written"),
        F.max("_stored").alias("most_copies"),
    ).first()
    append_to_table(spec.with_partition(merged.filter("_stored = 0")),
                    current_version(spark, table_path), spec.partition_col)
    if got["most_copies"] > 1:
        distinct = spec.read(spark, table_path).select(*spec.columns).distinct()
        replace_table(spec.with_partition(distinct), table_path, spec.partition_col)
    merged.unpersist()
    return LoadReport(got["n_incoming"], got["n_existing"], got["n_written"], True)


def _tagged_rows(existing: DataFrame, incoming: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of table and lake, with their copies in each (``_stored``, ``_lake``)."""
    tagged = existing.select(*columns, F.lit(1).alias("_stored"), F.lit(0).alias("_lake")) \
        .unionByName(incoming.select(*columns, F.lit(0).alias("_stored"),
                                     F.lit(1).alias("_lake")))
    return tagged.groupBy(*columns).agg(
        F.sum("_stored").alias("_stored"), F.sum("_lake").alias("_lake")
    )


def load_counts(existing: DataFrame, incoming: DataFrame, columns: list[str]) -> DataFrame:
    """One row: incoming rows, distinct existing rows, rows after the load, and new rows.

    Computed in one aggregation over the tagged union, so nulls compare equal
    exactly as in the load itself.
    """
    totals = _tagged_rows(existing, incoming, columns).agg(
        F.sum("_lake").cast("long").alias("n_incoming"),
        F.count(F.when(F.col("_stored") > 0, True)).alias("n_existing"),
        F.count(F.lit(1)).alias("n_written"),
    )
    return totals.select(
        F.coalesce("n_incoming", F.lit(0)).alias("n_incoming"), "n_existing", "n_written",
        (F.col("n_written") - F.col("n_existing")).alias("n_new"),
    )


def lake_delta(lake: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct lake rows that the table does not hold (nulls equal)."""
    return lake.select(*columns).subtract(table.select(*columns))


def compact_days(lake: DataFrame, folder: str) -> DataFrame:
    """Write the lake's distinct rows as one file per day under ``folder``; the old files stay.

    The day is the date that ``as_of`` begins with; rows without one share a
    file. Returns each day's files and rows before, and its rows after.
    """
    columns = OCCUPANCY_TABLE.columns
    rows = lake.withColumn("day", _as_of_day())
    write_partitions(rows.select(*columns, "day").distinct().repartition("day"), folder, ["day"])
    stored = read_table_or_empty(lake.sparkSession, folder, T.StructType(
        OCCUPANCY.fields + [T.StructField("day", T.DateType())]))
    before = rows.groupBy("day").agg(
        F.count_distinct("file_key").alias("n_files"), F.count("*").alias("n_rows_before"))
    after = stored.groupBy(F.col("day").alias("_day")).agg(F.count("*").alias("n_rows_after"))
    return before.join(after, F.col("day").eqNullSafe(F.col("_day"))).drop("_day")


def late_files(lake: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    """Snapshot files that landed more than ``limit_minutes`` after their capture."""
    per_file = lake.groupBy("file_key").agg(
        F.min(tm.parse_wall_time("as_of")).alias("_captured_local"),
        F.min("landed_at").alias("landed"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    captured = tm.local_to_instant(F.col("_captured_local"))
    delay = (F.unix_micros("landed") - F.unix_micros(captured)).cast("double") / 60_000_000.0
    return per_file.select(
        "file_key", captured.alias("captured"), "landed", delay.alias("delay_minutes"), "n_rows"
    ).filter(F.col("delay_minutes") > limit_minutes)
