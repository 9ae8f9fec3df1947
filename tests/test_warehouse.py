"""Warehouse loads: set-union semantics, reported figures and idempotence."""

import os

import pytest
from pyspark.sql import functions as F

from footfall.jobs import flows
from footfall.plans import warehouse as wh
from footfall.sources.lake import replace_table

COLS = "site_name string, capacity_text string, as_of string"


def _table_rows(spark, path):
    df = wh.OCCUPANCY_TABLE.read(spark, path).select(*wh.OCCUPANCY_TABLE.columns)
    return sorted(tuple(r) for r in df.collect())


def test_refresh_is_a_distinct_union_with_figures(spark, tmp_path):
    table, lake = str(tmp_path / "table"), str(tmp_path / "lake")
    existing = [("a", "10", "2024-03-04 07:00:00"), ("a", "10", "2024-03-04 07:00:00"),
                ("b", None, "2024-03-04 07:00:00"), ("c", "Closed", "2024-03-04 07:30:00")]
    replace_table(wh.OCCUPANCY_TABLE.with_partition(spark.createDataFrame(existing, COLS)),
                  table, wh.OCCUPANCY_TABLE.partition_col)
    file1 = [("a", "10", "2024-03-04 07:00:00"), ("b", None, "2024-03-04 07:00:00"),
             ("d", "55", "2024-03-05 08:00:00")]
    file2 = [("d", "55", "2024-03-05 08:00:00"), ("e", "", "bad time"),
             ("a", "12", "2024-03-04 07:00:00")]
    spark.createDataFrame(file1, COLS).write.parquet(f"{lake}/snapshots/2024-03-04/f1")
    spark.createDataFrame(file2, COLS).write.parquet(f"{lake}/snapshots/2024-03-05/f2")
    with open(os.path.join(lake, "readme.txt"), "w") as fh:
        fh.write("not data\n")

    report = flows.refresh_occupancy_table(spark, lake, table)
    want = sorted(set(existing) | set(file1) | set(file2), key=lambda r: tuple(map(str, r)))
    got = _table_rows(spark, table)
    assert sorted(got, key=lambda r: tuple(map(str, r))) == want
    assert report.n_incoming == 6
    assert report.n_existing == 3
    assert report.n_written == len(want) == 6
    assert report.replaced

    again = flows.refresh_occupancy_table(spark, lake, table)
    assert _table_rows(spark, table) == got
    assert (again.n_existing, again.n_written) == (6, 6)


def test_empty_lake_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = [("a", "10", "2024-03-04 07:00:00")]
    replace_table(wh.OCCUPANCY_TABLE.with_partition(spark.createDataFrame(rows, COLS)),
                  table, wh.OCCUPANCY_TABLE.partition_col)
    report = flows.refresh_occupancy_table(spark, str(tmp_path / "no-lake"), table)
    assert not report.replaced and report.n_written == 0 and report.n_existing == 1
    assert _table_rows(spark, table) == [("a", "10", "2024-03-04 07:00:00")]


def test_a_failed_replacement_loses_no_row(spark, tmp_path):
    spec, table, lake = wh.OCCUPANCY_TABLE, str(tmp_path / "table"), str(tmp_path / "lake")
    old = [("a", "10", "2024-03-04 07:00:00"), ("b", None, "bad time")]
    rows = spec.with_partition(spark.createDataFrame(old, COLS))
    replace_table(rows, table, spec.partition_col)
    broken = rows.withColumn("site_name", F.when(F.col("site_name") == "a", "a")
                             .otherwise(F.raise_error(F.lit("disk full")).cast("string")))
    with pytest.raises(Exception, match="disk full"):
        replace_table(broken, table, spec.partition_col)
    assert _table_rows(spark, table) == old

    new = ("c", "Closed", "2024-03-05 07:00:00")
    spark.createDataFrame([new], COLS).write.parquet(lake)
    flows.refresh_occupancy_table(spark, lake, table)
    assert _table_rows(spark, table) == [*old, new]
    replace_table(rows, table, spec.partition_col)
    assert _table_rows(spark, table) == old
