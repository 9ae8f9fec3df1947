"""Properties: slot rounding bounds, loads as set unions, and partition pruning of table reads."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.plans import warehouse as wh
from footfall.sources.lake import replace_table

COLS = "site_name string, capacity_text string, as_of string"


def test_rounding_moves_a_time_by_at_most_a_quarter_hour(spark):
    rng = np.random.default_rng(8)
    base = np.datetime64("2024-03-04T00:00:00")
    micros = rng.integers(0, 3 * 86_400 * 10**6, 3000)
    micros[:4] = [15 * 60 * 10**6, 45 * 60 * 10**6, 0, 86_400 * 10**6 - 1]
    times = [(base + np.timedelta64(int(m), "us")).astype(dt.datetime) for m in micros]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").select(
        "ts", tm.round_to_slot("ts").alias("slot"))
    for r in df.collect():
        assert abs((r.slot - r.ts).total_seconds()) <= 15 * 60
        assert r.slot.minute in (0, 30) and r.slot.second == 0 and r.slot.microsecond == 0


row = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["10", "Closed", "", None]),
                st.sampled_from(["2024-03-04 07:00:00", "2024-03-05 07:30:00", None]))


@settings(max_examples=5, deadline=None)
@given(existing=st.lists(row, max_size=6), incoming=st.lists(row, max_size=6))
def test_a_load_is_a_set_union_and_repeats_change_nothing(spark, tmp_path_factory, existing, incoming):
    spec, folder = wh.OCCUPANCY_TABLE, tmp_path_factory.mktemp("load")
    table, lake = str(folder / "table"), str(folder / "lake")
    replace_table(spec.with_partition(spark.createDataFrame(existing, COLS)), table, spec.partition_col)
    spark.createDataFrame(incoming, COLS).write.parquet(lake)
    want = sorted(set(existing) | set(incoming), key=str)
    for _ in range(2):
        wh.refresh_table(spark, spec, lake, table)
        got = spec.read(spark, table).select(*spec.columns).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_date_filters_prune_table_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [("a", "10", f"2024-03-0{d} 07:00:00") for d in range(1, 8)]
    replace_table(wh.OCCUPANCY_TABLE.with_partition(spark.createDataFrame(rows, COLS)),
                  path, wh.OCCUPANCY_TABLE.partition_col)
    read = wh.OCCUPANCY_TABLE.read(spark, path).filter(
        F.col("as_of_date").isin(dt.date(2024, 3, 2), dt.date(2024, 3, 5)))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "as_of_date" in plan.split("PartitionFilters: [")[1]
    assert read.count() == 2
