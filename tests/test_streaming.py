"""Streaming loads survive a stop and restart: every file counts once, late files included."""

import datetime as dt

from footfall.plans import warehouse as wh
from footfall.sources.schemas import OCCUPANCY_LAKE
from footfall.streaming import merge, state

LANDED = dt.datetime(2024, 3, 4, 0, 0)


def _land(spark, folder, name, rows):
    data = [("snap/" + name, LANDED, *r) for r in rows]
    spark.createDataFrame(data, OCCUPANCY_LAKE).coalesce(1).write.parquet(f"{folder}/{name}")


def _table(spark, path):
    df = wh.OCCUPANCY_TABLE.read(spark, path).select(*wh.OCCUPANCY_TABLE.columns)
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_merge_resumes_from_its_checkpoint(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = [("a", "10", "2024-03-04 07:00:00"), ("a", "10", "2024-03-04 07:00:00"),
             ("b", None, "2024-03-04 07:00:00")]
    _land(spark, landing, "f1", first)
    merge.stream_occupancy_merge(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    assert _table(spark, table) == [("a", "10", "2024-03-04 07:00:00"),
                                    ("b", None, "2024-03-04 07:00:00")]

    # After the restart: a copy of the first file, new rows, and a late capture
    # of an earlier day.
    _land(spark, landing, "f1-copy", first)
    _land(spark, landing, "f2", [("c", "55", "2024-03-05 08:00:00"),
                                 ("a", "12", "2024-03-04 07:00:00")])
    _land(spark, landing, "f0-late", [("d", "Closed", "2024-03-01 21:30:00")])
    merge.stream_occupancy_merge(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    want = sorted({*first, ("c", "55", "2024-03-05 08:00:00"),
                   ("a", "12", "2024-03-04 07:00:00"), ("d", "Closed", "2024-03-01 21:30:00")},
                  key=lambda r: tuple(map(str, r)))
    assert _table(spark, table) == want

    # Nothing new: a third run changes nothing.
    merge.stream_occupancy_merge(spark, f"{landing}/*", table, ckpt)
    assert _table(spark, table) == want


def test_latest_occupancy_ignores_stale_late_rows(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, landing, "f1", [("a", "40", "2024-03-04 09:00:00"),
                                 ("b", "Closed", "2024-03-04 09:00:00")])
    state.stream_latest_occupancy(spark, f"{landing}/*", table, ckpt)
    _land(spark, landing, "f2", [("a", "70", "2024-03-04 08:00:00"),
                                 ("a", "55", "2024-03-04 10:00:00"),
                                 ("b", "20", "2024-03-04 07:00:00")])
    state.stream_latest_occupancy(spark, f"{landing}/*", table, ckpt)
    got = {r.site_name: (r.as_of, r.occupancy_pct)
           for r in spark.read.parquet(table).collect()}
    assert got == {"a": ("2024-03-04 10:00:00", 55), "b": ("2024-03-04 07:00:00", 20)}


def test_day_summary_counts_copies_once_and_keeps_rows_without_a_day(spark, tmp_path):
    landing, table, rows, ckpt = (str(tmp_path / name) for name in ("in", "table", "rows", "ckpt"))
    first = [("a", "40", "2024-03-04 09:00:00"), ("a", "Closed", "2024-03-04 09:30:00"),
             ("a", "10", "no time"), (None, "10", "2024-03-04 09:00:00")]
    _land(spark, landing, "f1", first)
    state.stream_site_day_summary(spark, f"{landing}/*", table, rows, ckpt)
    _land(spark, landing, "f1-copy", first)
    _land(spark, landing, "f2", [("b", None, None), ("a", "50", "2024-03-04 10:00:00")])
    state.stream_site_day_summary(spark, f"{landing}/*", table, rows, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(table).select("site_name", "day", "n_rows", "n_numeric", "mean_pct")
    assert {tuple(r) for r in got.collect()} == {
        ("a", dt.date(2024, 3, 4), 3, 2, 45.0), ("a", None, 1, 1, 10.0), ("b", None, 1, 0, None)}
    assert got.count() == 3


def test_a_batch_writes_one_file_to_each_bucket_of_the_latest_table(spark, tmp_path):
    landing, table = str(tmp_path / "in"), tmp_path / "table"
    _land(spark, landing, "f1", [(f"site {i}", "10", "2024-03-04 07:00:00") for i in range(400)])
    state.stream_latest_occupancy(spark, f"{landing}/*", str(table), str(tmp_path / "ckpt"))
    files = [len(list(bucket.glob("*.parquet"))) for bucket in table.glob("site_bucket=*")]
    assert len(files) > 32 and set(files) == {1}
    assert spark.read.parquet(str(table)).count() == 400
