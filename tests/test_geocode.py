"""The site list: gazetteer lookup, hand fixes, the CSV file and its checks, on made-up sites."""

import pytest

from footfall.jobs import geocode as jobs
from footfall.sources.schemas import GEO_CANDIDATES, SITE_ROSTER, VENUES
from tests.geodesy import vincenty

ROSTER = ["  Pool, \"East\" ", "Pool, \"East\"", "Hall", "Hall", "Tied", "Fixed", "Gone", "Nowhere", "Half", None]
CANDIDATES = [
    ('Pool, "East"', 2, 1.0, 103.0), ('Pool, "East"', 1, 1.1, 103.1), ("Hall", None, 9.0, 9.0), ("Hall", 3, 1.2, 103.2),
    ("Tied", 1, 1.4, 103.0), ("Tied", 1, 1.3, 103.9), ("Tied", 1, 1.3, 103.8), ("Fixed", 1, 5.0, 5.0), ("Gone", 1, 6.0, 6.0),
    ("Half", 1, None, 7.0), ("Not asked", 1, 8.0, 8.0),
]
FIXES = [("Fixed", 2.0, 104.0), ("Fixed", 1.9, 104.5), ("Fixed", None, 1.0), ("Gone", None, None), ("Half", 3.0, None), ("Nowhere", 1.0, 1.0), ("Other", 4.0, 4.0)]


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "site_roster": ([(n,) for n in ROSTER], SITE_ROSTER), "geo_candidates": (CANDIDATES, GEO_CANDIDATES), "point_fixes": (FIXES, VENUES),
        "venues": ([("Fixed", 5.0, 5.0), ("Hall", 1.2, 103.2), ("Hall", 1.2, 103.2), ("Annex", 1.2, 103.2), ("Tied", None, 103.2), ("Gone", 6.0, 6.0)], VENUES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_site_list_is_written_and_read_back(spark, folder, tmp_path):
    out = str(tmp_path / "sites")
    want = {'Pool, "East"': (1.1, 103.1), "Hall": (1.2, 103.2), "Tied": (1.3, 103.8), "Fixed": (1.9, 104.5), "Gone": (None, None),
            "Nowhere": (1.0, 1.0), "Half": (3.0, None)}
    for _ in range(2):
        got = jobs.geocode_sites(spark, folder, out).collect()
        assert len(got) == len(want) and {r.site_name: (r.latitude, r.longitude) for r in got} == want
    header, *lines = [r.value for r in spark.read.text(out).collect()]
    assert header == "site_name,latitude,longitude" and len(lines) == len(want)
    assert '"Pool, ""East""",1.1,103.1' in lines


def test_fixes_replace_both_coordinates_and_keep_rows(spark, folder):
    assert rows_of(jobs.apply_point_fixes(spark, folder)) == sorted([
        ("Fixed", 1.9, 104.5, True), ("Hall", 1.2, 103.2, False), ("Hall", 1.2, 103.2, False), ("Annex", 1.2, 103.2, False),
        ("Tied", None, 103.2, False), ("Gone", None, None, True)], key=str)


def test_misses_tell_whether_a_full_fix_exists(spark, folder):
    assert rows_of(jobs.geocode_misses(spark, folder)) == [("Half", False), ("Nowhere", True)]


def test_shared_points_count_names_not_rows(spark, folder):
    assert rows_of(jobs.shared_point_sites(spark, folder)) == [(1.2, 103.2, 2, ["Annex", "Hall"])]


def test_candidate_distances_equal_the_formula(spark, folder):
    got = jobs.candidate_distances(spark, folder).collect()
    assert sorted((r.site_name, r["rank"] or 0) for r in got) == [("Fixed", 1), ("Gone", 1), ("Hall", 0), ("Hall", 0), ("Hall", 3), ("Hall", 3)]
    for r in got:
        same = (r.venue_latitude, r.venue_longitude) == (r.latitude, r.longitude)
        want = 0.0 if same else float(vincenty(r.venue_latitude, r.venue_longitude, r.latitude, r.longitude))
        assert r.distance_m == pytest.approx(want, abs=1e-2)
