"""Site profile similarity and clustering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.jobs import occupancy as jobs
from footfall.plans import occupancy as occ
from footfall.plans import profiles as prof
from footfall.plans.reference_sql import reference_sql
from footfall.sources.tables import Tables
from tests.compare import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("block_size", [2, 5, 512])
def test_similar_sites_blocks_match_sql(spark, block_size):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    got = prof.similar_sites(occ.by_time(occ.facts(t.occupancy_store, t.occupancy_lake)),
                             block_size=block_size)
    assert_same_rows(got, duckdb_rows(root, reference_sql()["similar_sites"]))


def test_similar_sites_skips_flat_and_short_pairs(spark):
    times = [f"{h:02d}:{m:02d}" for h in range(7, 23) for m in (0, 30)]
    rows = []
    for i, t in enumerate(times):
        rows.append(("up", t, float(i)))
        rows.append(("up2", t, 2.0 * i + 1))
        rows.append(("down", t, float(-i)))
        rows.append(("flat", t, 50.0))
    rows += [("short", t, float(i)) for i, t in enumerate(times[:7])]
    df = spark.createDataFrame(rows, "site_name string, time_of_day string, mean_pct double")
    got = {(r.site_name, r.rank): (r.other_site, round(r.similarity, 9), r.n_times)
           for r in prof.similar_sites(df, block_size=1).collect()}
    assert got[("up", 1)] == ("up2", 1.0, 32)
    assert got[("up", 2)] == ("down", -1.0, 32)
    assert ("up", 3) not in got
    assert not any(k[0] in ("flat", "short") for k in got)
    assert not any(v[0] in ("flat", "short") for v in got.values())


def _check_fixed_point(spark, clusters, profiles, k):
    joined = clusters.join(profiles, "site_name").collect()
    labels = np.array([r.cluster for r in joined])
    x = np.array([r.profile for r in joined])
    assert sorted(set(labels)) == list(range(k))
    cents = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-6)


def test_site_profile_clusters_is_a_fixed_point(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    profiles = prof.weekday_profiles(occ.facts(t.occupancy_store, t.occupancy_lake))
    clusters = jobs.site_profile_clusters(spark, root)
    n = profiles.count()
    assert clusters.count() == n
    _check_fixed_point(spark, clusters, profiles, min(5, n))


def test_clusters_with_repeated_profiles(spark):
    # Four identical profiles and one other: five clusters still all non-empty.
    rows = [(f"s{i}", [1.0] * 32) for i in range(4)] + [("t", [9.0] * 32)]
    profiles = spark.createDataFrame(rows, "site_name string, profile array<double>")
    clusters = prof.profile_clusters(profiles)
    _check_fixed_point(spark, clusters, profiles, 5)


def test_weekday_profile_fills_gaps_with_site_mean(spark):
    facts = spark.createDataFrame(
        [("a", "2024-03-04 07:00:00", 10), ("a", "2024-03-05 07:00:00", 30),
         ("a", "2024-03-04 08:00:00", 50), ("a", "2024-03-09 09:00:00", 99),
         ("b", "2024-03-10 07:00:00", 40)],
        "site_name string, slot string, occupancy_pct int",
    ).withColumn("slot", F.to_timestamp_ntz("slot"))
    got = {r.site_name: r.profile for r in prof.weekday_profiles(facts).collect()}
    assert set(got) == {"a"}
    assert got["a"][0] == 20.0 and got["a"][2] == 50.0
    assert got["a"][1] == 35.0 and len(got["a"]) == 32
