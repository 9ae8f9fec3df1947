"""Daily occupancy profiles of sites: pairwise similarity and clustering.

A site's profile is its mean occupancy per half-hour time of day.

:func:`similar_sites` needs a correlation for every ordered pair of sites,
but never materialises the pairs. Sites are hashed into blocks of about
``block_size`` sites; each pair of blocks (left <= right) is one task that
builds dense time-of-day matrices and gets every pair's sums over their
common times from six matrix products (NumPy), keeping only each site's best
``k`` in the other block. A task holds at most two blocks (bounded by
``block_size`` × 48 values), and the candidates per site are ``k`` per block,
so no table of all pairs is ever built.

:func:`profile_clusters` runs k-means (Spark ML) on 32-value weekday profiles
and then polishes its answer with Lloyd steps written as DataFrame
aggregations until it is a fixed point with no empty cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.plans.occupancy import numeric

SLOTS_IN_DAY = 48
COLLECTION_SLOTS = 32
FIRST_COLLECTION_SLOT = 14  # 07:00 as a half-hour index of the day


def _slot_index(time_of_day: F.Column) -> F.Column:
    """Half-hour index 0..47 of an ``HH:mm`` time of day."""
    hh = F.substring(time_of_day, 1, 2).cast("int")
    mm = F.substring(time_of_day, 4, 2).cast("int")
    return hh * 2 + F.floor(mm / 30).cast("int")


_PAIR_SCHEMA = "site_name string, other_site string, similarity double, n_times long"
_PAIR_COLS = ["site_name", "other_site", "similarity", "n_times"]


def _top_pairs(lx, lm, lnames, rx, rm, rnames, k: int, min_common: int) -> list[tuple]:
    """Each left site's best ``k`` right sites by Pearson correlation over common times."""
    n = lm @ rm.T
    sx = lx @ rm.T
    sy = lm @ rx.T
    sxx = (lx * lx) @ rm.T
    syy = lm @ (rx * rx).T
    sxy = lx @ rx.T
    with np.errstate(divide="ignore", invalid="ignore"):
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        cov = sxy - sx * sy / n
        corr = cov / np.sqrt(vx * vy)
    # A variance that is zero up to rounding (all common values equal) is zero.
    flat_x = vx <= 1e-9 * np.maximum(sxx, 1.0)
    flat_y = vy <= 1e-9 * np.maximum(syy, 1.0)
    ok = (n >= min_common) & ~flat_x & ~flat_y & np.isfinite(corr)
    ok &= lnames[:, None] != rnames[None, :]
    corr = np.clip(corr, -1.0, 1.0)
    out = []
    for i in range(len(lnames)):
        js = np.nonzero(ok[i])[0]
        if js.size == 0:
            continue
        order = sorted(js, key=lambda j: (-corr[i, j], rnames[j]))[:k]
        out.extend((lnames[i], rnames[j], float(corr[i, j]), int(round(n[i, j]))) for j in order)
    return out


def _block_pair_top(k: int, min_common: int):
    """Per block pair (left <= right): the best ``k`` partners in the other block, both ways."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame(columns=_PAIR_COLS)
        lx, lm, lnames = _dense(left)
        rx, rm, rnames = _dense(right)
        out = _top_pairs(lx, lm, lnames, rx, rm, rnames, k, min_common)
        if pdf["bl"].iloc[0] != pdf["br"].iloc[0]:
            out += _top_pairs(rx, rm, rnames, lx, lm, lnames, k, min_common)
        return pd.DataFrame(out, columns=_PAIR_COLS)

    return run


def _dense(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sites × 48 value and presence matrices, values centred on each site's mean."""
    names = part["site_name"].to_numpy(dtype=object)
    x = np.zeros((len(names), SLOTS_IN_DAY))
    m = np.zeros((len(names), SLOTS_IN_DAY))
    for row, (idx, vals) in enumerate(zip(part["slots"], part["values"])):
        idx = np.asarray(idx, dtype=np.int64)
        x[row, idx] = np.asarray(vals, dtype=np.float64)
        m[row, idx] = 1.0
    # Pearson correlation ignores shifts; centring keeps the sums small and exact.
    centre = (x * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1.0)
    x = (x - centre[:, None]) * m
    return x, m, names


def similar_sites(times: DataFrame, k: int = 3, min_common: int = 8,
                  block_size: int = 2048) -> DataFrame:
    """For each site, the ``k`` sites whose time-of-day mean profile correlates best.

    ``times`` holds ``site_name``, ``time_of_day`` (``HH:mm``) and ``mean_pct``
    (one row per site and time). A pair counts when the two sites share at
    least ``min_common`` times and neither is constant over them; similarity
    is the Pearson correlation over the shared times. Ties go to the smaller
    other site name.

    Each site travels as one row (at most 48 values) to the block pairs it
    belongs to; only pairs with left block <= right block exist, and each
    computes both directions, so a site is copied ``n_blocks + 1`` times.
    """
    # One list of (slot, value) pairs per site, split afterwards so the two stay aligned.
    profile = times.filter(F.col("mean_pct").isNotNull()).groupBy("site_name").agg(
        F.collect_list(F.struct(_slot_index(F.col("time_of_day")).alias("i"),
                                F.col("mean_pct").cast("double").alias("v"))).alias("_p"),
    ).select(
        "site_name",
        F.transform("_p", lambda p: p["i"]).alias("slots"),
        F.transform("_p", lambda p: p["v"]).alias("values"),
    ).persist()
    n_sites = profile.count()
    n_blocks = max(1, math.ceil(n_sites / block_size))
    block = F.pmod(F.xxhash64("site_name"), F.lit(n_blocks)).cast("int")
    last = F.lit(n_blocks - 1)
    as_left = profile.select(
        "*", block.alias("bl"), F.explode(F.sequence(block, last)).alias("br"),
        F.lit(0).alias("side"))
    as_right = profile.select(
        "*", F.explode(F.sequence(F.lit(0), block)).alias("bl"), block.alias("br"),
        F.lit(1).alias("side"))
    candidates = (
        as_left.unionByName(as_right)
        .groupBy("bl", "br")
        .applyInPandas(_block_pair_top(k, min_common), _PAIR_SCHEMA)
    )
    w = Window.partitionBy("site_name").orderBy(F.desc("similarity"), "other_site")
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site_name", F.col("rank").cast("int").alias("rank"), "other_site",
                "similarity", "n_times")
    )


def weekday_profiles(f: DataFrame) -> DataFrame:
    """Per site: 32 weekday means, 07:00 to 22:30, gaps filled with the site's mean.

    Each value is the mean pct of the site's Monday-to-Friday facts at that
    time; a time without such facts takes the mean of the site's present
    times. Sites without any weekday pct are left out.
    """
    idx = tm.slot_number("slot") % SLOTS_IN_DAY - FIRST_COLLECTION_SLOT
    cells = (
        numeric(f)
        .filter(tm.iso_weekday("slot") <= 5)
        .select("site_name", idx.alias("pos"), F.col("occupancy_pct").cast("double").alias("pct"))
        .filter((F.col("pos") >= 0) & (F.col("pos") < COLLECTION_SLOTS))
        .groupBy("site_name", "pos")
        .agg(F.avg("pct").alias("mean_pct"))
    )
    per_site = cells.groupBy("site_name").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "mean_pct"))).alias("_m"),
        F.avg("mean_pct").alias("_fill"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(COLLECTION_SLOTS - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.col("_fill")),
    )
    return per_site.select("site_name", profile.alias("profile"))


def _squared_distance(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v
    )


def _nearest_centroid(profile: F.Column, centroids: list[list[float]],
                      current: F.Column | None = None) -> F.Column:
    """Index of the nearest centroid, as a column.

    A tie keeps ``current`` when it is among the nearest, else goes to the
    smaller index, so a fixed point is never left for an equally good one.
    Differences within rounding of the profile's own size are ties too, or
    sites could move for ever between centroids that ought to be equal.
    """
    dists = F.array(*[
        F.struct(_squared_distance(profile, F.array(*[F.lit(v) for v in c])).alias("d"),
                 F.lit(i).alias("i"))
        for i, c in enumerate(centroids)
    ])
    best = F.array_min(dists)
    if current is None:
        return best["i"]
    size = F.aggregate(profile, F.lit(0.0), lambda s, v: s + v * v)
    return F.when(F.element_at(dists, current + 1)["d"] <= best["d"] * (1 + 1e-12) + size * 1e-14, current).otherwise(best["i"])


def _centroids(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    """Mean profile of each non-empty cluster (at most ``k`` rows reach the driver)."""
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("profile")[p]).alias(f"p{p}") for p in range(COLLECTION_SLOTS)],
    ).collect()
    out = {r["cluster"]: [r[f"p{p}"] for p in range(COLLECTION_SLOTS)] for r in means}
    assert len(out) <= k
    return out


def profile_clusters(profiles: DataFrame, k_max: int = 5, seed: int = 7) -> DataFrame:
    """k-means clusters (k = min(``k_max``, sites)) of 32-value profiles, as a fixed point.

    Spark ML's k-means gives the starting answer. Lloyd steps then run until
    no site changes cluster: every cluster is the mean of its members and
    every site is at least as close to its own centroid as to any other.
    A cluster that empties is re-seeded with the site farthest from its
    centroid.
    """
    profiles = profiles.select("site_name", "profile").checkpoint()
    n = profiles.count()
    if n == 0:
        return profiles.select("site_name", F.lit(0).alias("cluster"))
    k = min(k_max, n)
    if profiles.select("profile").distinct().limit(k).count() >= k:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features",
                       predictionCol="cluster").fit(
            profiles.withColumn("features", array_to_vector("profile"))
        )
        centroids = [list(map(float, c)) for c in model.clusterCenters()]
        start = _nearest_centroid(F.col("profile"), centroids)
    else:
        # Fewer distinct profiles than clusters: start anywhere, re-seeding fills the rest.
        start = F.lit(0)
    assigned = profiles.withColumn("cluster", start)
    while True:
        assigned = assigned.checkpoint()
        means = _centroids(assigned, k)
        if len(means) < k:
            assigned = _reseed_empty(assigned, means, k)
            continue
        centroids = [means[i] for i in range(k)]
        moved = assigned.withColumn(
            "_new", _nearest_centroid(F.col("profile"), centroids, F.col("cluster"))
        ).checkpoint()
        changed = moved.filter(F.col("_new") != F.col("cluster")).limit(1).count()
        assigned = moved.drop("cluster").withColumnRenamed("_new", "cluster")
        if not changed:
            return assigned.select("site_name", F.col("cluster").cast("int").alias("cluster"))


def _reseed_empty(assigned: DataFrame, means: dict[int, list[float]], k: int) -> DataFrame:
    """Move the site farthest from its centroid into the lowest-numbered empty cluster."""
    empty = min(i for i in range(k) if i not in means)
    own = F.element_at(
        F.map_from_arrays(
            F.array(*[F.lit(i) for i in means]),
            F.array(*[F.array(*[F.lit(v) for v in c]) for c in means.values()]),
        ),
        F.col("cluster"),
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    far = (
        assigned.join(sizes, "cluster")
        .filter(F.col("_size") > 1)
        .withColumn("_d", _squared_distance(F.col("profile"), own))
        .orderBy(F.desc("_d"), "site_name")
        .select("site_name")
        .first()
    )
    return assigned.withColumn(
        "cluster",
        F.when(F.col("site_name") == F.lit(far["site_name"]), F.lit(empty))
        .otherwise(F.col("cluster")),
    )
