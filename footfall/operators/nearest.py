"""Spatial joins on the WGS-84 ellipsoid without comparing every pair.

The operators bucket points into cubes of Earth-centred coordinates and join
on the cube key, so each query point only meets targets in its own and the 26
surrounding cubes. Because a chord is never longer than the geodesic, a target
outside those cubes is farther than one cube side:

* :func:`nearest_target` starts with cubes about twice the targets' spacing
  and keeps only answers that lie within one cube side (they are provably the
  nearest); the other query points are retried with cubes twice as large,
  until cubes span the Earth. Targets, the smaller side, are listed under the
  27 cubes around them, so a query reads one list and is never copied or
  sorted by distance. Each round is checkpointed to reliable storage, so the
  plan stays linear in the rounds.
* :func:`pairs_within` uses cubes of the search radius and one join.

The lists are broadcast when they hold under ``broadcast_max_rows`` targets
(counted, not estimated); above it the join is a shuffle join on the cube key,
where adaptive execution splits cubes holding many query points.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import (
    EARTH_SPAN_M,
    cell_of,
    ecef,
    ecef_sql,
    neighbour_cells,
    with_geodesic_distance,
)
from footfall.session import ensure_checkpoint_dir

DEFAULT_START_M = 2_000.0
# About 120 bytes per target row, so a broadcast stays under about 24 MB.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def _maybe_broadcast(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= limit else df


def _start_size(stats) -> float:
    """First cube side: about twice the mean spacing of the targets of one group.

    The spacing is estimated from the targets' bounding box (its two largest
    extents) and their count per group; the search still doubles from there,
    so the estimate only affects speed, never the answer.
    """
    if not stats or not stats["n"]:
        return DEFAULT_START_M
    extents = sorted(
        (stats[f"hi_{k}"] - stats[f"lo_{k}"] for k in "xyz"), reverse=True
    )
    per_group = max(1.0, stats["n"] / max(1, stats["groups"]))
    area = max(extents[0], 1.0) * max(extents[1], 1.0)
    return max(DEFAULT_START_M / 4, 2.0 * math.sqrt(area / per_group))


def nearest_target(
    queries: DataFrame,
    targets: DataFrame,
    group_cols: list[str],
    payload_cols: list[str],
    order_col: str,
    query_lat: str = "latitude",
    query_lon: str = "longitude",
    target_lat: str = "t_latitude",
    target_lon: str = "t_longitude",
    start_m: float | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach to every query row the nearest target of the same group.

    ``queries`` holds ``group_cols`` plus a point and any other columns;
    ``targets`` holds ``group_cols``, ``order_col`` (the tie-break: smaller
    wins), ``payload_cols`` and a point. The result has every query row once,
    with the winner's ``payload_cols`` and ``distance_m`` (exact geodesic
    metres), all null when the query point is null or its group has no target
    with a point. Nearness is ranked by chord length, which orders points as
    the geodesic does at regional scale; exact ties go to ``order_col``.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    winner = [*payload_cols, target_lat, target_lon]
    t = (
        targets.filter(F.col(target_lat).isNotNull() & F.col(target_lon).isNotNull())
        .select(*dict.fromkeys([*group_cols, order_col, *winner]))
        .withColumn("_tp", ecef(target_lat, target_lon))
        .persist()
    )
    stats = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(*group_cols).alias("groups"),
        *[F.min(f"_tp.{k}").alias(f"lo_{k}") for k in "xyz"],
        *[F.max(f"_tp.{k}").alias(f"hi_{k}") for k in "xyz"],
    ).first()

    # Queries without a point, or without a target in their group, are answered by nulls at once.
    has_point = F.col(query_lat).isNotNull() & F.col(query_lon).isNotNull()
    remaining = queries.withColumn("_qp", F.when(has_point, ecef(query_lat, query_lon))).join(
        t.select(*group_cols, F.lit(True).alias("_any")).distinct(), group_cols, "left"
    )

    def candidate(x: Column) -> Column:
        dx, dy, dz = (x["_tp"][k] - F.col("_qp")[k] for k in "xyz")
        return F.struct((dx * dx + dy * dy + dz * dz).alias("d2"), x["_order"].alias("o"), *[x[c].alias(c) for c in winner])

    done: list[DataFrame] = []
    size = float(start_m or _start_size(stats))
    while not done or not remaining.isEmpty():
        cubes = t.withColumn("_cell", F.explode(neighbour_cells("_tp", size))).groupBy(*group_cols, "_cell").agg(
            F.collect_list(F.struct("_tp", F.col(order_col).alias("_order"), *winner)).alias("_near"))
        cubes = _maybe_broadcast(cubes, 27 * stats["n"], broadcast_max_rows)
        # Each query meets one row, that of its own cube, so queries are neither copied nor grouped.
        best = remaining.withColumn("_cell", cell_of("_qp", size)).join(cubes, [*group_cols, "_cell"], "left").withColumn(
            "_b", F.array_min(F.transform("_near", candidate)))
        near = F.col("_b.d2") <= size * size
        settled = F.col("_qp").isNull() | F.col("_any").isNull() | near | F.lit(size >= EARTH_SPAN_M)
        found = F.when(F.col("_b.d2") < float("inf"), F.col("_b"))
        # Written out, so that the plan stays linear in the rounds.
        ranked = best.select(*queries.columns, "_qp", "_any", found.alias("_b"), F.coalesce(settled, F.lit(False)).alias("_done")).checkpoint()
        done.append(ranked.filter("_done").select(*queries.columns, *[F.col("_b")[c].alias(c) for c in winner]))
        remaining = ranked.filter("not _done").drop("_b", "_done")
        size *= 2
    out = with_geodesic_distance(reduce(DataFrame.unionByName, done), query_lat, query_lon, target_lat, target_lon)
    return out.drop(target_lat, target_lon)


def nearest_few(queries: DataFrame, targets: DataFrame, group_cols: list[str], id_col: str, order_col: str, k: int,
                start_m: float | None = None) -> DataFrame:
    """Add ``found``: the ``k`` nearest targets of each query's group, or all if fewer.

    Both sides have ``latitude`` and ``longitude``, never null. ``found`` holds
    (distance_m, ``order_col``, ``id_col``) in this order, which also settles
    ties; an id at several points counts once, at the nearest. Queries without a
    target in their group are left out.

    Targets, the smaller side, are copied to the 27 cubes around them. A query is
    done when enough targets lie within one cube side, or all have been seen;
    the others go again with cubes twice as large.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    columns = queries.columns
    q = queries.withColumns({"_qid": F.monotonically_increasing_id(), "_qp": ecef("latitude", "longitude")})
    t = targets.select(
        *group_cols, id_col, order_col, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    ).withColumn("_tp", ecef("_lat", "_lon")).checkpoint()
    stats = t.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(*group_cols).alias("groups"),
        *[F.min(f"_tp.{c}").alias(f"lo_{c}") for c in "xyz"], *[F.max(f"_tp.{c}").alias(f"hi_{c}") for c in "xyz"],
    ).first()
    remaining = q.join(t.groupBy(*group_cols).agg(F.countDistinct(id_col).alias("_all")), group_cols).checkpoint()
    done: list[DataFrame] = []
    size = start_m or _start_size(stats)
    while not done or not remaining.isEmpty():
        cubes = t.withColumn("_cell", F.explode(neighbour_cells("_tp", size)))
        near = remaining.withColumn("_cell", cell_of("_qp", size)).join(cubes, [*group_cols, "_cell"])
        near = with_geodesic_distance(near.select("_qid", id_col, order_col, "latitude", "longitude", "_lat", "_lon"),
                                      "latitude", "longitude", "_lat", "_lon")
        once = near.groupBy("_qid", id_col).agg(F.min(F.struct("distance_m", order_col)).alias("_n"))
        seen = once.groupBy("_qid").agg(F.array_sort(F.collect_list(F.struct("_n.*", id_col))).alias("found"))
        close = F.size(F.filter("found", lambda f: f["distance_m"] <= size))
        enough = F.coalesce((close >= k) | (F.size("found") == F.col("_all")), F.lit(size >= EARTH_SPAN_M))
        ranked = remaining.join(seen, "_qid", "left").withColumn("_done", enough).checkpoint()
        done.append(ranked.filter("_done").select(*columns, F.slice("found", 1, k).alias("found")))
        remaining = ranked.filter("not _done").drop("_done", "found")
        size *= 2
    return reduce(DataFrame.unionByName, done)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    on: list[str] | None = None,
) -> DataFrame:
    """All (left, right) row pairs whose geodesic distance is at most ``radius_m``.

    Rows with a null coordinate never pair. Extra equality keys ``on`` narrow
    the pairs further. The result carries both rows' columns and ``distance_m``.
    """
    on = on or []
    lp = left.filter(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()).withColumn(
        "_cell", F.explode(neighbour_cells(ecef_sql(left_lat, left_lon), radius_m))
    )
    rp = right.filter(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull()).withColumn(
        "_cell", cell_of(ecef_sql(right_lat, right_lon), radius_m)
    )
    joined = lp.join(rp, [*on, "_cell"]).drop("_cell")
    joined = with_geodesic_distance(joined, left_lat, left_lon, right_lat, right_lon)
    return joined.filter(F.col("distance_m") <= radius_m)
