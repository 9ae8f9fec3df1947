"""Voronoi cells of points in a plane, clipped to a rectangle, found locally.

The cell of a site is the part of the rectangle closer to it than to any
other site: the rectangle clipped by the perpendicular bisector with every
other site. Only near sites can cut a cell: if every corner of the cell
built from the sites within ``R`` lies within ``R / 2`` of its site, a site
farther than ``R`` has a bisector beyond every corner and cannot cut it.

:func:`clipped_cells` therefore joins each site only with the sites in its
own and the eight surrounding grid squares of side ``R`` (an equi-join on
the square key, no all-pairs step), clips, and retries the sites that fail
the test with ``R`` doubled, until ``R`` spans the rectangle. The clipping
itself is a vectorised Pandas UDF over each site's neighbour list.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_TYPE = T.StructType([
    T.StructField("xs", T.ArrayType(T.DoubleType())),
    T.StructField("ys", T.ArrayType(T.DoubleType())),
    T.StructField("area", T.DoubleType()),
    T.StructField("reach", T.DoubleType()),
])


def clip_half_plane(poly: np.ndarray, a: np.ndarray, c: float) -> np.ndarray:
    """Part of a convex polygon (n × 2 vertices) where ``a · p <= c``."""
    if len(poly) == 0:
        return poly
    side = poly @ a - c
    out = []
    n = len(poly)
    for i in range(n):
        p, q = poly[i], poly[(i + 1) % n]
        sp, sq = side[i], side[(i + 1) % n]
        if sp <= 0:
            out.append(p)
        if (sp < 0 < sq) or (sq < 0 < sp):
            t = sp / (sp - sq)
            out.append(p + t * (q - p))
    return np.array(out).reshape(-1, 2)


def cut(ring: np.ndarray, a: np.ndarray, c: float) -> list[np.ndarray]:
    """The parts of any polygon, with bays or not, where ``a · p <= c``, each as a ring of its own."""
    side = ring @ a - c
    inside = side <= 0
    if inside.all():
        return [ring]
    if not inside.any():
        return []
    turn = -int(np.argmin(inside))
    ring, side, inside = np.roll(ring, turn, axis=0), np.roll(side, turn), np.roll(inside, turn)
    # Runs of corners inside, from one crossing of the line to the next.
    runs: list[list[np.ndarray]] = []
    for i in range(len(ring)):
        j = (i + 1) % len(ring)
        if inside[i]:
            runs[-1].append(ring[i])
        if inside[i] != inside[j]:
            crossing = ring[i] + side[i] / (side[i] - side[j]) * (ring[j] - ring[i])
            if inside[j]:
                runs.append([crossing])
            else:
                runs[-1].append(crossing)
    # Along the line, every second stretch between crossings lies in the polygon and joins two run ends.
    along = np.array([-a[1], a[0]])
    ends = sorted(((r, last) for r in range(len(runs)) for last in (0, 1)),
                  key=lambda e: float(runs[e[0]][-e[1]] @ along))
    across = dict(zip(ends[::2], ends[1::2])) | dict(zip(ends[1::2], ends[::2]))
    parts, left = [], set(range(len(runs)))
    while left:
        first = end = (min(left), 0)
        part: list[np.ndarray] = []
        while not part or end != first:
            r, last = end
            left.discard(r)
            part += runs[r][::-1] if last else runs[r]
            end = across[r, 1 - last]
        parts.append(np.array(part))
    return parts


def ring_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))))


def within_cell(ring: np.ndarray, cell: np.ndarray) -> list[np.ndarray]:
    """The parts of a polygon inside a convex cell whose corners run counter-clockwise."""
    parts = [ring]
    for p, q in zip(cell, np.roll(cell, -1, axis=0)):
        a = np.array([q[1] - p[1], p[0] - q[0]])
        parts = [piece for part in parts for piece in cut(part, a, float(a @ p))]
    return [part for part in parts if len(part) >= 3 and ring_area(part) > 0]


PART_TYPE = T.ArrayType(T.StructType([
    T.StructField("xs", T.ArrayType(T.DoubleType())),
    T.StructField("ys", T.ArrayType(T.DoubleType())),
    T.StructField("area", T.DoubleType()),
]))


@F.pandas_udf(PART_TYPE)
def parts_in_cells(xs: pd.Series, ys: pd.Series, ring_x: pd.Series, ring_y: pd.Series) -> pd.Series:
    """Per row, the parts of a ring inside a convex cell, with their areas."""
    found = []
    for cell_x, cell_y, x, y in zip(xs, ys, ring_x, ring_y):
        parts = []
        if len(cell_x) >= 3 and len(x) >= 3:
            parts = within_cell(np.column_stack([x, y]), np.column_stack([cell_x, cell_y]))
        found.append([{"xs": p[:, 0].tolist(), "ys": p[:, 1].tolist(), "area": ring_area(p)} for p in parts])
    return pd.Series(found, dtype=object)


def voronoi_cell(x: float, y: float, nx, ny, box: tuple[float, float, float, float]):
    """Cell of site (x, y) among neighbours (nx, ny) inside ``box`` (xmin, ymin, xmax, ymax)."""
    xmin, ymin, xmax, ymax = box
    poly = np.array([[xmin, ymin], [xmax, ymin], [xmax, ymax], [xmin, ymax]], dtype=float)
    site = np.array([x, y])
    for ox, oy in zip(nx if nx is not None else [], ny if ny is not None else []):
        other = np.array([ox, oy])
        a = other - site
        if not a.any():
            continue  # a coincident point shares the cell
        c = (other @ other - site @ site) / 2.0
        poly = clip_half_plane(poly, a, c)
        if len(poly) == 0:
            break
    if len(poly) < 3:
        return {"xs": [], "ys": [], "area": 0.0, "reach": 0.0}
    px, py = poly[:, 0], poly[:, 1]
    area = 0.5 * abs(np.dot(px, np.roll(py, -1)) - np.dot(py, np.roll(px, -1)))
    reach = float(np.sqrt(((poly - site) ** 2).sum(axis=1)).max())
    return {"xs": px.tolist(), "ys": py.tolist(), "area": float(area), "reach": reach}


@F.pandas_udf(CELL_TYPE)
def _cells(x: pd.Series, y: pd.Series, nx: pd.Series, ny: pd.Series, xmin: pd.Series,
           ymin: pd.Series, xmax: pd.Series, ymax: pd.Series) -> pd.DataFrame:
    rows = [
        voronoi_cell(x[i], y[i], nx[i], ny[i], (xmin[i], ymin[i], xmax[i], ymax[i]))
        for i in range(len(x))
    ]
    return pd.DataFrame(rows, columns=["xs", "ys", "area", "reach"])


def _square(x: F.Column, y: F.Column, size: float) -> F.Column:
    return F.struct(F.floor(x / size).alias("gx"), F.floor(y / size).alias("gy"))


def _around(x: F.Column, y: F.Column, size: float) -> F.Column:
    gx, gy = F.floor(x / size), F.floor(y / size)
    return F.array(*[
        F.struct((gx + dx).alias("gx"), (gy + dy).alias("gy"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    ])


def clipped_cells(sites: DataFrame, group_cols: list[str], start_size: float,
                  span: float) -> DataFrame:
    """Voronoi cell of every site of a group, clipped to the group's box.

    ``sites`` holds ``group_cols``, a unique ``_sid`` per group, planar
    ``x``/``y`` and the box ``xmin``, ``ymin``, ``xmax``, ``ymax`` (same for
    the whole group). ``span`` bounds every box's diagonal. Adds ``cell``
    (vertex lists ``xs``/``ys``, ``area``, ``reach``).
    """
    points = sites.select(*group_cols, "_sid", "x", "y").persist()
    pending = sites
    done: list[DataFrame] = []
    size = float(start_size)
    while True:
        last = size >= span
        near = points.select(
            *group_cols, F.col("_sid").alias("_nid"), F.col("x").alias("_nx"),
            F.col("y").alias("_ny"), _square(F.col("x"), F.col("y"), size).alias("_sq"))
        probe = pending.select(*group_cols, "_sid", "x", "y",
                               F.explode(_around(F.col("x"), F.col("y"), size)).alias("_sq"))
        within = probe.join(near, [*group_cols, "_sq"]).filter(
            (F.col("_nid") != F.col("_sid"))
            & (F.pow(F.col("_nx") - F.col("x"), 2) + F.pow(F.col("_ny") - F.col("y"), 2)
               <= size * size)
        )
        lists = within.groupBy(*group_cols, "_sid").agg(
            F.collect_list("_nx").alias("_nxs"), F.collect_list("_ny").alias("_nys"))
        clipped = pending.join(lists, [*group_cols, "_sid"], "left").withColumn(
            "cell", _cells("x", "y", "_nxs", "_nys", "xmin", "ymin", "xmax", "ymax")
        ).drop("_nxs", "_nys").persist()
        ok = F.lit(True) if last else (2.0 * F.col("cell.reach") <= size)
        done.append(clipped.filter(ok))
        if last:
            break
        pending = clipped.filter(~ok).drop("cell")
        if pending.isEmpty():
            break
        size *= 2.0
    return reduce(DataFrame.unionByName, done)
