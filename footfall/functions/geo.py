"""Geodesy on the WGS-84 ellipsoid as Spark column expressions.

* :func:`ecef` gives Earth-centred coordinates in metres. The straight-line
  (chord) distance between two such points never exceeds the geodesic
  distance, so it is a safe pre-filter and a cheap ranking key.
* :func:`with_geodesic_distance` adds the geodesic distance. Up to a chord of
  400 km it turns the exact chord into the arc of the normal section at the
  midpoint (radius from Euler's formula, ``1/R = cos²α/M + sin²α/N``): plain
  arithmetic that stays in generated code, and within 1e-5 m of Vincenty's
  inverse formula below 200 km and 1 mm below 500 km at every latitude. Longer
  lines take Vincenty's inverse formula (1975), iterated a fixed number of
  times inside one ``aggregate`` expression; that branch is slower but only
  evaluated for such lines. For nearly antipodal points Vincenty's iteration
  may not converge (not a case between a site and its weather stations).

The expressions are written as Spark SQL text and turned into columns with
one ``F.expr`` call each: built from Python column operators, every operator
node would be a separate call into the JVM, which costs seconds per query
before any data is read. Arguments are column names (or SQL expressions)
of the DataFrame the column is used on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)

VINCENTY_ITERATIONS = 16
NORMAL_SECTION_MAX_CHORD_M = 400_000.0

EARTH_SPAN_M = 2 * WGS84_A + 1.0
"""Any chord is shorter than this, so cubes of this side see every point from a neighbour."""


def _ref(c: str) -> str:
    """SQL text for a column name, or an expression passed through in parentheses."""
    if c.replace("_", "").isalnum():
        return f"`{c}`"
    return f"({c})"


def _num(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


def ecef_sql(lat: str, lon: str) -> str:
    """SQL for the Earth-centred ``struct<x, y, z>`` (metres) of a WGS-84 point."""
    phi, lam = f"radians({_ref(lat)})", f"radians({_ref(lon)})"
    n = f"({_num(WGS84_A)} / sqrt(1.0D - {_num(WGS84_E2)} * sin({phi}) * sin({phi})))"
    return (
        f"named_struct('x', {n} * cos({phi}) * cos({lam}), "
        f"'y', {n} * cos({phi}) * sin({lam}), "
        f"'z', {n} * {_num(1 - WGS84_E2)} * sin({phi}))"
    )


def ecef(lat: str, lon: str) -> Column:
    """Earth-centred, Earth-fixed ``struct<x, y, z>`` (metres) of a WGS-84 point."""
    return F.expr(ecef_sql(lat, lon))


def _let(var: str, fields: dict[str, str], body: str) -> str:
    """SQL binding ``var`` to a struct of ``fields`` inside ``body`` (each field computed once)."""
    struct = ", ".join(f"'{k}', {v}" for k, v in fields.items())
    return f"element_at(transform(array(named_struct({struct})), {var} -> {body}), 1)"


def vincenty_sql(lat1: str, lon1: str, lat2: str, lon2: str,
                 iterations: int = VINCENTY_ITERATIONS) -> str:
    """SQL for Vincenty's inverse formula on WGS-84, in metres; null when any input is null.

    Intermediate terms are bound once with :func:`_let`, so the expression
    stays small; it is evaluated without code generation, which only matters
    for the rare long lines it is used for.
    """
    a1, o1, a2, o2 = map(_ref, (lat1, lon1, lat2, lon2))
    f = _num(WGS84_F)

    def with_terms(body: str) -> str:
        return _let("q", {"sl": "sin(acc.lam)", "cl": "cos(acc.lam)"}, _let("r", {
            "ss": "sqrt(pow(acc.cu2 * q.sl, 2) + pow(acc.cu1 * acc.su2 - acc.su1 * acc.cu2 * q.cl, 2))",
            "cs": "acc.su1 * acc.su2 + acc.cu1 * acc.cu2 * q.cl",
        }, _let("u", {
            "sg": "atan2(r.ss, r.cs)",
            "sa": "CASE WHEN r.ss = 0 THEN 0.0D ELSE acc.cu1 * acc.cu2 * q.sl / r.ss END",
        }, _let("v", {"c2a": "1.0D - u.sa * u.sa"}, _let("w", {
            "c2m": "CASE WHEN v.c2a = 0 THEN 0.0D ELSE r.cs - 2.0D * acc.su1 * acc.su2 / v.c2a END",
        }, body)))))

    step_body = _let("k", {"c": f"{f} / 16 * v.c2a * (4 + {f} * (4 - 3 * v.c2a))"}, (
        f"named_struct('L', acc.L, 'lam', acc.L + (1 - k.c) * {f} * u.sa * (u.sg + k.c * r.ss * "
        f"(w.c2m + k.c * r.cs * (-1 + 2 * w.c2m * w.c2m))), 'su1', acc.su1, 'cu1', acc.cu1, "
        f"'su2', acc.su2, 'cu2', acc.cu2)"
    ))
    ep2 = _num((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    finish_body = _let("e", {"u2": f"v.c2a * {ep2}"}, _let("g", {
        "a": "1 + e.u2 / 16384 * (4096 + e.u2 * (-768 + e.u2 * (320 - 175 * e.u2)))",
        "b": "e.u2 / 1024 * (256 + e.u2 * (-128 + e.u2 * (74 - 47 * e.u2)))",
    }, (
        f"CASE WHEN r.ss = 0 THEN 0.0D ELSE {_num(WGS84_B)} * g.a * (u.sg - g.b * r.ss * "
        f"(w.c2m + g.b / 4 * (r.cs * (-1 + 2 * w.c2m * w.c2m) - g.b / 6 * w.c2m * "
        f"(-3 + 4 * r.ss * r.ss) * (-3 + 4 * w.c2m * w.c2m)))) END"
    )))
    reduced = _num(1 - WGS84_F)
    init = _let("z", {
        "u1": f"atan({reduced} * tan(radians({a1})))",
        "u2": f"atan({reduced} * tan(radians({a2})))",
        "L": f"radians({o2} - {o1})",
    }, "named_struct('L', z.L, 'lam', z.L, 'su1', sin(z.u1), 'cu1', cos(z.u1), "
       "'su2', sin(z.u2), 'cu2', cos(z.u2))")
    body = (f"aggregate(sequence(1, {iterations}), {init}, (acc, i) -> {with_terms(step_body)}, "
            f"acc -> {with_terms(finish_body)})")
    any_null = f"({a1} IS NULL OR {o1} IS NULL OR {a2} IS NULL OR {o2} IS NULL)"
    return f"(CASE WHEN NOT {any_null} THEN {body} END)"


def vincenty_distance(lat1: str, lon1: str, lat2: str, lon2: str,
                      iterations: int = VINCENTY_ITERATIONS) -> Column:
    """Vincenty's inverse formula on WGS-84, in metres; null when any coordinate is null."""
    return F.expr(vincenty_sql(lat1, lon1, lat2, lon2, iterations))


def with_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                           out: str = "distance_m",
                           iterations: int = VINCENTY_ITERATIONS) -> DataFrame:
    """``df`` with column ``out``: the geodesic distance in metres between two points.

    Null when any coordinate is null; 0 for coincident points. Each
    intermediate quantity of the regional formula is its own projected
    column, computed once and kept in generated code (one expression would
    repeat shared sub-results at every use, and grow to thousands of nodes).
    """
    keep = [c for c in df.columns if c != out]
    a1, o1, a2, o2 = map(_ref, (lat1, lon1, lat2, lon2))
    e2 = _num(WGS84_E2)
    p, q = ecef_sql(lat1, lon1), ecef_sql(lat2, lon2)
    staged = df.select("*", F.expr(p).alias("_g_p"), F.expr(q).alias("_g_q"),
                       F.expr(f"radians(({a1} + {a2}) / 2)").alias("_g_phi"),
                       F.expr(f"radians(({o1} + {o2}) / 2)").alias("_g_lam"))
    staged = staged.selectExpr(
        "*", "_g_q.x - _g_p.x AS _g_dx", "_g_q.y - _g_p.y AS _g_dy", "_g_q.z - _g_p.z AS _g_dz",
        "sin(_g_phi) AS _g_sp", "cos(_g_phi) AS _g_cp", "sin(_g_lam) AS _g_sl",
        "cos(_g_lam) AS _g_cl")
    staged = staged.selectExpr(
        "*", "sqrt(_g_dx * _g_dx + _g_dy * _g_dy + _g_dz * _g_dz) AS _g_chord",
        "-_g_sl * _g_dx + _g_cl * _g_dy AS _g_east",
        "-_g_sp * _g_cl * _g_dx - _g_sp * _g_sl * _g_dy + _g_cp * _g_dz AS _g_north",
        f"sqrt(1.0D - {e2} * _g_sp * _g_sp) AS _g_w")
    staged = staged.selectExpr(
        "*", "_g_east * _g_east + _g_north * _g_north AS _g_h2",
        f"{_num(WGS84_A * (1 - WGS84_E2))} / (_g_w * _g_w * _g_w) AS _g_m",
        f"{_num(WGS84_A)} / _g_w AS _g_n")
    staged = staged.selectExpr(
        "*", "CASE WHEN _g_h2 = 0 THEN 1.0D ELSE _g_north * _g_north / _g_h2 END AS _g_cos2")
    staged = staged.selectExpr(
        "*", "1.0D / (_g_cos2 / _g_m + (1.0D - _g_cos2) / _g_n) AS _g_r")
    arc = "2.0D * _g_r * asin(least(1.0D, _g_chord / (2.0D * _g_r)))"
    dist = (f"CASE WHEN _g_chord <= {_num(NORMAL_SECTION_MAX_CHORD_M)} THEN {arc} "
            f"ELSE {vincenty_sql(lat1, lon1, lat2, lon2, iterations)} END")
    return staged.select(*[F.col(c) for c in keep], F.expr(dist).alias(out))


def cell_of(p: str, size_m: float) -> Column:
    """Integer cube ``struct<cx, cy, cz>`` of side ``size_m`` holding an ``ecef`` point."""
    p, s = _ref(p), _num(float(size_m))
    return F.expr(
        f"named_struct('cx', floor({p}.x / {s}), 'cy', floor({p}.y / {s}), "
        f"'cz', floor({p}.z / {s}))"
    )


def neighbour_cells(p: str, size_m: float) -> Column:
    """Array of the 27 cubes around (and including) the one holding an ``ecef`` point."""
    p, s = _ref(p), _num(float(size_m))
    cx, cy, cz = (f"floor({p}.{k} / {s})" for k in "xyz")
    cells = [
        f"named_struct('cx', {cx} + {dx}, 'cy', {cy} + {dy}, 'cz', {cz} + {dz})"
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ]
    return F.expr(f"array({', '.join(cells)})")


def levels_to_cover(start_m: float) -> int:
    """Number of doublings of ``start_m`` needed to reach :data:`EARTH_SPAN_M`."""
    return max(0, math.ceil(math.log2(EARTH_SPAN_M / start_m)))
