"""Repair invalid geometries, keeping their point set.

Only rows that fail validation reach Python: valid and null geometries pass
through untouched, and geometries that are empty or hold non-finite
coordinates are flagged unrepairable.  Polygon interiors are rebuilt by the
even-odd rule over all rings of the geometry (a bow tie becomes two
triangles; where two parts overlap, the overlap is left out), open rings are
closed first, and a line whose vertices coincide becomes a point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions import topology as topo
from spatula.functions.validity import DEFAULT_TOLERANCE, with_validity
from spatula.schema import GEOM, LINE, POINT, POLYGON
from spatula.session import share_package_path

VERTEX_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("z", pa.float64())])
PART_ARROW = pa.struct([("dim", pa.int8()), ("paths", pa.list_(pa.list_(VERTEX_ARROW)))])
GEOM_ARROW = pa.struct([("type", pa.string()), ("srid", pa.int32()), ("parts", pa.list_(PART_ARROW))])
UNREPAIRABLE = ["empty", "invalid_coordinate"]


def _vertices(arr: np.ndarray) -> list[dict]:
    return [{"x": float(x), "y": float(y), "z": None} for x, y in arr]


def _scale(points: np.ndarray) -> float:
    return max(1.0, float(np.max(np.abs(points)))) if len(points) else 1.0


def repair_geometry(g: dict, tolerance: float = DEFAULT_TOLERANCE) -> dict:
    """Repair one geometry given as a dict of the geometry struct."""
    rings, lines, points = [], [], []
    for part in g.get("parts") or []:
        paths = [p for p in (part.get("paths") or []) if p]
        if part["dim"] == POLYGON:
            for p in paths:
                rings.append(np.array([[v["x"], v["y"]] for v in p], dtype=float))
        elif part["dim"] == LINE:
            for p in paths:
                arr = np.array([[v["x"], v["y"]] for v in p], dtype=float)
                if len(arr) == 0:
                    continue
                if np.all(np.hypot(*(arr - arr[0]).T) <= 0):
                    points.append(p[0])
                else:
                    lines.append(p)
        else:
            points.extend(p[0] for p in paths)
    snap = 1e-9 * _scale(np.vstack(rings)) if rings else 1e-9
    polygons = topo.even_odd_polygons(rings, snap) if rings else []
    if rings and not polygons:
        # Rings without area keep their point set as lines or points.
        for r in rings:
            uniq = [r[0]] + [v for i, v in enumerate(r[1:], 1) if not np.array_equal(v, r[i - 1])]
            if len(uniq) >= 2 and not all(np.array_equal(u, uniq[0]) for u in uniq):
                lines.append(_vertices(np.array(uniq)))
            else:
                points.append({"x": float(r[0][0]), "y": float(r[0][1]), "z": None})
    parts = [{"dim": POLYGON, "paths": [_vertices(ring) for ring in poly]} for poly in polygons]
    parts += [{"dim": LINE, "paths": [line]} for line in lines]
    parts += [{"dim": POINT, "paths": [[pt]]} for pt in points]
    kinds = {p["dim"] for p in parts}
    if kinds == {POLYGON}:
        gtype = "Polygon" if len(parts) == 1 else "MultiPolygon"
    elif kinds == {LINE}:
        gtype = "LineString" if len(parts) == 1 else "MultiLineString"
    elif kinds == {POINT}:
        gtype = "Point" if len(parts) == 1 else "MultiPoint"
    else:
        gtype = "GeometryCollection"
    return {"type": gtype, "srid": g.get("srid"), "parts": parts}


@F.arrow_udf(GEOM)
def _repair_udf(geom: pa.Array) -> pa.Array:
    rows = geom.to_pylist()
    return pa.array([repair_geometry(g) if g else None for g in rows], type=GEOM_ARROW)


def polygon_area(geom: Column | str) -> Column:
    """Planar area (coordinate units) of the polygon parts: shells minus holes."""
    g = G._col(geom)

    def ring_area(r: Column) -> Column:
        n = F.size(r)
        twice = F.aggregate(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            F.lit(0.0),
            lambda acc, i: acc
            + F.when(
                i < n - 1,
                F.get(r, i)["x"] * F.get(r, i + 1)["y"] - F.get(r, i + 1)["x"] * F.get(r, i)["y"],
            ).otherwise(F.lit(0.0)),
        )
        return F.abs(twice) / 2.0

    def part_area(p: Column) -> Column:
        areas = F.transform(p["paths"], ring_area)
        holes = F.aggregate(F.slice(areas, 2, 1 << 30), F.lit(0.0), lambda a, b: a + b)
        return F.coalesce(F.get(areas, 0), F.lit(0.0)) - holes

    polys = F.filter(g["parts"], lambda p: p["dim"] == POLYGON)
    return F.when(g.isNotNull(), F.aggregate(F.transform(polys, part_area), F.lit(0.0), lambda a, b: a + b))


def repair(df: DataFrame, geom: str = "geom", validity: str | None = None, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add ``repaired`` and ``unrepairable`` flags and replace invalid geometries.

    ``validity`` names an existing validity column; otherwise it is computed.
    """
    share_package_path(df.sparkSession)
    drop_validity = validity is None
    if validity is None:
        df = with_validity(df, geom, "__validity", tolerance)
        validity = "__validity"
    v = F.col(validity)
    broken = v.isNotNull() & (v != "TRUE")
    unrepairable = F.coalesce(v.isin(UNREPAIRABLE), F.lit(False))
    fixable = F.coalesce(broken & ~unrepairable, F.lit(False))
    closed = G.close_rings(geom)
    # Non-deterministic so the optimizer does not copy the call into other plan nodes.
    fixed = _repair_udf.asNondeterministic()(F.when(fixable, closed))
    out = df.withColumns(
        {
            "repaired": fixable,
            "unrepairable": unrepairable,
            geom: F.when(fixable, fixed).otherwise(F.col(geom)),
        }
    )
    return out.drop("__validity") if drop_validity else out
