"""Column expressions over the geometry struct of :mod:`spatula.schema`.

Everything here is built from Spark's array functions, so it runs inside the
JVM next to the scan and needs no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatula.schema import GEOM, LINE, POINT, POLYGON

INF = float("inf")
# Metres per degree of latitude on the WGS 84 semi-major axis sphere; the local
# plane used for lon/lat data scales longitude by the cosine of latitude.
METRES_PER_DEGREE = 6378137.0 * math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paths(geom: Column | str, dim: int | None = None) -> Column:
    """All paths of all parts (optionally only parts of one dimension)."""
    g = _col(geom)
    parts = F.filter(g["parts"], lambda p: p.isNotNull() & p["paths"].isNotNull())
    if dim is not None:
        parts = F.filter(parts, lambda p: p["dim"] == dim)
    return F.filter(F.flatten(F.transform(parts, lambda p: p["paths"])), lambda r: r.isNotNull())


def vertices(geom: Column | str) -> Column:
    """All vertices in order, as ``array<struct<x,y,z>>``; null for a null geometry."""
    return F.flatten(paths(geom))


def vertex_count(geom: Column | str) -> Column:
    g = _col(geom)
    return F.when(g.isNotNull(), F.size(vertices(g)))


def is_empty(geom: Column | str) -> Column:
    """True for a geometry with no vertex at all; null for a null geometry."""
    g = _col(geom)
    return F.when(g.isNotNull(), ~F.exists(paths(g), lambda r: F.size(r) > 0))


def finite(v: Column) -> Column:
    """True when a number is neither null, NaN nor infinite (Spark sorts NaN highest)."""
    return F.coalesce(F.abs(v) < F.lit(INF), F.lit(False))


def finite_xy(v: Column) -> Column:
    return finite(v["x"]) & finite(v["y"])


def has_bad_coordinate(geom: Column | str) -> Column:
    return F.exists(vertices(geom), lambda v: ~finite_xy(v))


def bbox(geom: Column | str) -> Column:
    """``struct<minx,miny,maxx,maxy>`` over finite vertices; null if there are none."""
    fin = F.filter(vertices(geom), finite_xy)
    init = F.struct(
        F.lit(INF).alias("minx"), F.lit(INF).alias("miny"),
        F.lit(-INF).alias("maxx"), F.lit(-INF).alias("maxy"),
    )
    box = F.aggregate(
        fin,
        init,
        lambda acc, v: F.struct(
            F.least(acc["minx"], v["x"]).alias("minx"),
            F.least(acc["miny"], v["y"]).alias("miny"),
            F.greatest(acc["maxx"], v["x"]).alias("maxx"),
            F.greatest(acc["maxy"], v["y"]).alias("maxy"),
        ),
    )
    return F.when(F.size(fin) > 0, box)


def crosses_bounds(box: Column, bounds: tuple[float, float, float, float]) -> Column:
    """A box crosses a limit; a value exactly on the limit passes."""
    minx, miny, maxx, maxy = bounds
    return (
        (box["minx"] < minx) | (box["miny"] < miny) | (box["maxx"] > maxx) | (box["maxy"] > maxy)
    )


def _same_xy(a: Column, b: Column) -> Column:
    # Exact comparison; NaN never equals (Spark's = would call NaN equal to NaN).
    return F.coalesce(
        (a["x"] == b["x"]) & (a["y"] == b["y"]) & ~F.isnan(a["x"]) & ~F.isnan(a["y"]), F.lit(False)
    )


def ring_is_open(ring: Column) -> Column:
    """First and last vertex differ in x or y (a NaN coordinate counts as different)."""
    return (F.size(ring) > 0) & ~_same_xy(F.get(ring, 0), F.try_element_at(ring, F.lit(-1)))


def close_rings(geom: Column | str) -> Column:
    """Append the first vertex to every open ring of a Polygon or MultiPolygon."""
    g = _col(geom)

    def close(ring: Column) -> Column:
        return F.when(ring.isNotNull() & ring_is_open(ring), F.array_append(ring, F.get(ring, 0))).otherwise(ring)

    parts = F.transform(
        g["parts"],
        lambda p: F.when(
            p["dim"] == POLYGON, p.withField("paths", F.transform(p["paths"], close))
        ).otherwise(p),
    )
    return F.when(g["type"].isin("Polygon", "MultiPolygon"), g.withField("parts", parts)).otherwise(g)


def is_zero_length_line(path: Column) -> Column:
    """A line with at least one vertex, all with equal x and equal y."""
    return (F.size(path) > 0) & F.forall(path, lambda v: _same_xy(v, F.get(path, 0)))


def has_zero_length_line(geom: Column | str) -> Column:
    return F.coalesce(F.exists(paths(geom, LINE), is_zero_length_line), F.lit(False))


def point(x: Column | str, y: Column | str, srid: int | Column = 4326) -> Column:
    """A Point geometry from two coordinate columns; null if either is null."""
    xc, yc = _col(x), _col(y)
    vertex = F.struct(xc.alias("x"), yc.alias("y"), F.lit(None).cast("double").alias("z"))
    part = F.struct(F.lit(POINT).cast("tinyint").alias("dim"), F.array(F.array(vertex)).alias("paths"))
    geom = F.struct(
        F.lit("Point").alias("type"),
        (srid if isinstance(srid, Column) else F.lit(srid)).cast("int").alias("srid"),
        F.array(part).alias("parts"),
    )
    return F.when(xc.isNotNull() & yc.isNotNull(), geom).cast(GEOM)


def with_srid(geom: Column | str, srid: Column) -> Column:
    g = _col(geom)
    return F.when(g.isNotNull(), g.withField("srid", srid.cast("int")))


def metre_scale(geom: Column | str) -> Column:
    """``struct<kx, ky>`` turning coordinate differences into metres on a local plane.

    For lon/lat data (SRID 4326) longitude is scaled by the cosine of the
    latitude of the first finite vertex; other SRIDs are taken as metres.
    """
    g = _col(geom)
    fin = F.filter(vertices(g), finite_xy)
    lat = F.coalesce(F.get(fin, 0)["y"], F.lit(0.0))
    deg = F.coalesce(g["srid"] == 4326, F.lit(False))
    kx = F.when(deg, F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat))).otherwise(F.lit(1.0))
    ky = F.when(deg, F.lit(METRES_PER_DEGREE)).otherwise(F.lit(1.0))
    return F.struct(kx.alias("kx"), ky.alias("ky"))
