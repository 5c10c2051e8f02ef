"""Geometry expressions: validity against JTS, repair, rings, reprojection, WKT and WKB."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatula.functions import crs
from spatula.functions import geometry as G
from spatula.functions import topology as topo
from spatula.functions.validity import with_validity
from spatula.operators import repair
from spatula.schema import GEOM


def polygon(*rings, srid=None, gtype="Polygon"):
    return {"type": gtype, "srid": srid, "parts": [{"dim": 2, "paths": [[{"x": float(x), "y": float(y), "z": None} for x, y in r] for r in rings]}]}


def multipolygon(*polys, srid=None):
    return {"type": "MultiPolygon", "srid": srid, "parts": [{"dim": 2, "paths": [[{"x": float(x), "y": float(y), "z": None} for x, y in r] for r in p]} for p in polys]}


def line(*pts, srid=None):
    return {"type": "LineString", "srid": srid, "parts": [{"dim": 1, "paths": [[{"x": float(x), "y": float(y), "z": None} for x, y in pts]]}]}


SQUARE = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
CASES = [
    (polygon(SQUARE), "TRUE"),
    (polygon([(0, 0), (1, 0), (1, 1), (0, 1)]), "ring_not_closed"),
    (polygon([(0, 0), (1, 1), (1, 0), (0, 1), (0, 0)]), "self_intersection"),
    (polygon([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(20, 20), (21, 20), (21, 21), (20, 20)]), "hole_outside_shell"),
    (polygon([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(1, 1), (8, 1), (8, 8), (1, 8), (1, 1)], [(2, 2), (3, 2), (3, 3), (2, 2)]), "nested_holes"),
    (multipolygon([SQUARE], [[(0.5, 0.5), (2, 0.5), (2, 2), (0.5, 2), (0.5, 0.5)]]), "overlapping_parts"),
    (multipolygon([SQUARE], [[(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]]), "TRUE"),
    (polygon([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(2, 0), (3, 1), (1, 1), (2, 0)]), "TRUE"),
    (polygon([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(2, 0), (4, 2), (2, 4), (0, 2), (2, 0)]), "disconnected_interior"),
    (line((0, 0), (0, 0)), "too_few_points"),
    (line((0, 0), (1, 1), (0, 1), (1, 0)), "TRUE"),
    (polygon([(0, 0), (1, 0), (1, 1), (0, 0)]), "TRUE"),
    (polygon([(0, 0), (1, 0), (0, 0)]), "too_few_points"),
    (polygon([(0, 0), (float("nan"), 0), (1, 1), (0, 0)]), "invalid_coordinate"),
    ({"type": "Polygon", "srid": None, "parts": []}, "empty"),
    (polygon([(0, 0), (1, 0), (1, 0), (1, 1), (0, 1), (0, 0)]), "TRUE"),
    (polygon([(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]), "TRUE"),
    (None, None),
]


def test_validity_cases(spark):
    df = spark.createDataFrame([(i, g) for i, (g, _) in enumerate(CASES)], f"i int, geom {GEOM.simpleString()}")
    got = {r.i: r.validity for r in with_validity(df).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, (i, CASES[i][0], got[i])


def _jts_wkt(g):
    rings = ["(" + ", ".join(f"{v['x']!r} {v['y']!r}" for v in path) + ")" for path in g["parts"][0]["paths"]]
    return "POLYGON (" + ", ".join(rings) + ")"


def test_polygon_validity_agrees_with_jts(spark, sf01):
    """Closed single polygons with enough points: our verdict equals JTS IsValidOp."""
    jvm = spark._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader()
    df = spark.read.parquet(f"{sf01}/assets.parquet").filter("geom.type = 'Polygon' AND geom.srid = 4326")
    rows = with_validity(df.select("asset_id", "geom")).filter(
        ~F.col("validity").isin("empty", "invalid_coordinate", "ring_not_closed", "too_few_points")
    ).collect()
    assert len(rows) > 100
    disagree = []
    for r in rows:
        g = r.geom.asDict(recursive=True)
        jts_valid = jvm.org.locationtech.jts.operation.valid.IsValidOp(reader.read(_jts_wkt(g))).isValid()
        if jts_valid != (r.validity == "TRUE"):
            disagree.append((r.asset_id, r.validity))
    assert not disagree, disagree[:5]


def test_repair_yields_valid_geometry_and_is_idempotent(spark, sf01):
    df = spark.read.parquet(f"{sf01}/assets.parquet").select("asset_id", "geom").filter("geom.srid = 4326")
    once = repair.repair(df)
    checked = with_validity(once, out="after")
    bad = checked.filter("repaired AND after <> 'TRUE'").count()
    assert bad == 0
    twice = repair.repair(once.drop("repaired", "unrepairable"))
    assert twice.filter("repaired").count() == 0


def test_bow_tie_repairs_to_two_triangles(spark):
    df = spark.createDataFrame([(polygon([(0, 0), (1, 1), (1, 0), (0, 1), (0, 0)]),)], f"geom {GEOM.simpleString()}")
    out = repair.repair(df).select("geom", repair.polygon_area("geom").alias("area")).first()
    assert out.geom.type == "MultiPolygon" and len(out.geom.parts) == 2
    assert out.area == pytest.approx(0.5)


def test_even_odd_overlap_is_left_out():
    a = np.array([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)], float)
    b = a + 1
    polys = topo.even_odd_polygons([a, b], 1e-9)
    area = sum(abs(topo.ring_area(p[0])) - sum(abs(topo.ring_area(h)) for h in p[1:]) for p in polys)
    assert area == pytest.approx(6.0)


def test_close_rings_idempotent(spark, sf01):
    df = spark.read.parquet(f"{sf01}/assets.parquet").select("asset_id", "geom")
    once = df.select("asset_id", G.close_rings("geom").alias("geom"))
    twice = once.select("asset_id", G.close_rings("geom").alias("geom"))
    assert once.exceptAll(twice).count() == 0
    opened = once.filter(F.exists(G.paths("geom", 2), G.ring_is_open) & F.col("geom.type").isin("Polygon", "MultiPolygon"))
    # Only rings with a non-finite end vertex may stay open.
    assert opened.filter(~G.has_bad_coordinate("geom")).count() == 0


def test_reprojection_round_trip(spark, sf01):
    df = spark.read.parquet(f"{sf01}/assets.parquet").filter("geom.srid = 3857").select("asset_id", "geom")
    there = df.select("asset_id", "geom", crs.reproject("geom").alias("ll"))
    back = there.select("asset_id", "geom", crs.from_wgs84(F.col("ll"), 3857).alias("back")).collect()
    assert back
    for r in back:
        for p, q in zip(r.geom.parts, r.back.parts):
            for path_a, path_b in zip(p.paths, q.paths):
                for a, b in zip(path_a, path_b):
                    for u, v in ((a.x, b.x), (a.y, b.y)):
                        if u is not None and math.isfinite(u):
                            assert abs(u - v) <= 1e-9 * max(1.0, abs(u))


def test_utm_known_point(spark):
    df = spark.createDataFrame([({"type": "Point", "srid": 32633, "parts": [{"dim": 0, "paths": [[{"x": 500000.0, "y": 4649776.22482, "z": None}]]}]},)], f"geom {GEOM.simpleString()}")
    v = df.select(crs.reproject("geom").alias("g")).first().g.parts[0].paths[0][0]
    assert v.x == pytest.approx(15.0, abs=1e-9) and v.y == pytest.approx(42.0, abs=1e-7)


def test_polygon_with_many_holes_and_wide_edges():
    square = np.array([(0, 0), (0.5, 0), (0.5, 0.5), (0, 0.5), (0, 0)])
    shell = np.array([(-1, -1), (80, -1), (80, 80), (-1, 80), (-1, -1)], float)
    holes = [square + (x, y) for x in range(70) for y in range(70)]
    assert topo.polygon_reason([[shell, *holes]], False, 1e-9) is None
    assert topo.polygon_reason([[shell, *holes, square / 4 + 0.1]], False, 1e-9) == "nested_holes"
    heights = np.arange(6_000.0)
    wide = topo.candidate_pairs(np.stack([0 * heights, heights], axis=1), np.stack([0 * heights + 9, heights], axis=1))
    assert len(wide[0]) == 0


@pytest.mark.parametrize("srid", [32633, 32733])
def test_utm_round_trip(spark, srid):
    # Made-up lon/lat points across zone 33 (12 to 18 degrees east), near the
    # equator and the zone edges, in the hemisphere of the zone.
    sign = 1.0 if srid < 32700 else -1.0
    points = [(lon, sign * lat) for lon in (12.0, 12.5, 15.0, 17.25, 18.0) for lat in (0.5, 10.0, 42.0, 61.3, 80.0)]
    rows = [({"type": "LineString", "srid": 4326,
              "parts": [{"dim": 1, "paths": [[{"x": x, "y": y, "z": 7.0} for x, y in points]]}]},)]
    lonlat = spark.createDataFrame(rows, f"geom {GEOM.simpleString()}")
    utm = lonlat.select(crs.from_wgs84(F.col("geom"), srid).alias("u"))
    back = utm.select("u", crs.reproject("u").alias("ll")).select("u", "ll", crs.from_wgs84(F.col("ll"), srid).alias("again")).first()
    assert back.ll.srid == 4326 and back.u.srid == srid
    start = back.u.parts[0].paths[0]
    for a, b, (lon, lat) in zip(start, back.again.parts[0].paths[0], points):
        assert abs(a.x - b.x) <= 1e-9 * max(1.0, abs(a.x)) and abs(a.y - b.y) <= 1e-9 * max(1.0, abs(a.y))
        assert b.z == 7.0
    for v, (lon, lat) in zip(back.ll.parts[0].paths[0], points):
        assert v.x == pytest.approx(lon, abs=1e-9) and v.y == pytest.approx(lat, abs=1e-9)
