"""Coordinate reference systems: EPSG:4326, EPSG:3857 and the WGS 84 UTM zones.

Conversions are column maths applied to every vertex inside ``transform``;
only the rows whose SRID needs a conversion take that branch.  The transverse
Mercator uses Krüger's series in the third flattening to sixth order, as given
by Karney (2011), which is exact to well under a millimetre inside a zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatula.functions import geometry as G

WGS84 = 4326
WEB_MERCATOR = 3857
# WGS 84 ellipsoid and the spherical Web Mercator radius.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
MERCATOR_RADIUS = 6378137.0
# UTM constants: scale on the central meridian, false easting, false northing south.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

N3 = FLATTENING / (2 - FLATTENING)
E2 = FLATTENING * (2 - FLATTENING)
ECC = math.sqrt(E2)
RECTIFYING_RADIUS = A_AXIS / (1 + N3) * (1 + N3**2 / 4 + N3**4 / 64 + N3**6 / 256)


def _series(rows):
    return [sum(c * N3**p for p, c in row) for row in rows]


# Krüger series coefficients (Karney 2011, eqs. 35, 36 and the conformal-latitude
# series), as (power of n, coefficient) pairs, orders 1 to 6.
ALPHA = _series([
    [(1, 1 / 2), (2, -2 / 3), (3, 5 / 16), (4, 41 / 180), (5, -127 / 288), (6, 7891 / 37800)],
    [(2, 13 / 48), (3, -3 / 5), (4, 557 / 1440), (5, 281 / 630), (6, -1983433 / 1935360)],
    [(3, 61 / 240), (4, -103 / 140), (5, 15061 / 26880), (6, 167603 / 181440)],
    [(4, 49561 / 161280), (5, -179 / 168), (6, 6601661 / 7257600)],
    [(5, 34729 / 80640), (6, -3418889 / 1995840)],
    [(6, 212378941 / 319334400)],
])
BETA = _series([
    [(1, 1 / 2), (2, -2 / 3), (3, 37 / 96), (4, -1 / 360), (5, -81 / 512), (6, 96199 / 604800)],
    [(2, 1 / 48), (3, 1 / 15), (4, -437 / 1440), (5, 46 / 105), (6, -1118711 / 3870720)],
    [(3, 17 / 480), (4, -37 / 840), (5, -209 / 4480), (6, 5569 / 90720)],
    [(4, 4397 / 161280), (5, -11 / 504), (6, -830251 / 7257600)],
    [(5, 4583 / 161280), (6, -108847 / 3991680)],
    [(6, 20648693 / 638668800)],
])
DELTA = _series([
    [(1, 2), (2, -2 / 3), (3, -2), (4, 116 / 45), (5, 26 / 45), (6, -2854 / 675)],
    [(2, 7 / 3), (3, -8 / 5), (4, -227 / 45), (5, 2704 / 315), (6, 2323 / 945)],
    [(3, 56 / 15), (4, -136 / 35), (5, -1262 / 105), (6, 73814 / 2835)],
    [(4, 4279 / 630), (5, -332 / 35), (6, -399572 / 14175)],
    [(5, 4174 / 315), (6, -144838 / 6237)],
    [(6, 601676 / 22275)],
])


def is_utm(srid: Column) -> Column:
    return srid.between(32601, 32660) | srid.between(32701, 32760)


def utm_central_meridian(srid: Column) -> Column:
    zone = F.pmod(srid, F.lit(100))
    return (zone * 6 - 183).cast("double")


def supported(srid: Column) -> Column:
    return F.coalesce((srid == WGS84) | (srid == WEB_MERCATOR) | is_utm(srid), F.lit(False))


def _keep_nonfinite(v: Column, x: Column, y: Column) -> Column:
    """The converted vertex; a null, NaN or infinite coordinate stays as it is beside the other, converted one."""
    return F.struct(
        F.when(G.finite(v["x"]), x).otherwise(v["x"]).alias("x"),
        F.when(G.finite(v["y"]), y).otherwise(v["y"]).alias("y"),
        v["z"].alias("z"),
    )


def mercator_to_lonlat(v: Column) -> Column:
    lon = F.degrees(v["x"] / MERCATOR_RADIUS)
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(v["y"] / MERCATOR_RADIUS)) - F.lit(math.pi / 2))
    return _keep_nonfinite(v, lon, lat)


def lonlat_to_mercator(v: Column) -> Column:
    x = F.radians(v["x"]) * MERCATOR_RADIUS
    y = F.log(F.tan(F.lit(math.pi / 4) + F.radians(v["y"]) / 2)) * MERCATOR_RADIUS
    return _keep_nonfinite(v, x, y)


def utm_to_lonlat(v: Column, srid: Column) -> Column:
    south = srid >= 32701
    xi = (v["y"] - F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))) / (UTM_K0 * RECTIFYING_RADIUS)
    eta = (v["x"] - UTM_FALSE_EASTING) / (UTM_K0 * RECTIFYING_RADIUS)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(DELTA, start=1):
        lat = lat + d * F.sin(2 * j * chi)
    lon = utm_central_meridian(srid) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return _keep_nonfinite(v, lon, F.degrees(lat))


def lonlat_to_utm(v: Column, srid: Column) -> Column:
    phi = F.radians(v["y"])
    lam = F.radians(v["x"] - utm_central_meridian(srid))
    t = F.sinh(F.atanh(F.sin(phi)) - F.lit(ECC) * F.atanh(F.lit(ECC) * F.sin(phi)))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(ALPHA, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    south = srid >= 32701
    x = F.lit(UTM_FALSE_EASTING) + UTM_K0 * RECTIFYING_RADIUS * eta
    y = F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0)) + UTM_K0 * RECTIFYING_RADIUS * xi
    return _keep_nonfinite(v, x, y)


def map_vertices(geom: Column, fn) -> Column:
    """Apply ``fn`` (vertex -> vertex) to every vertex of a geometry."""
    return geom.withField(
        "parts",
        F.transform(
            geom["parts"],
            lambda p: p.withField("paths", F.transform(p["paths"], lambda r: F.transform(r, fn))),
        ),
    )


def to_wgs84(geom: Column | str) -> Column:
    """The geometry in lon/lat (SRID 4326); unsupported or unknown SRIDs are left alone."""
    g = G._col(geom)
    srid = g["srid"]
    merc = map_vertices(g, mercator_to_lonlat).withField("srid", F.lit(WGS84))
    utm = map_vertices(g, lambda v: utm_to_lonlat(v, srid)).withField("srid", F.lit(WGS84))
    return F.when(srid == WEB_MERCATOR, merc).when(F.coalesce(is_utm(srid), F.lit(False)), utm).otherwise(g)


def from_wgs84(geom: Column | str, srid: int) -> Column:
    """The lon/lat geometry converted to ``srid`` (3857 or a UTM zone)."""
    g = G._col(geom)
    if srid == WEB_MERCATOR:
        return map_vertices(g, lonlat_to_mercator).withField("srid", F.lit(srid))
    if 32601 <= srid <= 32660 or 32701 <= srid <= 32760:
        return map_vertices(g, lambda v: lonlat_to_utm(v, F.lit(srid))).withField("srid", F.lit(srid))
    if srid == WGS84:
        return g
    raise ValueError(f"unsupported target SRID {srid}")


def crs_status(geom: Column | str, target: int = WGS84) -> Column:
    """``missing`` (SRID null or 0), ``unsupported``, ``unchanged`` or ``reprojected``."""
    g = G._col(geom)
    srid = g["srid"]
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(srid.isNull() | (srid == 0), F.lit("missing"))
        .when(srid == target, F.lit("unchanged"))
        .when(supported(srid), F.lit("reprojected"))
        .otherwise(F.lit("unsupported"))
    )


def reproject(geom: Column | str, target: int = WGS84) -> Column:
    """Convert to ``target``; only 4326 and conversions through it are supported."""
    if target != WGS84 and not (target == WEB_MERCATOR or 32601 <= target <= 32660 or 32701 <= target <= 32760):
        raise ValueError(f"unsupported target SRID {target}")
    g = G._col(geom)
    lonlat = to_wgs84(g)
    if target == WGS84:
        return F.when(g.isNull(), g).otherwise(lonlat)
    converted = from_wgs84(lonlat, target)
    return F.when(g.isNull() | ~supported(g["srid"]), g).when(g["srid"] == target, g).otherwise(converted)
