"""Matching spans to the ducts that carry them.

The k-nearest join within a distance runs as a grid equi-join: the segments of
spans, widened by the search distance, and those of ducts are copied to the
grid cells they pass, and the two sides are joined on the cell.  A long segment
takes the cells along its length, not those of its box, so a line with a vertex
far off stays cheap.  Where only a span's nearest ducts are wanted, the segments of both
sides are sorted by cell instead, and each cell passes on the nearest without its pairs ever
being stored or sorted (:mod:`spatula.functions.nearest`).  Cells crowded with spans, with
ducts or with both are split over several tasks (:mod:`spatula.operators.skew`).

Distances and bearings are measured on a local plane: for lon/lat data
(SRID 4326) longitude differences are scaled by the cosine of the span's
latitude; other SRIDs are taken as metres.  Candidate ranking and scoring
share one partitioning by span, so the second window adds no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions.nearest import nearest_in_groups
from spatula.operators import skew
from spatula.session import share_package_path

M = G.METRES_PER_DEGREE
MAX_LAT_COS = math.cos(math.radians(89.9))
CELL_ROWS = 65_536
"""Segments of one side that one group of tests holds; a group tests at most the square of it."""
BOX_CELLS = 16
"""Cells up to which a segment goes to its whole box."""
GRID_STRIPS = 500_000
"""Strips of cells to each side of the origin: for cells of 100 m, more than the way around the earth."""


def _segments(path: Column) -> Column:
    """``array<struct<ax,ay,bx,by>>`` of a path's finite vertices; one vertex gives a point segment."""
    p = F.filter(path, G.finite_xy)
    n = F.size(p)

    def seg(a: Column, b: Column) -> Column:
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

    many = F.transform(F.sequence(F.lit(0), n - 2), lambda i: seg(F.get(p, i), F.get(p, i + 1)))
    one = F.array(seg(F.get(p, 0), F.get(p, 0)))
    return F.when(n >= 2, many).when(n == 1, one).otherwise(F.array().cast("array<struct<ax:double,ay:double,bx:double,by:double>>"))


def prepare_lines(df: DataFrame, id_col: str, geom: str = "geom") -> DataFrame:
    """``(id, srid, segs, first, last)`` for rows with at least one finite vertex."""
    g = F.col(geom)
    verts = F.filter(G.vertices(g), G.finite_xy)
    return (
        df.filter(g.isNotNull())
        .select(
            F.col(id_col),
            g["srid"].alias("srid"),
            F.flatten(F.transform(G.paths(g), _segments)).alias("segs"),
            F.get(verts, 0).alias("first"),
            F.try_element_at(verts, F.lit(-1)).alias("last"),
        )
        .filter(F.size("segs") > 0)
    )


def _is_degrees(srid: Column) -> Column:
    return F.coalesce(srid == 4326, F.lit(False))


def bearing(first: Column, last: Column, srid: Column) -> Column:
    """Degrees clockwise from north, first to last vertex; null if they coincide."""
    deg = _is_degrees(srid)
    kx = F.when(deg, F.lit(M) * F.cos(F.radians(first["y"]))).otherwise(F.lit(1.0))
    ky = F.when(deg, F.lit(M)).otherwise(F.lit(1.0))
    dx = (last["x"] - first["x"]) * kx
    dy = (last["y"] - first["y"]) * ky
    b = F.pmod(F.degrees(F.atan2(dx, dy)), F.lit(360.0))
    return F.when((dx != 0) | (dy != 0), b)


def alignment_delta(b1: Column, b2: Column) -> Column:
    """``least(d, 180 - d)`` with ``d = |b1 - b2|`` reduced modulo 180, in [0, 90]."""
    d = F.pmod(F.abs(b1 - b2), F.lit(180.0))
    return F.least(d, F.lit(180.0) - d)


def _cells(lo: Column, hi: Column, size: Column) -> Column:
    """Numbers of the grid lines' strips from ``lo`` to ``hi``, within ``GRID_STRIPS`` of the origin."""
    strip = lambda x: F.least(F.greatest(F.floor(x / size), F.lit(-GRID_STRIPS)), F.lit(GRID_STRIPS)).cast("long")
    return F.sequence(strip(lo), strip(hi))


def in_cells(segments: DataFrame, size: Column, pad_x: Column, pad_y: Column) -> DataFrame:
    """Copy each segment (``ax, ay, bx, by``) to the grid cells that it passes within the pads: adds ``cx``, ``cy``.

    A short segment goes to all cells of its widened box, ``minx`` to ``maxy``.  For a
    longer one (``walked``) the box would hold far more cells than the segment passes: its
    strips of cells are taken one by one, and in each only the cells that it passes there.
    """
    df = segments.withColumns({
        "minx": F.least("ax", "bx") - pad_x, "maxx": F.greatest("ax", "bx") + pad_x,
        "miny": F.least("ay", "by") - pad_y, "maxy": F.greatest("ay", "by") + pad_y,
    })
    # In doubles: a vertex can be so far off that numbers of strips pass 64 bits.
    across, along = (F.floor(F.col(f"max{c}") / size).cast("double") - F.floor(F.col(f"min{c}") / size).cast("double") + 1 for c in "xy")
    df = df.withColumn("walked", across * along > BOX_CELLS)
    df = df.withColumn("cx", F.explode(_cells(F.col("minx"), F.col("maxx"), size)))
    # Pads of a thousandth of a cell keep rounding errors of steep lines out of the result.
    slack = F.greatest(pad_x, size / 1000)
    x0 = F.least(F.greatest(F.col("cx") * size - slack, F.least("ax", "bx")), F.greatest("ax", "bx"))
    x1 = F.greatest(F.least((F.col("cx") + 1) * size + slack, F.greatest("ax", "bx")), F.least("ax", "bx"))
    at = lambda x: F.col("ay") + (x - F.col("ax")) * F.try_divide(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax"))
    rise = F.greatest(pad_y, size / 1000)
    low = F.when(F.col("walked") & (F.col("ax") != F.col("bx")), F.least(at(x0), at(x1)) - rise).otherwise(F.col("miny"))
    high = F.when(F.col("walked") & (F.col("ax") != F.col("bx")), F.greatest(at(x0), at(x1)) + rise).otherwise(F.col("maxy"))
    return df.withColumn("cy", F.explode(_cells(low, high, size)))


def _orient(ax, ay, bx, by, cx, cy):
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _point_seg_d2(ax, ay, bx, by, px, py):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / l2))).otherwise(0.0)
    ex, ey = ax + t * dx - px, ay + t * dy - py
    return ex * ex + ey * ey


def segment_distance(s: Column, t: Column) -> Column:
    """Planar distance between segments ``s`` and ``t`` (structs ax, ay, bx, by); 0 if they meet."""
    o1 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
    o2 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])
    o3 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"])
    o4 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"])
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    d2 = F.least(
        _point_seg_d2(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]),
        _point_seg_d2(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]),
        _point_seg_d2(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]),
        _point_seg_d2(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]),
    )
    return F.when(proper, F.lit(0.0)).otherwise(F.sqrt(d2))


def with_segment_distance(df: DataFrame, s: str, t: str, out: str = "distance_m") -> DataFrame:
    """Add the distance between segment columns ``s`` and ``t`` in small projection steps.

    Each step is a short expression, so generated code stays small and every
    intermediate value is computed once per row.  Columns named with two
    underscores are dropped.
    """
    a = {"ax": F.col(f"{s}.ax"), "ay": F.col(f"{s}.ay"), "bx": F.col(f"{s}.bx"), "by": F.col(f"{s}.by"),
         "cx": F.col(f"{t}.ax"), "cy": F.col(f"{t}.ay"), "dx": F.col(f"{t}.bx"), "dy": F.col(f"{t}.by")}
    df = df.withColumns({f"__{k}": v for k, v in a.items()})

    def c(n: str) -> Column:
        return F.col(f"__{n}")

    df = df.withColumns(
        {
            "__ux": c("bx") - c("ax"), "__uy": c("by") - c("ay"),
            "__vx": c("dx") - c("cx"), "__vy": c("dy") - c("cy"),
        }
    )
    df = df.withColumns(
        {
            "__o1": F.signum(c("ux") * (c("cy") - c("ay")) - c("uy") * (c("cx") - c("ax"))),
            "__o2": F.signum(c("ux") * (c("dy") - c("ay")) - c("uy") * (c("dx") - c("ax"))),
            "__o3": F.signum(c("vx") * (c("ay") - c("cy")) - c("vy") * (c("ax") - c("cx"))),
            "__o4": F.signum(c("vx") * (c("by") - c("cy")) - c("vy") * (c("bx") - c("cx"))),
            "__ul2": c("ux") * c("ux") + c("uy") * c("uy"),
            "__vl2": c("vx") * c("vx") + c("vy") * c("vy"),
        }
    )

    def clamp_t(px, py, ox, oy, dxn, dyn, l2):
        raw = ((px - ox) * dxn + (py - oy) * dyn) / l2
        return F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))).otherwise(F.lit(0.0))

    df = df.withColumns(
        {
            "__t1": clamp_t(c("cx"), c("cy"), c("ax"), c("ay"), c("ux"), c("uy"), c("ul2")),
            "__t2": clamp_t(c("dx"), c("dy"), c("ax"), c("ay"), c("ux"), c("uy"), c("ul2")),
            "__t3": clamp_t(c("ax"), c("ay"), c("cx"), c("cy"), c("vx"), c("vy"), c("vl2")),
            "__t4": clamp_t(c("bx"), c("by"), c("cx"), c("cy"), c("vx"), c("vy"), c("vl2")),
        }
    )

    def d2(px, py, ox, oy, dxn, dyn, tt):
        return F.pow(ox + tt * dxn - px, 2) + F.pow(oy + tt * dyn - py, 2)

    df = df.withColumn(
        "__d2",
        F.least(
            d2(c("cx"), c("cy"), c("ax"), c("ay"), c("ux"), c("uy"), c("t1")),
            d2(c("dx"), c("dy"), c("ax"), c("ay"), c("ux"), c("uy"), c("t2")),
            d2(c("ax"), c("ay"), c("cx"), c("cy"), c("vx"), c("vy"), c("t3")),
            d2(c("bx"), c("by"), c("cx"), c("cy"), c("vx"), c("vy"), c("t4")),
        ),
    )
    proper = (c("o1") * c("o2") < 0) & (c("o3") * c("o4") < 0)
    df = df.withColumn(out, F.when(proper, F.lit(0.0)).otherwise(F.sqrt(c("d2"))))
    return df.drop(*[x for x in df.columns if x.startswith("__")])


def candidate_pairs(
    spans: DataFrame,
    ducts: DataFrame,
    span_id: str = "span_id",
    duct_id: str = "duct_id",
    max_distance: float = 25.0,
    geom: str = "geom",
    cell_rows: int = CELL_ROWS,
    cell_factor: float = 4.0,
    k: int | None = None,
) -> DataFrame:
    """The (span, duct) pairs within ``max_distance`` metres, with ``distance_m`` and both bearings.

    With ``k`` only pairs that can be among a span's ``k`` nearest are kept: each
    cell passes on its own ``k`` nearest ducts of a span, so that the rows shuffled by span
    grow with the spans and not with the ducts around them.

    Grid cells are ``cell_factor`` times the distance wide.  Smaller cells
    copy each segment into more cells; larger ones test more segment pairs per
    cell, which grows with the square of local density.  A cell with more than
    ``cell_rows`` segments of one side is split, so that at most ``cell_rows`` segments
    of each side are ever tested against each other at once.
    """
    cell_m = cell_factor * max_distance
    scale = lambda deg, metres: F.when(deg, F.lit(metres / M)).otherwise(F.lit(metres))
    corners = ["ax", "ay", "bx", "by"]
    s = prepare_lines(spans, span_id, geom)
    deg = _is_degrees(F.col("srid"))
    s = s.select(
        span_id, "srid",
        bearing(F.col("first"), F.col("last"), F.col("srid")).alias("span_bearing"),
        F.col("first.x").alias("lon0"), F.col("first.y").alias("lat0"),
        F.when(deg, F.lit(M) * F.cos(F.radians(F.col("first.y")))).otherwise(1.0).alias("kx"),
        F.when(deg, F.lit(M)).otherwise(1.0).alias("ky"),
        F.inline("segs"),
    )
    # In degrees, widen by the smallest longitude scale along the segment.
    far_lat = F.least(F.greatest(F.abs("ay"), F.abs("by")) + F.lit(max_distance / M), F.lit(89.9))
    pad_x = F.when(deg, F.lit(max_distance / M) / F.greatest(F.cos(F.radians(far_lat)), F.lit(MAX_LAT_COS))).otherwise(F.lit(max_distance))
    s = in_cells(s, scale(deg, cell_m), pad_x, scale(deg, max_distance))

    d = prepare_lines(ducts, duct_id, geom).select(
        duct_id, F.col("srid").alias("d_srid"), bearing(F.col("first"), F.col("last"), F.col("srid")).alias("duct_bearing"), F.inline("segs")
    )
    d = in_cells(d, scale(_is_degrees(F.col("d_srid")), cell_m), F.lit(0.0), F.lit(0.0))
    d = d.withColumnsRenamed({c: f"d_{c}" for c in [*corners, "minx", "maxx", "miny", "maxy", "walked"]})

    cell = ["cx", "cy"]
    crowded = lambda rows: skew.hot_keys(rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("__n")), cell, "__n", cell_rows)
    many_spans, many_ducts = crowded(s), crowded(d)
    span_part, duct_part = "__span_part", "__duct_part"
    # Each side's rows are dealt out over the parts of their cell and copied to those of the other side.
    s = skew.salt_rows(s, cell, many_spans).withColumnRenamed(skew.SALT, span_part)
    s = skew.copy_rows(s, cell, many_ducts).withColumnRenamed(skew.SALT, duct_part)
    d = skew.salt_rows(d, cell, many_ducts).withColumnRenamed(skew.SALT, duct_part)
    d = skew.copy_rows(d, cell, many_spans).withColumnRenamed(skew.SALT, span_part)
    cell += [span_part, duct_part]
    if k is not None:
        return _nearest_pairs(s, d, cell, span_id, duct_id, k, max_distance)
    joined = s.join(d, cell)
    # Two short segments meet in every cell that both boxes cover, and count in the one
    # holding the lower-left corner of the boxes' overlap.
    size = scale(deg, cell_m)
    ref_x, ref_y = F.greatest("minx", "d_minx"), F.greatest("miny", "d_miny")
    here = (F.floor(ref_x / size) == F.col("cx")) & (F.floor(ref_y / size) == F.col("cy"))
    keep = (
        (here | F.col("walked") | F.col("d_walked"))
        & (ref_x <= F.least("maxx", "d_maxx"))
        & (ref_y <= F.least("maxy", "d_maxy"))
        & F.col("srid").eqNullSafe(F.col("d_srid"))
    )

    def local(prefix: str) -> Column:
        """A segment on the span's local plane."""
        x, y = (lambda c: (F.col(prefix + c) - F.col("lon0")) * F.col("kx")), (lambda c: (F.col(prefix + c) - F.col("lat0")) * F.col("ky"))
        return F.struct(x("ax").alias("ax"), y("ay").alias("ay"), x("bx").alias("bx"), y("by").alias("by"))

    # Plain columns rather than a lambda: generated code evaluates the
    # distance once per (span segment, duct segment) pair.
    pair = [span_id, duct_id, "span_bearing", "duct_bearing"]
    tested = joined.filter(keep).select(*pair, local("").alias("__span_seg"), local("d_").alias("__seg"))
    pairs = with_segment_distance(tested, "__span_seg", "__seg")
    # The distance limit is applied to the minimum: a filter on the computed
    # distance before the aggregate would be pushed below the projections and
    # inline the whole formula a second time.
    # Bearings depend only on the span and the duct, so they ride along as keys.
    return pairs.groupBy(*pair).agg(F.min("distance_m").alias("distance_m")).filter(F.col("distance_m") <= max_distance)


def _nearest_pairs(s: DataFrame, d: DataFrame, cell: list[str], span_id: str, duct_id: str, k: int, max_distance: float) -> DataFrame:
    """The pairs of :func:`candidate_pairs` that can be among a span's ``k`` nearest, from segments copied to cells.

    Both sides go to the task of their cell as they are, and a cell passes on ``k`` pairs of a
    span at most, however many segments it has there.  So what is shuffled grows with the
    lines and ``k``, not with the pairs.
    """
    share_package_path(s.sparkSession)
    corners = ["ax", "ay", "bx", "by"]
    spans = s.select(*cell, "srid", F.lit(0).alias("is_duct"), span_id, F.col("span_bearing").alias("bearing"), *corners, "lon0", "lat0", "kx", "ky")
    ducts = d.select(*cell, F.col("d_srid").alias("srid"), F.lit(1).alias("is_duct"), duct_id, F.col("duct_bearing").alias("bearing"), *[F.col(f"d_{c}").alias(c) for c in corners])
    group = [*cell, "srid"]
    rows = spans.unionByName(ducts, allowMissingColumns=True).repartition(*cell).sortWithinPartitions(*group, "is_duct", duct_id, span_id, "bearing")
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    found = rows.mapInArrow(
        nearest_in_groups(group, span_id, duct_id, k, max_distance),
        f"`{span_id}` {types[span_id]}, `{duct_id}` {types[duct_id]}, span_bearing double, duct_bearing double, distance_m double",
    )
    # Bearings depend only on the span and the duct, so they ride along as keys.
    return found.repartition(span_id).groupBy(span_id, duct_id, "span_bearing", "duct_bearing").agg(F.min("distance_m").alias("distance_m"))


def nearest(pairs: DataFrame, k: int = 8, span_id: str = "span_id", duct_id: str = "duct_id") -> DataFrame:
    """Keep each span's ``k`` nearest ducts, ranked by distance then duct id."""
    w = Window.partitionBy(span_id).orderBy("distance_m", duct_id)
    return pairs.withColumn("candidate_rank", F.row_number().over(w)).filter(F.col("candidate_rank") <= k)


def score(
    candidates: DataFrame,
    spans: DataFrame,
    ducts: DataFrame,
    span_id: str = "span_id",
    duct_id: str = "duct_id",
    angle_tolerance: float = 25.0,
    penalty: float = 1000.0,
    geom: str = "geom",
    bearing_function=None,
) -> DataFrame:
    """Add bearings, ``alignment_delta``, ``match_score`` and ``score_rank``.

    ``bearing_function`` (geometry column to degrees) replaces the default
    first-to-last-vertex bearing.
    """
    def bearings(df: DataFrame, key: str, out: str) -> DataFrame:
        return df.select(key, bearing_function(F.col(geom)).cast("double").alias(out))

    if bearing_function is not None:
        candidates = (
            candidates.drop("span_bearing", "duct_bearing")
            .join(bearings(spans, span_id, "span_bearing"), span_id, "left")
            .join(bearings(ducts, duct_id, "duct_bearing"), duct_id, "left")
        )
    delta = alignment_delta(F.col("span_bearing"), F.col("duct_bearing"))
    scored = (
        candidates.withColumn("alignment_delta", delta)
        .withColumn(
            "match_score",
            F.when(F.coalesce(F.col("alignment_delta") > angle_tolerance, F.lit(True)), F.col("distance_m") + penalty)
            .otherwise(F.col("distance_m") + F.col("alignment_delta")),
        )
    )
    w = Window.partitionBy(span_id).orderBy("match_score", "distance_m", duct_id)
    return scored.withColumn("score_rank", F.row_number().over(w))


def best_match(
    scored: DataFrame,
    spans: DataFrame,
    span_id: str = "span_id",
    duct_id: str = "duct_id",
    current: str = "matched_duct_id",
) -> DataFrame:
    """One row per span with a candidate: the lowest score wins; status against the current duct."""
    best = scored.filter(F.col("score_rank") == 1)
    cur = spans.select(span_id, F.col(current).alias("current_duct_id"))
    out = best.join(cur, span_id, "left")
    status = F.when(F.col("current_duct_id").eqNullSafe(F.col(duct_id)), "MATCHED").otherwise("INCORRECT_ASSOCIATION")
    return out.select(
        span_id,
        "current_duct_id",
        F.col(duct_id).alias("recommended_duct_id"),
        "distance_m",
        "alignment_delta",
        "match_score",
        status.alias("association_status"),
    )


def associate(
    spans: DataFrame,
    ducts: DataFrame,
    k: int = 8,
    max_distance: float = 25.0,
    angle_tolerance: float = 25.0,
    penalty: float = 1000.0,
    bearing_function=None,
) -> DataFrame:
    """Recommend a duct for every span with a candidate, and flag mismatches."""
    cands = nearest(candidate_pairs(spans, ducts, max_distance=max_distance, k=k), k)
    scored = score(cands, spans, ducts, angle_tolerance=angle_tolerance, penalty=penalty, bearing_function=bearing_function)
    return best_match(scored, spans)


def known_corrections(corrections: DataFrame, spans: DataFrame, association: DataFrame) -> DataFrame:
    """Compare field-verified pairs with the current and the recommended duct."""
    cur = spans.select("span_id", F.col("matched_duct_id").alias("current_duct_id"))
    rec = association.select("span_id", "recommended_duct_id")
    out = corrections.select("span_id", "expected_duct_id").join(cur, "span_id", "left").join(rec, "span_id", "left")
    return out.withColumns(
        {
            "current_agrees": F.coalesce(F.col("current_duct_id") == F.col("expected_duct_id"), F.lit(False)),
            "recommended_agrees": F.coalesce(F.col("recommended_duct_id") == F.col("expected_duct_id"), F.lit(False)),
        }
    )
