"""Geometry validity under Simple Features rules, with a vertex tolerance.

Each non-null geometry gets ``TRUE`` or the first reason that applies, in this
order: ``empty``, ``invalid_coordinate``, ``ring_not_closed``,
``too_few_points``, ``self_intersection``, ``hole_outside_shell``,
``nested_holes``, ``overlapping_parts``, ``disconnected_interior``.

The first four are per-vertex tests and run as native Spark array
expressions.  The rest need pairwise segment tests; only rows that still have
polygon rings after the native tests are sent, through one Arrow-batched UDF,
to the numpy code of :mod:`spatula.functions.topology`.  Vertices closer than
the tolerance count as one (metres for SRID 4326, coordinate units otherwise).
Repeated vertices and ring orientation are not errors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spatula.functions import geometry as G
from spatula.functions import topology as topo
from spatula.schema import LINE, POLYGON
from spatula.session import share_package_path

DEFAULT_TOLERANCE = 0.005
REASONS = [
    "empty",
    "invalid_coordinate",
    "ring_not_closed",
    "too_few_points",
    "self_intersection",
    "hole_outside_shell",
    "nested_holes",
    "overlapping_parts",
    "disconnected_interior",
]


def vertex_reason(
    geom: Column | str, kx: Column, ky: Column, tolerance: float = DEFAULT_TOLERANCE
) -> Column:
    """The per-vertex reasons (``empty`` to ``too_few_points``) or null.

    ``kx`` and ``ky`` turn coordinate differences into metres; pass them as
    columns computed beforehand, because lambdas re-evaluate outer expressions
    for every element.
    """
    g = G._col(geom)
    tol2 = tolerance * tolerance

    def far(a: Column, b: Column) -> Column:
        dx = (a["x"] - b["x"]) * kx
        dy = (a["y"] - b["y"]) * ky
        return F.coalesce(dx * dx + dy * dy > tol2, F.lit(False))

    def with_anchors(path: Column) -> Column:
        first = F.get(path, 0)
        second = F.get(F.filter(path, lambda v: far(v, first)), 0)
        return F.struct(path.alias("p"), first.alias("a"), second.alias("b"))

    lines = F.transform(G.paths(g, LINE), with_anchors)
    rings = F.transform(G.paths(g, POLYGON), with_anchors)
    too_few = F.exists(lines, lambda s: s["b"].isNull()) | F.exists(
        rings,
        lambda s: (F.size(s["p"]) < 4)
        | s["b"].isNull()
        | ~F.exists(s["p"], lambda w: far(w, s["a"]) & far(w, s["b"])),
    )
    verts = G.vertices(g)
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(F.size(verts) == 0, F.lit("empty"))
        .when(F.exists(verts, lambda v: ~G.finite_xy(v)), F.lit("invalid_coordinate"))
        .when(F.exists(G.paths(g, POLYGON), G.ring_is_open), F.lit("ring_not_closed"))
        .when(too_few, F.lit("too_few_points"))
    )


def _rows(polys: pa.Array):
    """Yield, per row, the polygon parts as lists of ``(n, 2)`` arrays (None for null rows)."""
    o0 = polys.offsets.to_numpy()
    rings = polys.values
    o1 = rings.offsets.to_numpy()
    verts = rings.values
    o2 = verts.offsets.to_numpy()
    xs = verts.values.field("x").to_numpy(zero_copy_only=False)
    ys = verts.values.field("y").to_numpy(zero_copy_only=False)
    valid = polys.is_valid().to_numpy(zero_copy_only=False)
    for r in range(len(polys)):
        if not valid[r]:
            yield None
            continue
        parts = []
        for p in range(o0[r], o0[r + 1]):
            part = []
            for k in range(o1[p], o1[p + 1]):
                s, e = o2[k], o2[k + 1]
                part.append(np.column_stack([xs[s:e], ys[s:e]]))
            parts.append(part)
        yield parts


def to_local_plane(parts, kx: float, ky: float):
    """Shift to the first vertex and scale to metres (or keep coordinate units)."""
    origin = None
    out = []
    for part in parts:
        rings = []
        for ring in part:
            if len(ring) == 0:
                continue
            if origin is None:
                origin = ring[0].copy()
            rings.append((ring - origin) * np.array([kx, ky]))
        if rings:
            out.append(rings)
    return out


@F.arrow_udf(T.StringType())
def _topology_reason(polys: pa.Array, multi: pa.Array, kx: pa.Array, ky: pa.Array, tol: pa.Array) -> pa.Array:
    multi_np = multi.to_numpy(zero_copy_only=False)
    kx_np = kx.to_numpy(zero_copy_only=False)
    ky_np = ky.to_numpy(zero_copy_only=False)
    tol_np = tol.to_numpy(zero_copy_only=False)
    out = []
    for r, parts in enumerate(_rows(polys)):
        if parts is None:
            out.append(None)
            continue
        t = float(tol_np[r])
        local = to_local_plane(parts, float(kx_np[r]), float(ky_np[r]))
        local = [[topo.dedupe(ring, t) for ring in part] for part in local]
        out.append(topo.polygon_reason(local, bool(multi_np[r]), t) or "TRUE")
    return pa.array(out, pa.string())


def polygon_rings(geom: Column | str) -> Column:
    """The polygon parts' rings, ``array<array<array<vertex>>>``."""
    g = G._col(geom)
    parts = F.filter(g["parts"], lambda p: p.isNotNull() & (p["dim"] == POLYGON))
    return F.transform(parts, lambda p: F.filter(p["paths"], lambda r: r.isNotNull()))


def with_validity(
    df: DataFrame,
    geom: str = "geom",
    out: str = "validity",
    tolerance: float = DEFAULT_TOLERANCE,
    previous: str | None = None,
    changed: Column | None = None,
) -> DataFrame:
    """Add column ``out``: null for a null geometry, else ``TRUE`` or the first reason.

    With ``previous`` (an existing validity column) and ``changed`` (true where
    the geometry was altered since), unchanged rows keep the earlier verdict
    and only changed rows are validated again.
    """
    share_package_path(df.sparkSession)
    g = F.col(geom)
    tmp, kx, ky = f"__{out}_vertex", f"__{out}_kx", f"__{out}_ky"
    scale = G.metre_scale(g)
    staged = df.withColumns({kx: scale["kx"], ky: scale["ky"]})
    staged = staged.withColumn(tmp, vertex_reason(g, F.col(kx), F.col(ky), tolerance))
    needs_topology = F.col(tmp).isNull() & g.isNotNull() & F.exists(
        G.paths(g, POLYGON), lambda r: F.size(r) > 0
    )
    reuse = None
    if previous is not None and changed is not None:
        reuse = ~F.coalesce(changed, F.lit(False))
        needs_topology = needs_topology & ~reuse
    # Marked non-deterministic so the optimizer never copies the UDF into a
    # pushed-down filter, where Python functions cannot be evaluated.
    topo_reason = _topology_reason.asNondeterministic()(
        F.when(needs_topology, polygon_rings(g)),
        F.coalesce(g["type"] == "MultiPolygon", F.lit(False)),
        F.col(kx),
        F.col(ky),
        F.lit(float(tolerance)),
    )
    verdict = (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(F.col(tmp).isNotNull(), F.col(tmp))
        .when(needs_topology, topo_reason)
        .otherwise(F.lit("TRUE"))
    )
    if reuse is not None:
        verdict = F.when(reuse, F.col(previous)).otherwise(verdict)
    return staged.withColumn(out, verdict).drop(tmp, kx, ky)


def is_valid(validity: Column | str) -> Column:
    """True only for ``TRUE``; null geometry gives null."""
    v = G._col(validity)
    return v == F.lit("TRUE")
