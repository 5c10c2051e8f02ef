"""Planar topology tests on small coordinate arrays.

These run inside Arrow-batched UDFs (see :mod:`spatula.functions.validity`
and :mod:`spatula.operators.repair`): Spark partitions the table, and each
task works through its rows' rings with vectorised numpy.  Pairwise segment
tests are chunked, so a ring of many thousand vertices stays in bounded memory.

Rings are ``(n, 2)`` float arrays whose last vertex repeats the first.
"""

from __future__ import annotations

import numpy as np

CHUNK = 512
PAIRS_AT_ONCE = 1 << 20


def dedupe(ring: np.ndarray, tol: float) -> np.ndarray:
    """Drop vertices within ``tol`` of the previous kept one (repeated vertices)."""
    if len(ring) < 2:
        return ring
    keep = [0]
    last = ring[0]
    for i in range(1, len(ring)):
        if np.hypot(*(ring[i] - last)) > tol:
            keep.append(i)
            last = ring[i]
    out = ring[keep]
    if len(out) > 1 and np.hypot(*(out[-1] - ring[-1])) > 0:
        out[-1] = ring[-1]
    if len(out) > 2 and np.hypot(*(out[-1] - out[0])) <= tol:
        out[-1] = out[0]
    elif len(out) >= 2:
        out = np.vstack([out, out[:1]])
    return out


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def candidate_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j`` of segments ``a[k] -> b[k]`` whose bounding boxes overlap.

    Segments are sorted by their smallest x; each one is paired only with the
    later segments that start before it ends in x (a sweep), and the pairs are
    then filtered on y, about ``PAIRS_AT_ONCE`` at a time.  The work is near-linear
    for rings of short edges.
    """
    minx = np.minimum(a[:, 0], b[:, 0])
    maxx = np.maximum(a[:, 0], b[:, 0])
    miny = np.minimum(a[:, 1], b[:, 1])
    maxy = np.maximum(a[:, 1], b[:, 1])
    order = np.argsort(minx, kind="stable")
    sminx = minx[order]
    stop = np.searchsorted(sminx, maxx[order], side="right")
    counts = np.maximum(stop - np.arange(len(order)) - 1, 0)
    ends = np.cumsum(counts)
    found = [np.empty((2, 0), np.int64)]
    start = 0
    while start < len(order):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        some = counts[start:stop]
        first = np.repeat(np.arange(start, stop), some)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(some) - some, some)
        i, j = order[first], order[second]
        keep = (miny[i] <= maxy[j]) & (miny[j] <= maxy[i])
        found.append(np.stack([i[keep], j[keep]]))
        start = stop
    i, j = np.concatenate(found, axis=1)
    return np.minimum(i, j), np.maximum(i, j)


def near_rings(rings: list[np.ndarray], tol: float) -> list[tuple[int, int]]:
    """Index pairs ``i < j`` of rings whose bounding boxes come within ``tol`` of each other."""
    if len(rings) < 2:
        return []
    low = np.array([r.min(axis=0) for r in rings]) - tol
    high = np.array([r.max(axis=0) for r in rings]) + tol
    i, j = candidate_pairs(low, high)
    return list(zip(i.tolist(), j.tolist(), strict=True))


def _touch(a0, a1, b0, b1, proper_only=False):
    """Elementwise intersection test of segments ``a0->a1`` and ``b0->b1`` (boxes known to overlap)."""
    o1 = np.sign(_orient(a0[:, 0], a0[:, 1], a1[:, 0], a1[:, 1], b0[:, 0], b0[:, 1]))
    o2 = np.sign(_orient(a0[:, 0], a0[:, 1], a1[:, 0], a1[:, 1], b1[:, 0], b1[:, 1]))
    o3 = np.sign(_orient(b0[:, 0], b0[:, 1], b1[:, 0], b1[:, 1], a0[:, 0], a0[:, 1]))
    o4 = np.sign(_orient(b0[:, 0], b0[:, 1], b1[:, 0], b1[:, 1], a1[:, 0], a1[:, 1]))
    if proper_only:
        return (o1 * o2 < 0) & (o3 * o4 < 0)
    return (o1 * o2 <= 0) & (o3 * o4 <= 0)


def ring_self_intersects(ring: np.ndarray) -> bool:
    """True when a closed ring crosses or touches itself other than at its closing vertex."""
    a, b = ring[:-1], ring[1:]
    m = len(a)
    if m < 3:
        return False
    # A spike: the path turns back on itself at a vertex.
    u = np.roll(a, 1, axis=0) - a
    v = b - a
    cross = u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]
    dot = (u * v).sum(axis=1)
    if np.any((cross == 0) & (dot > 0)):
        return True
    i, j = candidate_pairs(a, b)
    nonadjacent = (j >= i + 2) & ~((i == 0) & (j == m - 1))
    i, j = i[nonadjacent], j[nonadjacent]
    return bool(np.any(_touch(a[i], b[i], a[j], b[j])))


def rings_cross(r: np.ndarray, s: np.ndarray, proper_only: bool = True) -> bool:
    """True when an edge of ring ``r`` crosses an edge of ring ``s``."""
    a = np.vstack([r[:-1], s[:-1]])
    b = np.vstack([r[1:], s[1:]])
    n = len(r) - 1
    i, j = candidate_pairs(a, b)
    mixed = (i < n) & (j >= n)
    i, j = i[mixed], j[mixed]
    return bool(np.any(_touch(a[i], b[i], a[j], b[j], proper_only)))


def locate(points: np.ndarray, ring: np.ndarray, tol: float) -> np.ndarray:
    """Per point: 1 inside the ring, 0 on its boundary (within ``tol``), -1 outside."""
    out = np.empty(len(points), dtype=np.int8)
    x1, y1 = ring[:-1, 0][None, :], ring[:-1, 1][None, :]
    x2, y2 = ring[1:, 0][None, :], ring[1:, 1][None, :]
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    for start in range(0, len(points), CHUNK):
        p = points[start:start + CHUNK]
        px, py = p[:, 0:1], p[:, 1:2]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2, 0.0)
            t = np.clip(t, 0.0, 1.0)
            dist = np.hypot(x1 + t * dx - px, y1 + t * dy - py)
            on = np.any(dist <= tol, axis=1)
            straddle = (y1 > py) != (y2 > py)
            xcross = x1 + (py - y1) * dx / np.where(dy == 0, 1.0, dy)
            inside = (np.count_nonzero(straddle & (px < xcross), axis=1) % 2) == 1
        out[start:start + CHUNK] = np.where(on, 0, np.where(inside, 1, -1))
    return out


def interior_point(rings: list[np.ndarray]) -> np.ndarray | None:
    """A point inside the even-odd region of ``rings``, found on a horizontal scanline."""
    ys = np.unique(np.concatenate([r[:, 1] for r in rings]))
    if len(ys) < 2:
        return None
    mid = len(ys) // 2
    y0 = (ys[mid - 1] + ys[mid]) / 2.0
    xs = []
    for r in rings:
        x1, y1, x2, y2 = r[:-1, 0], r[:-1, 1], r[1:, 0], r[1:, 1]
        sel = (y1 > y0) != (y2 > y0)
        xs.append(x1[sel] + (y0 - y1[sel]) * (x2[sel] - x1[sel]) / (y2[sel] - y1[sel]))
    xs = np.sort(np.concatenate(xs))
    if len(xs) < 2:
        return None
    return np.array([(xs[0] + xs[1]) / 2.0, y0])


def _inside_polygon(points: np.ndarray, rings: list[np.ndarray], tol: float) -> np.ndarray:
    """Per point: strictly inside the polygon made of a shell and its holes."""
    inside = locate(points, rings[0], tol) == 1
    for hole in rings[1:]:
        inside &= locate(points, hole, tol) == -1
    return inside


def _probe_points(ring: np.ndarray) -> np.ndarray:
    """The ring's vertices and edge midpoints."""
    return np.vstack([ring[:-1], (ring[:-1] + ring[1:]) / 2.0])


def polygon_reason(parts: list[list[np.ndarray]], multi: bool, tol: float) -> str | None:
    """First topological reason a set of polygon parts is invalid, or None.

    ``parts`` holds each polygon's rings (shell first), already closed and
    free of repeated vertices.  The reasons are tried in priority order over
    all parts: self_intersection, hole_outside_shell, nested_holes,
    overlapping_parts (only between parts of a MultiPolygon) and
    disconnected_interior.
    """
    for rings in parts:
        for r in rings:
            if ring_self_intersects(r):
                return "self_intersection"
    for rings in parts:
        shell = rings[0]
        for hole in rings[1:]:
            loc = locate(_probe_points(hole), shell, tol)
            if np.any(loc == -1) or rings_cross(hole, shell):
                return "hole_outside_shell"
            if np.all(loc == 0):
                return "hole_outside_shell"
    for rings in parts:
        holes = rings[1:]
        for i, j in near_rings(holes, tol):
            for h, g in ((holes[i], holes[j]), (holes[j], holes[i])):
                if np.any(locate(_probe_points(h), g, tol) == 1):
                    return "nested_holes"
    if multi:
        for i, j in near_rings([rings[0] for rings in parts], 0.0):
            p, q = parts[i], parts[j]
            if rings_cross(p[0], q[0]):
                return "overlapping_parts"
            for a, b in ((p, q), (q, p)):
                probes = _probe_points(a[0])
                ip = interior_point(a)
                if ip is not None:
                    probes = np.vstack([probes, ip[None, :]])
                if np.any(_inside_polygon(probes, b, tol)):
                    return "overlapping_parts"
    for rings in parts:
        if len(rings) > 1 and _interior_disconnected(rings, tol):
            return "disconnected_interior"
    return None


def _interior_disconnected(rings: list[np.ndarray], tol: float) -> bool:
    """Rings that touch twice, or touch in a cycle, split the interior."""
    parent = list(range(len(rings)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in near_rings(rings, tol):
        pts = []
        for a, b in ((rings[i], rings[j]), (rings[j], rings[i])):
            on = locate(a[:-1], b, tol) == 0
            pts.extend(map(tuple, np.round(a[:-1][on] / max(tol, 1e-12))))
        touches = len(set(pts))
        if touches >= 2:
            return True
        if touches == 1:
            ri, rj = find(i), find(j)
            if ri == rj:
                return True
            parent[ri] = rj
    return False


def ring_area(ring: np.ndarray) -> float:
    """Signed shoelace area; positive for counter-clockwise rings."""
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _node_params(a: np.ndarray, b: np.ndarray) -> list[list[float]]:
    """Per segment, the parameters in (0, 1) where other segments meet it."""
    params: list[list[float]] = [[] for _ in range(len(a))]
    i, j = candidate_pairs(a, b)
    if len(i) == 0:
        return params
    p, r = a[i], b[i] - a[i]
    q, s = a[j], b[j] - a[j]
    rxs = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
    qp = q - p
    qpxr = qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]
    qpxs = qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = qpxs / rxs
        u = qpxr / rxs
        rr = (r * r).sum(1)
        ss = (s * s).sum(1)
        t0 = (qp * r).sum(1) / rr
        t1 = t0 + (s * r).sum(1) / rr
        u0 = -(qp * s).sum(1) / ss
        u1 = u0 + (r * s).sum(1) / ss
    crossing = (rxs != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
    collinear = (rxs == 0) & (qpxr == 0)
    for k in np.nonzero(crossing | collinear)[0]:
        si, sj = int(i[k]), int(j[k])
        if crossing[k]:
            cand_i, cand_j = [t[k]], [u[k]]
        else:
            cand_i, cand_j = [t0[k], t1[k]], [u0[k], u1[k]]
        params[si].extend(v for v in cand_i if 0 < v < 1)
        params[sj].extend(v for v in cand_j if 0 < v < 1)
    return params


def even_odd_polygons(rings: list[np.ndarray], snap: float) -> list[list[np.ndarray]]:
    """Rebuild the region covered by an odd number of ``rings`` as valid polygons.

    All edges are split where they meet, coincident edges cancel in pairs,
    each remaining edge is oriented with the region on its left (a parity
    probe next to its midpoint), and the edges are traced into rings that are
    split wherever they revisit a node.  Counter-clockwise rings become
    shells; clockwise rings are holes of the smallest shell around them.
    """
    segs_a, segs_b = [], []
    for r in rings:
        if len(r) < 2:
            continue
        closed = r if np.array_equal(r[0], r[-1]) else np.vstack([r, r[:1]])
        segs_a.append(closed[:-1])
        segs_b.append(closed[1:])
    if not segs_a:
        return []
    a = np.vstack(segs_a)
    b = np.vstack(segs_b)
    nonzero = np.any(a != b, axis=1)
    a, b = a[nonzero], b[nonzero]
    if len(a) < 3:
        return []
    params = _node_params(a, b)
    nodes: dict[tuple[int, int], int] = {}
    coords: list[np.ndarray] = []

    def node(pt: np.ndarray) -> int:
        key = (int(np.round(pt[0] / snap)), int(np.round(pt[1] / snap)))
        idx = nodes.get(key)
        if idx is None:
            idx = len(coords)
            nodes[key] = idx
            coords.append(pt)
        return idx

    counts: dict[tuple[int, int], int] = {}
    for k in range(len(a)):
        ts = sorted(set([0.0, 1.0, *params[k]]))
        pts = [node(a[k] + tv * (b[k] - a[k])) for tv in ts]
        for u, v in zip(pts[:-1], pts[1:]):
            if u != v:
                key = (min(u, v), max(u, v))
                counts[key] = counts.get(key, 0) + 1
    edges = [e for e, c in counts.items() if c % 2 == 1]
    if len(edges) < 3:
        return []
    xy = np.array(coords)
    e = np.array(edges)
    p0, p1 = xy[e[:, 0]], xy[e[:, 1]]
    mid = (p0 + p1) / 2.0
    d = p1 - p0
    length = np.hypot(d[:, 0], d[:, 1])
    normal = np.column_stack([-d[:, 1], d[:, 0]]) / length[:, None]
    probe = mid + normal * (length[:, None] * 1e-6)
    inside = _parity(probe, p0, p1)
    directed = [(int(u), int(v)) if ins else (int(v), int(u)) for (u, v), ins in zip(e, inside)]
    out: dict[int, list[int]] = {}
    for k, (u, v) in enumerate(directed):
        out.setdefault(u, []).append(k)
    used = np.zeros(len(directed), dtype=bool)
    loops: list[list[int]] = []
    for start in range(len(directed)):
        if used[start]:
            continue
        seq = [directed[start][0]]
        cur = start
        for _ in range(len(directed) + 1):
            used[cur] = True
            u, v = directed[cur]
            seq.append(v)
            if v == seq[0]:
                break
            din = xy[v] - xy[u]
            best, best_angle = None, -np.inf
            for k in out.get(v, []):
                if used[k]:
                    continue
                dout = xy[directed[k][1]] - xy[v]
                angle = np.arctan2(din[0] * dout[1] - din[1] * dout[0], din[0] * dout[0] + din[1] * dout[1])
                if angle > best_angle:
                    best, best_angle = k, angle
            if best is None:
                break
            cur = best
        loops.extend(_split_at_repeats(seq))
    shells, holes = [], []
    for loop in loops:
        ring = xy[loop + [loop[0]]]
        area = ring_area(ring)
        if area > 0:
            shells.append((ring, area))
        elif area < 0:
            holes.append(ring)
    polygons = [[s] for s, _ in shells]
    for hole in holes:
        d0 = hole[1] - hole[0]
        probe_pt = (hole[0] + hole[1]) / 2.0 + np.array([-d0[1], d0[0]]) * 1e-6
        best, best_area = None, np.inf
        for k, (shell, area) in enumerate(shells):
            if area < best_area and locate(probe_pt[None, :], shell, 0.0)[0] == 1:
                best, best_area = k, area
        if best is not None:
            polygons[best].append(hole)
    return polygons


def _parity(points: np.ndarray, p0: np.ndarray, p1: np.ndarray) -> np.ndarray:
    """Even-odd membership of ``points`` in the region bounded by edges ``p0 -> p1``."""
    out = np.zeros(len(points), dtype=bool)
    x1, y1 = p0[None, :, 0], p0[None, :, 1]
    x2, y2 = p1[None, :, 0], p1[None, :, 1]
    for start in range(0, len(points), CHUNK):
        p = points[start:start + CHUNK]
        px, py = p[:, 0:1], p[:, 1:2]
        straddle = (y1 > py) != (y2 > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            xcross = x1 + (py - y1) * (x2 - x1) / np.where(y2 == y1, 1.0, y2 - y1)
        out[start:start + CHUNK] = (np.count_nonzero(straddle & (px < xcross), axis=1) % 2) == 1
    return out


def _split_at_repeats(seq: list[int]) -> list[list[int]]:
    """Split a closed node walk into loops that visit each node once."""
    if len(seq) < 2 or seq[0] != seq[-1]:
        return []
    loops, stack, pos = [], [], {}
    for v in seq[:-1]:
        if v in pos:
            k = pos[v]
            loop = stack[k:]
            for w in loop[1:]:
                pos.pop(w, None)
            stack = stack[:k + 1]
            if len(loop) >= 3:
                loops.append(loop)
        else:
            pos[v] = len(stack)
            stack.append(v)
    if len(stack) >= 3:
        loops.append(stack)
    return loops
