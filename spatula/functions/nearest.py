"""The nearest ducts of span segments that share a grid cell, found batch by batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PAIRS = 1_000_000
"""Pairs of segments that are tested at once."""
FIRST_DUCTS, MOST_DUCTS = 64, 4096
"""Duct segments that a span segment is tested against in the first round, and at most in a later one."""


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold each group of rows with equal keys whole, with the first row of every group.

    The rows come sorted by their keys, so only the last group of a batch can go on in the next.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = np.concatenate([[0], 1 + np.flatnonzero(changes(table, keys))])
        head = tuple(table[k][0].as_py() for k in keys)
        cut = int(starts[-1])
        if last is not None and head != last and cut == 0:
            yield complete(held, keys)
            held = []
        elif cut:
            yield complete([*held, table.slice(0, cut)], keys)
            held = []
        held.append(table.slice(cut))
        last = tuple(table[k][-1].as_py() for k in keys)
    if held:
        yield complete(held, keys)


def complete(tables: list[pa.Table], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(tables).combine_chunks()
    return table, np.concatenate([[0], 1 + np.flatnonzero(changes(table, keys))])


def changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before it; nulls equal nulls."""
    out = np.zeros(max(0, len(table) - 1), dtype=bool)
    for c in columns:
        codes = table[c].combine_chunks().dictionary_encode("encode")
        codes = (codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes).indices.to_numpy(zero_copy_only=False)
        out |= codes[1:] != codes[:-1]
    return out


def segment_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Planar distances of segments, one pair per column; the rows are ax, ay, bx and by.  0 where they meet."""
    (ax, ay, bx, by), (cx, cy, dx, dy) = a, b
    ux, uy, vx, vy = bx - ax, by - ay, dx - cx, dy - cy
    turns = lambda wx, wy, ox, oy, px, py: np.sign(wx * (py - oy) - wy * (px - ox))

    def squared(px, py, ox, oy, wx, wy):
        length = wx * wx + wy * wy
        t = np.where(length > 0, np.fmin(1.0, np.maximum(0.0, ((px - ox) * wx + (py - oy) * wy) / length)), 0.0)
        return (ox + t * wx - px) ** 2 + (oy + t * wy - py) ** 2

    with np.errstate(all="ignore"):
        near = np.fmin(
            np.fmin(squared(cx, cy, ax, ay, ux, uy), squared(dx, dy, ax, ay, ux, uy)),
            np.fmin(squared(ax, ay, cx, cy, vx, vy), squared(bx, by, cx, cy, vx, vy)),
        )
        cross = (turns(ux, uy, ax, ay, cx, cy) * turns(ux, uy, ax, ay, dx, dy) < 0) & (turns(vx, vy, cx, cy, ax, ay) * turns(vx, vy, cx, cy, bx, by) < 0)
        return np.where(cross, 0.0, np.sqrt(near))


def keep_nearest(found: list[np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Of (span row, duct, distance, duct row) each span row's ``k`` nearest ducts, equal distances by duct; and their ranks."""
    span, duct, distance, _ = found
    order = np.lexsort((distance, duct, span))
    span, duct = span[order], duct[order]
    order = order[np.concatenate([[True], (span[1:] != span[:-1]) | (duct[1:] != duct[:-1])])[: len(order)]]
    found = [x[order] for x in found]
    order = np.lexsort((found[1], found[2], found[0]))
    span = found[0][order]
    rank = np.arange(len(span)) - np.searchsorted(span, span)
    return [x[order[rank < k]] for x in found], rank[rank < k]


def nearest_rows(table: pa.Table, groups: np.ndarray, duct_id: str, k: int, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(span rows, duct rows, distances): for each span segment the ``k`` nearest ducts of its group within ``limit``.

    A group holds its spans first, then its ducts by ascending id.  Ducts are tested in that
    order, so a span segment that meets ``k`` of them is done: no later one comes before them.
    """
    column = lambda name: table[name].to_numpy()
    is_duct = table["is_duct"].to_numpy().astype(bool)
    ends = np.append(groups[1:], len(table))
    group = np.repeat(np.arange(len(groups)), ends - groups)
    duct = np.cumsum(np.concatenate([[True], changes(table, [duct_id])]) | np.isin(np.arange(len(table)), groups))
    segment = np.stack([column(c) for c in ("ax", "ay", "bx", "by")])
    low, high = np.minimum(segment[:2], segment[2:]), np.maximum(segment[:2], segment[2:])
    origin, scale = np.stack([column("lon0"), column("lat0")] * 2), np.stack([column("kx"), column("ky")] * 2)
    pad = limit * (1 + 1e-6) / scale[:2]
    at = (groups + np.bincount(group, ~is_duct, len(groups)).astype(np.int64))[group]
    stop = ends[group]
    furthest = np.where(is_duct, 0.0, np.inf)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
    step = FIRST_DUCTS
    while len(open_rows := np.flatnonzero((at < stop) & (furthest > 0))):
        found = [best]
        counts = np.minimum(step, stop[open_rows] - at[open_rows])
        parts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS)) + 1
        for rows, count in zip(np.split(open_rows, parts), np.split(counts, parts), strict=True):
            i = np.repeat(rows, count)
            j = np.arange(len(i)) + np.repeat(at[rows] - np.cumsum(count) + count, count)
            for axis in (0, 1):
                near = (low[axis][j] <= (high[axis] + pad[axis])[i]) & (high[axis][j] >= (low[axis] - pad[axis])[i])
                i, j = i[near], j[near]
            local = lambda which: (segment[:, which] - origin[:, i]) * scale[:, i]
            distance = segment_distances(local(i), local(j))
            near = (distance <= limit) & (distance < furthest[i])
            found.append([i[near], duct[j[near]], distance[near], j[near]])
        best, rank = keep_nearest([np.concatenate(x) for x in zip(*found, strict=True)], k)
        last = rank == k - 1
        furthest[best[0][last]] = best[2][last]
        at[open_rows] += step
        step = min(2 * step, MOST_DUCTS)
    return best[0], best[3], best[2]


def nearest_of_lines(table: pa.Table, groups: np.ndarray, line: list[str], k: int, found: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """The pairs ``found`` by :func:`nearest_rows`, cut to the ``k`` nearest ducts of each whole span in its group.

    Rows that follow each other in a group and agree in the columns ``line`` are segments of one line.
    """
    spans, ducts, distance = found
    starts = np.concatenate([[True], changes(table, line)])
    starts[groups] = True
    lines = np.cumsum(starts)
    (_, _, _, kept), _ = keep_nearest([lines[spans], lines[ducts], distance, np.arange(len(spans))], k)
    return [x[kept] for x in found]


def nearest_in_groups(keys: list[str], span_id: str, duct_id: str, k: int, limit: float):
    """A function for ``mapInArrow`` over sorted segments: pairs of a span and one of its nearest ducts in the cell."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, keys):
            found = nearest_rows(table, groups, duct_id, k, limit)
            spans, ducts, distance = nearest_of_lines(table, groups, ["is_duct", duct_id, span_id, "bearing"], k, found)
            columns = [table[span_id].take(spans), table[duct_id].take(ducts), table["bearing"].take(spans), table["bearing"].take(ducts), pa.array(distance)]
            yield from pa.table(columns, names=[span_id, duct_id, "span_bearing", "duct_bearing", "distance_m"]).to_batches()

    return pairs
