"""Span-to-duct matching: the grid join equals brute force; plan has no pair explosion."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatula.operators import match
from spatula.plans import network
from spatula.schema import GEOM_DDL

M = 6378137.0 * math.pi / 180.0


def _lines(df, key):
    out = {}
    for r in df.collect():
        g = r.geom
        if g is None:
            continue
        paths = []
        for p in g.parts or []:
            for path in p.paths or []:
                pts = [(v.x, v.y) for v in path if v.x is not None and v.y is not None and math.isfinite(v.x) and math.isfinite(v.y)]
                if pts:
                    paths.append(np.array(pts))
        if paths:
            out[r[key]] = paths
    return out


def _seg_dist(a0, a1, b0, b1):
    def pt_seg(p, s0, s1):
        d = s1 - s0
        l2 = (d * d).sum(-1)
        t = np.where(l2 > 0, np.clip(((p - s0) * d).sum(-1) / np.where(l2 > 0, l2, 1), 0, 1), 0)
        return np.hypot(*(s0 + t[..., None] * d - p).T)

    def orient(p, q, r):
        return np.sign((q[..., 0] - p[..., 0]) * (r[..., 1] - p[..., 1]) - (q[..., 1] - p[..., 1]) * (r[..., 0] - p[..., 0]))

    proper = (orient(a0, a1, b0) * orient(a0, a1, b1) < 0) & (orient(b0, b1, a0) * orient(b0, b1, a1) < 0)
    d = np.minimum.reduce([pt_seg(b0, a0, a1), pt_seg(b1, a0, a1), pt_seg(a0, b0, b1), pt_seg(a1, b0, b1)])
    return np.where(proper, 0.0, d)


def _segments(paths):
    segs = []
    for p in paths:
        if len(p) == 1:
            segs.append((p[0], p[0]))
        for i in range(len(p) - 1):
            segs.append((p[i], p[i + 1]))
    return np.array([s[0] for s in segs]), np.array([s[1] for s in segs])


def brute_force_pairs(spans, ducts, max_distance=25.0):
    d_a, d_b, d_id = [], [], []
    for duct_id, paths in ducts.items():
        a, b = _segments(paths)
        d_a.append(a)
        d_b.append(b)
        d_id.extend([duct_id] * len(a))
    d_a, d_b, d_id = np.vstack(d_a), np.vstack(d_b), np.array(d_id)
    out = {}
    for span_id, paths in spans.items():
        lon0, lat0 = paths[0][0]
        k = np.array([M * math.cos(math.radians(lat0)), M])
        sa, sb = _segments(paths)
        best = np.full(len(d_a), np.inf)
        for s0, s1 in zip(sa, sb):
            dist = _seg_dist(
                ((s0 - (lon0, lat0)) * k)[None, :].repeat(len(d_a), 0), ((s1 - (lon0, lat0)) * k)[None, :].repeat(len(d_a), 0),
                (d_a - (lon0, lat0)) * k, (d_b - (lon0, lat0)) * k,
            )
            best = np.minimum(best, dist)
        for duct_id in np.unique(d_id[best <= max_distance]):
            out[(span_id, int(duct_id))] = float(best[d_id == duct_id].min())
    return out


def test_grid_join_equals_brute_force(spark, sf01):
    spans = spark.read.parquet(f"{sf01}/spans.parquet")
    ducts = spark.read.parquet(f"{sf01}/ducts.parquet")
    got = {(r.span_id, r.duct_id): r.distance_m for r in match.candidate_pairs(spans, ducts).collect()}
    want = brute_force_pairs(_lines(spans.filter("geom.srid = 4326"), "span_id"), _lines(ducts.filter("geom.srid = 4326"), "duct_id"))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_grid_join_with_split_cells_equals_brute_force(spark, sf01):
    spans = spark.read.parquet(f"{sf01}/spans.parquet")
    ducts = spark.read.parquet(f"{sf01}/ducts.parquet")
    pairs = match.candidate_pairs(spans, ducts, cell_rows=3)
    got = {(r.span_id, r.duct_id): r.distance_m for r in pairs.collect()}
    want = brute_force_pairs(_lines(spans.filter("geom.srid = 4326"), "span_id"), _lines(ducts.filter("geom.srid = 4326"), "duct_id"))
    assert pairs.count() == len(got)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def _table(spark, key, lines):
    """Made-up lines in metres: rows of an id and a list of (x, y)."""
    rows = [(k, ("LineString", 3857, [(1, [[(float(x), float(y), None) for x, y in line]])])) for k, line in lines]
    return spark.createDataFrame(rows, f"{key} long, geom {GEOM_DDL}")


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_each_cell_passes_on_only_the_nearest_of_a_crowd(spark, cell_rows):
    rnd = np.random.default_rng(5)
    line = lambda: np.cumsum(np.vstack([rnd.uniform(0, 150, 2), rnd.normal(size=(2, 2)) * 30]), axis=0)
    spans, ducts = [(k, line()) for k in range(30)], [(k, line()) for k in range(900)]
    kept = match.candidate_pairs(_table(spark, "span_id", spans), _table(spark, "duct_id", ducts), cell_rows=cell_rows, k=8)
    got = {(r.span_id, r.candidate_rank): (r.duct_id, r.distance_m) for r in match.nearest(kept, 8).collect()}
    a, b, owner = np.vstack([x[:-1] for _, x in ducts]), np.vstack([x[1:] for _, x in ducts]), np.repeat(np.arange(900), 2)
    candidates = 0
    for k, span in spans:
        apart = np.minimum.reduce([_seg_dist(p[None].repeat(len(a), 0), q[None].repeat(len(a), 0), a, b) for p, q in zip(span, span[1:])])
        best = np.full(900, np.inf)
        np.minimum.at(best, owner, apart)
        candidates += (best <= 25).sum()
        for rank, duct in enumerate(np.lexsort((np.arange(900), best))[:8], 1):
            assert got[k, rank] == (duct, pytest.approx(best[duct], abs=1e-6))
    if cell_rows > 1800:
        assert kept.count() < candidates / 4


def test_rows_shuffled_for_the_nearest_grow_with_the_lines_not_their_pairs(spark):
    """Made-up town block: 300 spans and 600 ducts that nearly all lie within reach of each other."""
    lines = lambda n: [(k, [(k % 20, k // 20), (k % 20 + 10, k // 20 + 1)]) for k in range(n)]
    pairs = match.candidate_pairs(_table(spark, "span_id", lines(300)), _table(spark, "duct_id", lines(600)), k=8)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert all("LeftOuter" in line for line in joins)
    nearest = match.nearest(pairs, 8).groupBy("span_id").agg(F.count("*").alias("n"), F.max("distance_m").alias("furthest")).collect()
    assert len(nearest) == 300 and all(r.n == 8 and r.furthest < 2 for r in nearest)


def test_a_cell_passes_on_the_nearest_of_a_span_not_of_its_segments(spark):
    """Made-up span of 30 segments in one cell, each nearest to ducts of its own."""
    span = [(10 + 2 * x, 50) for x in range(31)]
    ducts = [(k, [(10 + k / 2, 51 + k / 1000), (10 + k / 2, 60)]) for k in range(120)]
    pairs = match.candidate_pairs(_table(spark, "span_id", [(1, span)]), _table(spark, "duct_id", ducts), k=8)
    got = pairs.orderBy("distance_m").collect()
    assert [r.duct_id for r in got] == list(range(8))
    assert [r.distance_m for r in got] == pytest.approx([1 + k / 1000 for k in range(8)])


def test_nearest_with_null_and_repeated_ids_and_reference_systems(spark):
    ducts = _table(spark, "duct_id", [(None, [(0, 1), (9, 1)]), (4, [(0, 2), (9, 2)]), (4, [(0, 3), (9, 3)]), (7, [(5, 5)]), (8, [(0, 90), (9, 90)])])
    spans = _table(spark, "span_id", [(None, [(0, 0), (9, 0)]), (1, [(0, 0), (5, 0), (9, 0)])])
    elsewhere = spans.selectExpr("span_id + 10 AS span_id", "struct(geom.type, 27700 AS srid, geom.parts) AS geom")
    got = match.candidate_pairs(spans.union(elsewhere), ducts, k=2).select("span_id", "duct_id", "distance_m")
    every = match.candidate_pairs(spans.union(elsewhere), ducts).select("span_id", "duct_id", "distance_m")
    assert every.count() == 6 and got.exceptAll(every).count() == 0
    assert {tuple(r) for r in got.collect()} == {(s, d, x) for s in (None, 1) for d, x in ((None, 1.0), (4, 2.0))}


def test_a_line_to_a_far_off_vertex_takes_the_cells_along_it(spark):
    far = [(530_000.0, 180_030.0), (0.0, 0.0)]
    steep = [(1000.0, -400_000.0), (1000.2, 400_000.0)]
    df = _table(spark, "duct_id", [(1, far), (2, steep), (3, [(7.0, 7.0), (1e9, 7.0)]), (4, [(7.0, -7000.0), (1e300, -7000.0)])])
    segments = match.prepare_lines(df, "duct_id").selectExpr("duct_id", "inline(segs)")
    rows = match.in_cells(segments.where("duct_id < 3"), F.lit(100.0), F.lit(0.0), F.lit(0.0)).select("duct_id", "cx", "cy").collect()
    for k, (start, end) in enumerate([np.array(far), np.array(steep)], 1):
        cells = {(r.cx, r.cy) for r in rows if r.duct_id == k}
        places = start + (end - start) * np.linspace(0, 1, 100_001)[:, None]
        passed = {tuple(x) for x in np.floor(places / 100).astype(int).tolist()}
        assert passed <= cells and len(cells) < 1.6 * len(passed)
    near = [(10, [(265_000.0, 90_020.0), (265_010.0, 90_020.0)]), (11, [(1010.0, 3.0), (1010.0, 9.0)]), (12, [(500_000.0, 20.0), (500_001.0, 20.0)])]
    got = match.candidate_pairs(_table(spark, "span_id", near), df).collect()
    assert {(r.span_id, r.duct_id) for r in got} == {(10, 1), (11, 2), (11, 3), (12, 3)}
    back = match.candidate_pairs(df.withColumnRenamed("duct_id", "span_id"), _table(spark, "duct_id", near)).collect()
    assert {(r.duct_id, r.span_id) for r in back} == {(10, 1), (11, 2), (11, 3), (12, 3)}


def test_nearest_join_plan_has_no_cartesian_or_nested_loop(spark, sf01):
    df = network.nearest_ducts(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_alignment_delta_laws(spark):
    df = spark.createDataFrame([(0.0, 270.0), (10.0, 190.0), (0.0, 25.0), (350.0, 5.0)], "a double, b double")
    got = [r.d for r in df.select(match.alignment_delta(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == pytest.approx([90.0, 0.0, 25.0, 15.0])


def test_association_one_row_per_matched_span(spark, sf01):
    assoc = network.association(spark, sf01)
    assert assoc.count() == assoc.select("span_id").distinct().count()
    scored = network.score_candidate_pairs(spark, sf01)
    best = scored.filter("score_rank = 1").select("span_id", F.col("duct_id").alias("recommended_duct_id"))
    assert assoc.select("span_id", "recommended_duct_id").exceptAll(best).count() == 0
    assert scored.filter("alignment_delta > 25 AND match_score < 1000").count() == 0


def test_known_corrections_against_plain_lookup(spark, sf01):
    spans = {r.span_id: r.matched_duct_id for r in spark.read.parquet(f"{sf01}/spans.parquet").select("span_id", "matched_duct_id").collect()}
    recommended = {r.span_id: r.recommended_duct_id for r in network.association(spark, sf01).collect()}
    corrections = spark.read.parquet(f"{sf01}/span_corrections.parquet").collect()
    got = {r.span_id: tuple(r)[1:] for r in network.known_correction_check(spark, sf01).collect()}
    want = {}
    for c in corrections:
        cur, rec = spans.get(c.span_id), recommended.get(c.span_id)
        want[c.span_id] = (c.expected_duct_id, cur, rec, cur == c.expected_duct_id, rec == c.expected_duct_id)
    assert got == want
