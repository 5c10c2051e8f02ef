"""Profiles: single counts and distributions from one pass, checked by plain counting."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from spatula.schema import GEOM_DDL

SCHEMA = f"asset_id bigint, status string, geom {GEOM_DDL}"


def point(x, y, srid):
    return {"type": "Point", "srid": srid, "parts": [{"dim": 0, "paths": [[{"x": x, "y": y, "z": None}]]}]}


def python_rows(path):
    import pyarrow.parquet as pq

    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rule_tests_match_plain_counting(spark, dataset):
    from spatula.operators import route
    from spatula.plans import assets

    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    src = python_rows(f"{folder}/assets.parquet")
    reg = python_rows(f"{folder}/asset_register.parquet")
    got = {
        (r.check_name, r.subject): r.failing_rows
        for r in assets.rule_tests(spark, folder).collect()
        if r.check_name not in ("validity", "association_mismatches")
    }
    want = {}
    for c in ["asset_id", "asset_type", "status", "geom"]:
        n = sum(r[c] is None for r in src)
        if n:
            want[("required_field_nulls", c)] = n
    ids = Counter(r["asset_id"] for r in src if r["asset_id"] is not None)
    want.update({("duplicate_keys", str(k)): n for k, n in ids.items() if n > 1})
    types = {t.upper() for t in assets.ASSET_TYPES}
    statuses = {s.upper() for s in route.ALLOWED_STATUSES + route.REDUNDANT_STATUSES}
    redundant = {s.upper() for s in route.REDUNDANT_STATUSES}
    for name, column, bad in [
        ("asset_type_violations", "asset_type", lambda v: v.upper() not in types),
        ("status_violations", "status", lambda v: v.upper() not in statuses),
        ("redundant_status_counts", "status", lambda v: v.upper() in redundant),
    ]:
        want.update({(name, v): n for v, n in Counter(r[column] for r in src if r[column] is not None and bad(r[column])).items()})
    want[("empty_geometry", None)] = sum(r["geom"] is None for r in src)
    want[("srid_mismatch", None)] = sum(r["geom"] is not None and r["geom"]["srid"] != 4326 for r in src)
    reg_ids = Counter(r["asset_id"] for r in reg if r["asset_id"] is not None)
    want[("target_key_collisions", None)] = sum(n * reg_ids.get(k, 0) for k, n in ids.items())
    known = set(ids)
    want[("missing_parents", None)] = sum(r["parent_id"] is not None and r["parent_id"] not in known for r in src)
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_matches_plain_counting(spark, dataset):
    from spatula.plans import assets

    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    src = python_rows(f"{folder}/assets.parquet")
    got = {(r.measure, r.subject): r.row_count for r in assets.profile_assets(spark, folder).collect() if r.measure != "validity"}
    geoms = [r["geom"] for r in src if r["geom"] is not None]
    want = {
        ("row_count", None): len(src),
        ("null_ids", None): sum(r["asset_id"] is None for r in src),
        ("null_geometries", None): len(src) - len(geoms),
        ("srid_mismatch", None): sum(g["srid"] != 4326 for g in geoms),
    }
    want.update({("status", s): n for s, n in Counter(r["status"] for r in src).items()})
    want.update({("srid", None if s is None else str(s)): n for s, n in Counter(g["srid"] for g in geoms).items()})
    ids = Counter(r["asset_id"] for r in src if r["asset_id"] is not None)
    top = sorted(((n, k) for k, n in ids.items() if n > 1), key=lambda t: (-t[0], t[1]))[:100]
    want.update({("duplicate_key", str(k)): n for n, k in top})
    assert got == want
