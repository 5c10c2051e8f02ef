"""Exports, imports and corrections against the same rules in plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from spatula.operators import hierarchy
from spatula.plans import cleanse, network
from tests.helpers import norm, spark_rows


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def expected_waves(parents, known):
    out = {}
    for key in parents:
        seen, at, wave = set(), key, 1
        while True:
            up = parents[at]
            if up is None or up in known:
                out[key] = (wave, None, None)
            elif up not in parents:
                out[key] = (None, "blocked_parent", up)
            elif up in seen:
                out[key] = (None, "parent_cycle", None)
            else:
                seen.add(up)
                at, wave = up, wave + 1
                continue
            break
    return out


def test_waves_follow_chains_of_any_length(spark):
    rnd = random.Random(2)
    parents = {k: k - 1 for k in range(1, 300)} | {0: None, 400: 400, 401: 402, 402: 401, 403: 401, 500: 999, 501: 500, 502: -1}
    parents |= {k: rnd.choice([None, -1, 7, 250, 999, 400, *range(1000, k)]) for k in range(1000, 1200)}
    df = spark.createDataFrame(list(parents.items()), "asset_id long, parent_id long")
    known = spark.createDataFrame([(-1,), (None,), (-1,)], "asset_id long")
    got = {r.asset_id: (r.import_wave, r.held_back_reason, r.blocked_by) for r in hierarchy.import_waves(df, known).collect()}
    assert got == expected_waves(parents, {-1})
    assert hierarchy.import_waves(df.limit(0), known).count() == 0


def test_the_change_log_holds_each_counted_change(spark, odd, tmp_path):
    log = cleanse.log_asset_changes(spark, odd, str(tmp_path / "log")).collect()
    counts = {r.step_no: r.affected_count for r in cleanse.preview_cleansing(spark, odd).withColumnRenamed("would_affect", "affected_count").collect()}
    per_step = Counter(r.step_no for r in log)
    assert per_step == {n: counts[n] for n in (5, 6, 7, 9, 10, 11) if counts[n]}
    source = [r for r in read(spark, odd, "assets").collect() if r.geom and any(path for part in r.geom.parts for path in part.paths)]
    expected = Counter()
    for r in source:
        for step, value in ((9, r.asset_type), (10, r.status)):
            if value is not None and value != value.strip():
                expected[step, r.asset_id, value, value.strip()] += 1
        status = (r.status or "").strip()
        mapped = {"active": "ACTIVE", "in service": "IN_SERVICE", "retired": "RETIRED"}.get(status.lower(), status)
        if mapped != status:
            expected[11, r.asset_id, status, mapped] += 1
    assert Counter((r.step_no, r.asset_id, r.old_value, r.new_value) for r in log if r.step_no > 8) == expected
    assert all((r.valid_after is not None) == (r.rule_type == "make_valid") for r in log)
    assert cleanse.log_asset_changes(spark, odd, str(tmp_path / "log")).count() == len(log)
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2 * len(log)


def test_verified_ducts_come_before_recommended_ones(spark, sf01, tmp_path):
    got = {r.span_id: tuple(r)[1:] for r in network.correct_span_associations(spark, sf01, str(tmp_path)).collect()}
    spans, ducts = read(spark, sf01, "spans"), {r.duct_id for r in read(spark, sf01, "ducts").select("duct_id").collect()}
    verified = {r.span_id: r.expected_duct_id for r in read(spark, sf01, "span_corrections").collect() if r.expected_duct_id in ducts}
    along = {r.span_id: r.recommended_duct_id for r in network.association(spark, sf01).collect() if r.alignment_delta is not None and r.alignment_delta <= 25}
    expected, survey = {}, set()
    for r in spans.select("span_id", "matched_duct_id").collect():
        key, old = r
        new, why = (verified[key], "verified") if key in verified else (along[key], "recommended") if key in along else (old, "kept")
        expected[key] = (old, new, why, new != old)
        if why == "kept" and new not in ducts:
            survey.add(key)
    assert got == expected and {why for _, _, why, _ in got.values()} == {"verified", "recommended", "kept"}
    assert {r.span_id for r in spark.read.parquet(f"{tmp_path}/to_survey").collect()} == survey
    written = spark.read.parquet(f"{tmp_path}/spans")
    assert written.schema == spans.schema and spark_rows(written.drop("matched_duct_id")) == spark_rows(spans.drop("matched_duct_id"))
    again = network.corrected(written, read(spark, sf01, "ducts"), read(spark, sf01, "span_corrections"), network.association(spark, sf01))
    assert again.where("changed").count() == 0


def test_a_loop_of_parents_takes_no_more_rounds_in_a_larger_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hierarchy, "new_run_dir", lambda spark, job: str(tmp_path / "waves"))
    rows = [(1, 2), (2, 1), (3, 2), (4, None), (5, 4), *[(k, None) for k in range(10, 2000)]]
    df = spark.createDataFrame(rows, "asset_id long, parent_id long")
    got = {r.asset_id: (r.import_wave, r.held_back_reason) for r in hierarchy.import_waves(df, df.limit(0)).where("asset_id < 10").collect()}
    assert got == {1: (None, "parent_cycle"), 2: (None, "parent_cycle"), 3: (None, "parent_cycle"), 4: (1, None), 5: (2, None)}
    assert len(list((tmp_path / "waves").iterdir())) == 3
