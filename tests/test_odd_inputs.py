"""Jobs on empty tables, half-finite vertices and malformed audit details."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spatula.functions import crs
from spatula.plans import audit_trail, cleanse

ASSET = "asset_id long, asset_type string, status string, parent_id long, label string, updated_at timestamp"


def test_a_half_finite_vertex_keeps_no_metres(spark):
    vertex = F.struct(F.lit(1113194.9079327357).alias("x"), F.lit(math.nan).alias("y"), F.lit(None).cast("double").alias("z"))
    found = spark.range(1).select(crs.mercator_to_lonlat(vertex).alias("v")).first()["v"]
    assert abs(found["x"] - 10) < 1e-9 and math.isnan(found["y"])


def test_only_an_object_s_own_confidence_counts(spark):
    # Details made up for the test: name, text, malformed, needs review.
    cases = [
        ("low", '{"confidence": 0.5}', 0, True),
        ("nested", '{"a": {"confidence": 0.1}, "confidence": 0.9}', 0, False),
        ("trailing", '{"confidence": 0.5} trailing', 1, False),
        ("text", '{"confidence": "0.5"}', 0, False),
        ("flag", '{"review_required": true}', 0, True),
        ("list", "[1]", 1, False),
        ("null", None, 1, False),
    ]
    rows = spark.createDataFrame([(n, "r", "t", 1, d) for n, d, _, _ in cases], "run_name string, rule_type string, target string, affected_count long, details string")
    found = {r["run_name"]: (r["bad_details"], r["needs_review"]) for r in audit_trail.summarize(rows).collect()}
    assert found == {n: (bad, review) for n, _, bad, review in cases}
