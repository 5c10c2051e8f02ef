"""Cleaning laws, routing invariants, batch numbering and upserts."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from spatula.functions import text
from spatula.functions.validity import with_validity
from spatula.operators import checks, clean, route
from spatula.plans import assets, cleanse
from tests.helpers import norm, spark_rows


def test_trim_is_idempotent_and_keeps_rows(spark, odd):
    df = spark.read.parquet(f"{odd}/assets.parquet")
    once = clean.trim_strings(df)
    twice = clean.trim_strings(once)
    assert once.count() == df.count()
    assert once.exceptAll(twice).count() == 0


def test_trim_unicode_white_space(spark):
    # Made-up values for the test: tabs, no-break and ideographic spaces, an all-blank value.
    rows = [("\t a b  ",), ("　 x ",), (" \t ",), (None,), ("é ü",)]
    df = spark.createDataFrame(rows, "s string").select(text.trim_ws("s").alias("t"))
    assert [r.t for r in df.collect()] == ["a b", "x", "", None, "é ü"]


def test_category_keys_are_trimmed_and_collisions_fail():
    assert text.category_map({" Active ": "ACTIVE"}) == {"active": "ACTIVE"}
    try:
        text.category_map({"a": "X", " A": "Y"})
    except ValueError:
        pass
    else:
        raise AssertionError("colliding keys must fail")


def test_normalize_status_idempotent(spark, odd):
    once = assets.normalize_status(spark, odd)
    twice = clean.normalize_category(once, "status", route.STATUS_MAP)
    assert once.exceptAll(twice).count() == 0


def test_classify_gives_every_row_one_outcome(spark, odd):
    df = spark.read.parquet(f"{odd}/assets.parquet")
    out = assets.classify_assets(spark, odd)
    assert out.count() == df.count()
    assert out.filter(~F.col("outcome").isin(route.CLASSES)).count() == 0
    # Reasons are consistent with the outcome's precedence.
    assert out.filter((F.col("outcome") == "approved") & (F.size("reasons") > 0)).count() == 0
    assert out.filter((F.col("outcome") == "rejected") & ~F.arrays_overlap("reasons", F.array(*[F.lit(r) for r in route.REASONS[:3]]))).count() == 0


def test_split_counts_and_unrouted(spark, odd):
    flagged = assets.flagged_assets(spark, odd)
    counts = {r.outcome: r.row_count for r in route.outcome_counts(flagged).collect()}
    split = assets.split_asset_outcomes(spark, odd)
    per = {r.outcome: r["count"] for r in split.groupBy("outcome").count().collect()}
    for o in route.OUTCOMES:
        assert per.get(o, 0) == counts[o]
    assert assets.unrouted_assets(spark, odd).count() == counts["unrouted"]
    listed = assets.unrouted_assets(spark, odd)
    assert listed.exceptAll(spark.read.parquet(f"{odd}/assets.parquet").where("status IS NULL").select(listed.columns)).count() == 0
    # A valid row with a null status is in no table; a blank status is quarantined.
    un = route.unrouted(flagged)
    assert un.filter(F.col("status").isNotNull()).count() == 0


def test_preview_matches_cleanse_counts(spark, sf001):
    preview = {r.step_no: r.would_affect for r in cleanse.preview_cleansing(spark, sf001).collect()}
    done = {r.step_no: r.affected_count for r in cleanse.cleanse_assets(spark, sf001).collect()}
    assert preview == done and len(done) == 12


def test_flag_duplicates_never_pairs_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,), (2,)], "k long")
    out = sorted(((r.k or 0), r.id_rows, r.is_duplicate) for r in checks.flag_duplicates(df, "k").collect())
    assert out == [(0, None, False), (0, None, False), (1, 2, True), (1, 2, True), (2, 1, False)]


def test_named_checks(spark, odd):
    df = spark.read.parquet(f"{odd}/assets.parquet")
    req = {r.column_name: r.missing for r in checks.require_columns(df, ["asset_id", "nope"]).collect()}
    assert req == {"asset_id": 0, "nope": 1}
    nulls = {r.rule_field: r.failing_rows for r in checks.required_field_nulls(df, ["asset_id", "geom"]).collect()}
    assert nulls["asset_id"] == df.filter("asset_id IS NULL").count()
    assert checks.count_empty_geometry(df).first()[0] == df.filter("geom IS NULL").count()
    per = checks.srid_mismatches(df, per_srid=True).agg(F.sum("rows")).first()[0]
    assert per == checks.srid_mismatches(df).first()[0]
    assert checks.unclosed_rings(df).first()[0] >= 0
    assert set(r.geometry_type for r in checks.geometry_types(df).collect()) >= {"Missing", "Point"}


def test_written_outcome_tables_match_the_split(spark, odd, tmp_path):
    split = {r.outcome: r["count"] for r in assets.split_asset_outcomes(spark, odd, str(tmp_path / "audit")).groupBy("outcome").count().collect()}
    out_dir = str(tmp_path / "outcomes")
    written = {r.outcome: r.rows_written for r in cleanse.write_asset_outcomes(spark, odd, out_dir).collect()}
    assert written == {o: split.get(o, 0) for o in route.OUTCOMES}
    source_columns = spark.read.parquet(f"{odd}/assets.parquet").schema
    for o in route.OUTCOMES:
        table = cleanse.outcome_table(spark, out_dir, o)
        assert table.count() == written[o]
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in source_columns]
    audited = {r.target: r.affected_count for r in spark.read.parquet(f"{out_dir}/audit").collect()}
    assert audited == written


def test_outcome_tables_hold_cleaned_texts_and_untouched_geometry(spark, sf01, tmp_path):
    source = spark.read.parquet(f"{sf01}/assets.parquet")
    cleanse.cleanse(spark, source, str(tmp_path))
    trim = lambda x: None if x is None else x.strip()

    def status(x):
        x = trim(x)
        return None if x is None else {"active": "ACTIVE", "in service": "IN_SERVICE", "retired": "RETIRED"}.get(x.lower(), x)

    allowed, redundant = {"ACTIVE", "PLANNED", "BUILT", "IN_SERVICE"}, {"RETIRED", "ABANDONED", "DUPLICATE", "DECOMMISSIONED"}
    expected = Counter()
    for r in with_validity(source, "geom", "v").collect():
        kind, state = trim(r.asset_type), status(r.status)
        row = (r.asset_id, kind, state, r.parent_id, norm(r.updated_at), norm(r.geom))
        rejected, known = r.v != "TRUE", (state or "").upper()
        outcomes = {"reject": rejected, "redundant": known in redundant, "quarantine": state is not None and known not in redundant | allowed}
        expected.update((name, *row) for name, there in outcomes.items() if there)
        if not rejected and known in allowed:
            expected[("clean", *row)] += 1
    written = spark.read.parquet(f"{tmp_path}/outcomes").select("outcome", "asset_id", "asset_type", "status", "parent_id", "updated_at", "geom")
    assert spark_rows(written) == expected
    split = assets.split_asset_outcomes(spark, sf01, str(tmp_path / "audit")).select(written.columns[:-1])
    assert spark_rows(split) == spark_rows(written.drop("geom"))
