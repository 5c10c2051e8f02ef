"""Joins that split hot keys give the same rows as plain joins."""

import pytest
from pyspark.sql import functions as F

from spatula.operators import checks, route, skew


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def lopsided(spark):
    # Key 7 holds most rows, key 8 is repeated, nulls are many, 9 is unmatched.
    big = [(7, i) for i in range(300)] + [(8, 1), (8, 2), (9, 3)] + [(None, i) for i in range(40)] + [(i, i) for i in range(10, 60)]
    small = [(7, "hot"), (8, "warm"), (10, "cold"), (11, "cold")]
    return (
        spark.createDataFrame(big, "k long, v long"),
        spark.createDataFrame(small, "k long, tag string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_hot_join_equals_plain_join(spark, lopsided, how):
    big, small = lopsided
    counts = checks.key_counts(big, "k", "n")
    hot = skew.hot_keys(counts, "k", "n", target_rows=20)
    assert rows_of(hot) == [(7, 15)]
    got = skew.split_hot_join(big, small, "k", how, hot)
    want = big.join(small, "k", how).select(*got.columns)
    assert got.columns[: len(big.columns)] == big.columns
    assert rows_of(got) == rows_of(want)


def test_hot_rows_spread_over_tasks(spark, lopsided):
    big, small = lopsided
    hot = skew.hot_keys(checks.key_counts(big, "k", "n"), "k", "n", target_rows=20)
    salted = skew.salt_rows(big, "k", hot)
    salts = salted.filter(F.col("k") == 7).select("__salt").distinct().count()
    assert salts == 15
    assert salted.filter(F.col("k").isNull()).select("__salt").distinct().count() > 1


def test_flags_do_not_depend_on_the_split(spark, lopsided):
    big, _ = lopsided
    plain = checks.flag_duplicates(big, "k")
    split = checks.flag_duplicates(big, "k", target_rows=5)
    assert split.columns == ["k", "v", "id_rows", "is_duplicate"]
    assert rows_of(split) == rows_of(plain)
    parents = spark.createDataFrame([(7,), (8,), (10,)], "k long")
    children = big.withColumnRenamed("k", "p")
    a = checks.missing_parents(children, "p", parents, "k")
    b = checks.missing_parents(children, "p", parents, "k", target_rows=5)
    assert rows_of(a) == rows_of(b)
    assert {r.p for r in b.collect()} == {9} | set(range(11, 60))


def test_classify_does_not_depend_on_the_split(spark, odd):
    df = spark.read.parquet(f"{odd}/assets.parquet").select("asset_id", "asset_type", "status", "parent_id", "updated_at", "geom")
    cols = ["asset_id", "parent_id", "updated_at", "outcome", "reasons"]
    plain = route.classify(df).select(*cols)
    split = route.classify(df, target_rows=3).select(*cols)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
