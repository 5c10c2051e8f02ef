"""Validation checks.  Row-level checks are boolean columns, so the same test can
count, list or route rows; table-level checks return small long-format tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions import text
from spatula.operators import skew

WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)


def with_bbox(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``minx, miny, maxx, maxy`` over each row's finite vertices (null if none)."""
    box = G.bbox(geom)
    return (
        df.withColumn("__box", box)
        .withColumns({k: F.col("__box")[k] for k in ("minx", "miny", "maxx", "maxy")})
        .drop("__box")
    )


def out_of_bounds(df: DataFrame, bounds=WORLD_BOUNDS, geom: str = "geom") -> DataFrame:
    """Rows whose box of finite vertices crosses a bound (raw coordinates, any SRID)."""
    boxed = with_bbox(df, geom)
    minx, miny, maxx, maxy = bounds
    return boxed.filter(
        (F.col("minx") < minx) | (F.col("miny") < miny) | (F.col("maxx") > maxx) | (F.col("maxy") > maxy)
    )


def extent(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row: the extent of every finite vertex; all null when there is none."""
    boxed = with_bbox(df.select(geom), geom)
    return boxed.agg(
        F.min("minx").alias("minx"),
        F.min("miny").alias("miny"),
        F.max("maxx").alias("maxx"),
        F.max("maxy").alias("maxy"),
    )


def check_extent(df: DataFrame, bounds=WORLD_BOUNDS, geom: str = "geom") -> DataFrame:
    """The extent and whether it stays within ``bounds`` (null when there is no vertex)."""
    minx, miny, maxx, maxy = bounds
    return extent(df, geom).withColumn(
        "within_bounds",
        (F.col("minx") >= minx) & (F.col("miny") >= miny) & (F.col("maxx") <= maxx) & (F.col("maxy") <= maxy),
    )


def _long_counts(df: DataFrame, counts: Mapping[str, object], name: str, value: str) -> DataFrame:
    """One aggregate pass computing ``counts``, returned as ``(name, value)`` rows above zero."""
    if not counts:
        return df.sparkSession.createDataFrame([], f"{name} string, {value} bigint")
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(counts.values())])
    rows = F.array(
        *[F.struct(F.lit(col).alias(name), F.col(f"c{i}").alias(value)) for i, col in enumerate(counts)]
    )
    return agg.select(F.inline(rows)).filter(F.col(value) > 0)


def whitespace_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per string column, non-null values that trimming white space would change."""
    from spatula.operators.clean import string_columns

    cols = string_columns(df) if columns is None else [c for c in columns if c in df.columns]
    conds = {c: F.col(c).isNotNull() & (F.col(c) != text.trim_ws(c)) for c in cols}
    return _long_counts(df, conds, "column_name", "untrimmed_values")


def category_variant_counts(df: DataFrame, maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Per mapped column, values whose lookup key is an alias, even if already canonical."""
    conds = {c: text.is_category_variant(c, m) for c, m in maps.items() if c in df.columns}
    return _long_counts(df, conds, "column_name", "variant_values")


def zero_length_lines(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Rows holding a line part whose vertices all coincide, with their vertex count."""
    return df.filter(G.has_zero_length_line(geom)).withColumn(
        "vertex_count", G.vertex_count(geom).cast("int")
    )


def missing_parents(
    child: DataFrame,
    column: str,
    parent: DataFrame | None = None,
    parent_column: str | None = None,
    target_rows: int = skew.TARGET_ROWS,
) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (anti join).

    The references are counted first, so a reference shared by a large share
    of rows (a hot parent) is one row before the anti join with the distinct
    parent keys.  Only the missing references are joined back, and rows of a
    reference with more than ``target_rows`` rows are spread over several
    tasks (:mod:`spatula.operators.skew`).
    """
    parent = child if parent is None else parent
    parent_column = parent_column or column
    refs = key_counts(child, column, "__refs")
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = refs.select(column).join(keys, column, "left_anti")
    hot = skew.hot_keys(refs, column, "__refs", target_rows)
    return skew.split_hot_join(child.filter(F.col(column).isNotNull()), missing, column, "left_semi", hot)


def key_counts(df: DataFrame, key: str, out: str = "id_rows") -> DataFrame:
    """Rows per non-null key value, pre-aggregated map-side."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def flag_duplicates(
    df: DataFrame,
    key: str,
    count_col: str = "id_rows",
    flag_col: str = "is_duplicate",
    target_rows: int = skew.TARGET_ROWS,
) -> DataFrame:
    """Add the number of rows sharing each row's non-null key, and a duplicate flag.

    Null keys are never duplicates of each other (their count is null).  Only
    keys on more than one row are joined back (a key seen once has a count of
    1), so when repeats are rare the joined side is small enough for adaptive
    execution to broadcast.  Rows of a key with more than ``target_rows`` rows,
    and rows with a null key, are spread over several tasks
    (:mod:`spatula.operators.skew`), so neither gathers in one task.
    """
    counts = key_counts(df, key, "__repeats")
    repeated = counts.filter(F.col("__repeats") > 1)
    hot = skew.hot_keys(counts, key, "__repeats", target_rows)
    out = skew.split_hot_join(df, repeated, key, "left", hot)
    rows = F.when(F.col(key).isNotNull(), F.coalesce(F.col("__repeats"), F.lit(1))).cast("bigint")
    out = out.withColumn(count_col, rows).drop("__repeats")
    return out.withColumn(flag_col, F.coalesce(F.col(count_col) > 1, F.lit(False)))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, duplicate_count)`` for non-null keys on more than one row."""
    return key_counts(df, key, "duplicate_count").filter(F.col("duplicate_count") > 1)


def srid_mismatch(geom: str = "geom", srid: int = 4326):
    """Non-null geometry whose SRID is null or differs from ``srid``."""
    g = F.col(geom)
    return g.isNotNull() & ~F.coalesce(g["srid"], F.lit(-1)).eqNullSafe(F.lit(srid))


def value_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """``(subject, rows)`` per raw non-null value whose upper case is not allowed."""
    allowed = [a.upper() for a in allowed]
    return (
        df.filter(F.col(column).isNotNull() & ~F.upper(F.col(column)).isin(allowed))
        .groupBy(F.col(column).alias("subject"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def target_key_collisions(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row: pairs of source and target rows with equal non-null keys.

    Both sides are counted per key first, so repeated keys multiply without
    producing the pairs themselves.
    """
    s = key_counts(source, key, "n")
    t = key_counts(target, key, "m")
    return s.join(t, key).agg(F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("collisions"))


def geometry_type_violations(df: DataFrame, allowed: Iterable[str], geom: str = "geom") -> DataFrame:
    """Rows whose non-null geometry type is not in ``allowed`` (exact match)."""
    return df.filter(F.col(geom).isNotNull() & ~F.coalesce(F.col(geom)["type"].isin(list(allowed)), F.lit(False)))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(column_name, missing)``: 1 when a required column is absent, else 0.

    Names follow ``spark.sql.caseSensitive``.  The check never stops a run.
    """
    spark = df.sparkSession
    sensitive = spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    present = set(df.columns) if sensitive else {c.lower() for c in df.columns}
    rows = [(c, 0 if (c if sensitive else c.lower()) in present else 1) for c in columns]
    return spark.createDataFrame(rows, "column_name string, missing bigint")


def required_field_nulls(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """``(rule_field, failing_rows)``: null values per required field, in one pass."""
    fields = [f for f in fields if f in df.columns]
    agg = df.agg(*[F.count_if(F.col(f).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f).alias("rule_field"), F.col(f"c{i}").alias("failing_rows")) for i, f in enumerate(fields)])
    return agg.select(F.inline(rows))


def count_empty_geometry(df: DataFrame, geom: str = "geom", include_empty: bool = False) -> DataFrame:
    """One row: missing geometries (and empty ones when ``include_empty``)."""
    g = F.col(geom)
    cond = g.isNull() | (F.coalesce(G.is_empty(g), F.lit(False)) if include_empty else F.lit(False))
    return df.agg(F.count_if(cond).alias("empty_geometries"))


def invalid_coordinate_features(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row: features with a null, text, NaN or infinite x or y (collections looked into)."""
    return df.agg(F.count_if(F.coalesce(G.has_bad_coordinate(geom), F.lit(False))).alias("invalid_coordinates"))


def unclosed_rings(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row: open polygon rings (rings, not features) of Polygon and MultiPolygon rows."""
    g = F.col(geom)
    per_row = F.when(g["type"].isin("Polygon", "MultiPolygon"), F.size(F.filter(G.paths(g, 2), G.ring_is_open)))
    return df.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("unclosed_rings"))


def srid_mismatches(df: DataFrame, srid: int = 4326, geom: str = "geom", per_srid: bool = False) -> DataFrame:
    """Non-null geometries whose SRID is null or differs: in total, or per SRID."""
    bad = df.filter(srid_mismatch(geom, srid))
    if per_srid:
        return bad.groupBy(F.col(geom)["srid"].alias("srid")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "srid")
    return bad.agg(F.count(F.lit(1)).alias("srid_mismatches"))


def redundant_status_counts(df: DataFrame, redundant: Iterable[str], column: str = "status") -> DataFrame:
    """``(status, redundant_rows)`` per raw value whose upper case is in the redundant list."""
    red = [r.upper() for r in redundant]
    return df.filter(F.upper(F.col(column)).isin(red)).groupBy(F.col(column).alias("status")).agg(
        F.count(F.lit(1)).alias("redundant_rows")
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per raw value (null included), most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.col(column).asc_nulls_first())


def srid_distribution(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Non-null geometries per SRID (null SRID included), most frequent first."""
    return value_distribution(df.filter(F.col(geom).isNotNull()).select(F.col(geom)["srid"].alias("srid")), "srid")


def validity_distribution(df: DataFrame, geom: str = "geom", include_valid: bool = False) -> DataFrame:
    """Rows per validation result; ``TRUE`` only when ``include_valid``."""
    from spatula.functions.validity import with_validity

    v = with_validity(df.select(geom), geom, "validity")
    keep = F.col("validity").isNotNull() & (F.lit(include_valid) | (F.col("validity") != "TRUE"))
    return value_distribution(v.filter(keep).select("validity"), "validity")


def geometry_types(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Distinct geometry types; a null geometry is ``Missing``."""
    g = F.col(geom)
    return df.select(F.when(g.isNull(), F.lit("Missing")).otherwise(g["type"]).alias("geometry_type")).distinct()


def property_columns(df: DataFrame, properties: str = "properties") -> DataFrame:
    """Sorted distinct keys of a ``map`` of feature properties."""
    return df.select(F.explode(F.map_keys(properties)).alias("column_name")).distinct().orderBy("column_name")
