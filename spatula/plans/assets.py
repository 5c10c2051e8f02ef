"""Jobs over the source asset table: validation, checks, cleaning, routing, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions.text import sql_whitespace_literal
from spatula.functions.validity import with_validity
from spatula.operators import audit, checks, clean, profile, route
from spatula.session import new_run_dir, spread_rows, table

BOUNDS = (-180.0, -90.0, 180.0, 90.0)
TRIM_COLUMNS = ["asset_type", "status"]
ASSET_TYPES = ["DUCT", "SPAN", "POLE", "CABINET", "MANHOLE", "CHAMBER", "SITE"]


def assets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "assets")


def geometry_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The asset table for per-row geometry work, spread over every core when small."""
    return spread_rows(assets(spark, folder))


def validate_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset geometry: TRUE or the first reason it is invalid."""
    df = geometry_assets(spark, folder).select("asset_id", "updated_at", "geom")
    return with_validity(df).select("asset_id", "updated_at", F.col("geom.type").alias("geom_type"), "validity")


def out_of_bounds_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose box of finite vertices crosses the world bounds."""
    df = assets(spark, folder).select("asset_id", "updated_at", "geom")
    return checks.out_of_bounds(df, BOUNDS).select(
        "asset_id", "updated_at", F.col("geom.srid").alias("srid"), "minx", "miny", "maxx", "maxy"
    )


def dataset_extent_check(spark: SparkSession, folder: str) -> DataFrame:
    """The extent of every finite vertex and whether it stays within bounds."""
    return checks.check_extent(assets(spark, folder), BOUNDS)


def whitespace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per string column, values that trimming would change."""
    return checks.whitespace_counts(assets(spark, folder))


def category_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per mapped column, values matching a category alias."""
    return checks.category_variant_counts(assets(spark, folder), {"status": route.STATUS_MAP})


def zero_length_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows holding a line whose vertices all coincide."""
    df = assets(spark, folder).select("asset_id", "updated_at", "geom")
    return checks.zero_length_lines(df).select(
        "asset_id", "updated_at", F.col("geom.type").alias("geom_type"), "vertex_count"
    )


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose parent_id names no asset."""
    df = assets(spark, folder)
    return checks.missing_parents(df.select("asset_id", "parent_id", "updated_at"), "parent_id", df, "asset_id")


def flag_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the number of rows sharing its id."""
    df = assets(spark, folder).select("asset_id", "updated_at", "status")
    return checks.flag_duplicates(df, "asset_id").select("asset_id", "updated_at", "status", "id_rows", "is_duplicate")


def trim_asset_strings(spark: SparkSession, folder: str) -> DataFrame:
    """asset_type and status trimmed of Unicode white space."""
    return clean.trim_strings(assets(spark, folder), TRIM_COLUMNS)


def trim_all_asset_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string column trimmed, long labels included."""
    return clean.trim_strings(assets(spark, folder))


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status aliases replaced by canonical codes."""
    df = assets(spark, folder).select("asset_id", "asset_type", "status", "parent_id", "updated_at")
    return clean.normalize_category(df, "status", route.STATUS_MAP)


def drop_empty_geometries(spark: SparkSession, folder: str, audit_path: str | None = None) -> DataFrame:
    """Rows with a geometry that has a vertex; missing and empty counts are audited."""
    df = assets(spark, folder).drop("label")
    counts = clean.empty_geometry_counts(df).first()
    run = audit_path or new_run_dir(spark, "drop_empty_geometries") + "/audit"
    audit.append(
        spark,
        run,
        "drop_empty_geometries",
        audit.simple_counts(
            spark,
            [("drop_empty_geometry", "missing", counts["missing"]), ("drop_empty_geometry", "empty", counts["empty"])],
        ),
    )
    return clean.drop_empty_geometry(df)


def close_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Open polygon rings closed with their first vertex."""
    df = assets(spark, folder).select("asset_id", "updated_at", "geom")
    return clean.close_rings(df)


def target_only_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows whose id is absent from the source."""
    reg = table(spark, folder, "asset_register").select("asset_id", "asset_type", "status", "updated_at")
    src = assets(spark, folder).select("asset_id").filter(F.col("asset_id").isNotNull()).distinct()
    return reg.join(src, "asset_id", "left_anti")


def flagged_assets(spark: SparkSession, folder: str) -> DataFrame:
    df = geometry_assets(spark, folder).select("asset_id", "asset_type", "status", "parent_id", "updated_at", "geom")
    return route.with_outcomes(df)


def split_asset_outcomes(spark: SparkSession, folder: str, audit_path: str | None = None) -> DataFrame:
    """One row per (row, outcome table it falls in), with the cleaned status.

    Rows in no table are counted and audited as ``unrouted``.
    """
    flagged = flagged_assets(spark, folder)
    audit_path = audit_path or new_run_dir(spark, "split_asset_outcomes") + "/audit"
    n = route.unrouted(flagged).count()
    audit.append(spark, audit_path, "split_asset_outcomes", audit.simple_counts(spark, [("split_outcome", "unrouted", n)]))
    return route.split(flagged).drop("geom")


def unrouted_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the outcome split places in no table, with their type as it came."""
    df = geometry_assets(spark, folder).select("asset_id", "asset_type", "status", "parent_id", "updated_at", "geom")
    flagged = route.with_outcomes(df, trim_columns=())
    return route.unrouted(flagged).select("asset_id", "asset_type", "parent_id", "updated_at")


def classify_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exactly one outcome per row, with its reasons.

    The classified rows are written partitioned by outcome, with an error
    table of one row per (row, reason); the written rows are returned.
    """
    out_dir = out_dir or new_run_dir(spark, "classify_assets")
    df = geometry_assets(spark, folder).select("asset_id", "asset_type", "status", "parent_id", "updated_at", "geom")
    classified = route.classify(df).drop("geom")
    classified.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/classified")
    written = spark.read.schema(classified.schema).parquet(f"{out_dir}/classified")
    written.select("asset_id", "updated_at", "outcome", F.explode("reasons").alias("reason")).write.mode("overwrite").parquet(
        f"{out_dir}/errors"
    )
    return written.select("asset_id", "asset_type", "status", "parent_id", "updated_at", "outcome", "reasons")


def profile_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, repeated keys, status and SRID distributions, validity, SRID mismatches."""
    return profile.profile(geometry_assets(spark, folder))


def preflight_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The profile before migration, plus the register's size and key collisions."""
    src = geometry_assets(spark, folder)
    reg = table(spark, folder, "asset_register")
    base = profile.profile(src, duplicate_limit=50, include_valid=True, include_srid_mismatch=False)
    target = profile.single_counts(reg, {"target_row_count": F.lit(True)})
    coll = checks.target_key_collisions(src, reg, "asset_id").select(
        F.lit("target_key_collisions").alias("measure"),
        F.lit(None).cast("string").alias("subject"),
        F.col("collisions").alias("row_count"),
    )
    return base.unionByName(target).unionByName(coll)


def rule_tests(spark: SparkSession, folder: str, association: DataFrame | None = None) -> DataFrame:
    """The eleven rule tests as one long table ``(check_name, subject, failing_rows)``.

    Checks without a subject always appear; per-subject rows only above zero.
    """
    from spatula.plans import network

    src = geometry_assets(spark, folder)
    reg = table(spark, folder, "asset_register")
    g = F.col("geom")
    # Null counts, value checks, SRID and validity share one scan of the
    # geometry and one validation, as one exploded group-by.
    validated = with_validity(src.select("asset_id", "asset_type", "status", "geom"), "geom", "__v")
    v = F.col("__v")

    def outside(column, allowed):
        return F.col(column).isNotNull() & ~F.upper(F.col(column)).isin([a.upper() for a in allowed])

    counted = profile.counts_in_one_pass(
        validated,
        {"empty_geometry": g.isNull(), "srid_mismatch": checks.srid_mismatch("geom")},
        [("required_field_nulls", F.lit(c), F.col(c).isNull()) for c in ["asset_id", "asset_type", "status", "geom"]]
        + [
            ("asset_type_violations", F.col("asset_type"), outside("asset_type", ASSET_TYPES)),
            ("status_violations", F.col("status"), outside("status", route.ALLOWED_STATUSES + route.REDUNDANT_STATUSES)),
            ("redundant_status_counts", F.col("status"), F.upper("status").isin(route.REDUNDANT_STATUSES)),
            ("validity", v, v.isNotNull() & (v != "TRUE")),
        ],
    ).select(F.col("measure").alias("check_name"), "subject", F.col("row_count").alias("failing_rows"))
    dups = checks.repeated_keys(src, "asset_id").select(
        F.lit("duplicate_keys").alias("check_name"), F.col("asset_id").cast("string").alias("subject"), F.col("duplicate_count").alias("failing_rows")
    )
    collisions = checks.target_key_collisions(src, reg, "asset_id").select(
        F.lit("target_key_collisions").alias("check_name"), F.lit(None).cast("string").alias("subject"), F.col("collisions").alias("failing_rows")
    )
    missing = checks.missing_parents(src.select("parent_id"), "parent_id", src, "asset_id").agg(
        F.count(F.lit(1)).alias("failing_rows")
    ).select(F.lit("missing_parents").alias("check_name"), F.lit(None).cast("string").alias("subject"), "failing_rows")
    assoc = association if association is not None else network.association(spark, folder)
    mismatches = assoc.agg(F.count_if(F.col("association_status") == "INCORRECT_ASSOCIATION").alias("failing_rows")).select(
        F.lit("association_mismatches").alias("check_name"), F.lit(None).cast("string").alias("subject"), F.col("failing_rows").cast("bigint")
    )
    return (
        counted.unionByName(dups)
        .unionByName(collisions)
        .unionByName(missing)
        .unionByName(mismatches)
    )


def rule_tests_assets(spark: SparkSession, folder: str) -> DataFrame:
    return rule_tests(spark, folder)


# Reference SQL (DuckDB) stating what some of the jobs above return; tests run
# it over the same tables and compare.
_WS = sql_whitespace_literal()
_VERTS = "flatten(flatten(list_transform(geom.parts, lambda p: p.paths)))"
_FINITE = f"list_filter({_VERTS}, lambda v: v.x IS NOT NULL AND v.y IS NOT NULL AND isfinite(v.x) AND isfinite(v.y))"

MISSING_PARENTS_SQL = """
SELECT a.asset_id, a.parent_id, a.updated_at
FROM assets a
WHERE a.parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM assets b WHERE b.asset_id = a.parent_id)
"""

FLAG_DUPLICATE_IDS_SQL = """
SELECT asset_id, updated_at, status,
       CASE WHEN asset_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY asset_id) END AS id_rows,
       coalesce(asset_id IS NOT NULL AND count(*) OVER (PARTITION BY asset_id) > 1, false) AS is_duplicate
FROM assets
"""

TARGET_ONLY_ASSETS_SQL = """
SELECT r.asset_id, r.asset_type, r.status, r.updated_at
FROM asset_register r
WHERE r.asset_id NOT IN (SELECT asset_id FROM assets WHERE asset_id IS NOT NULL)
"""

NORMALIZE_STATUS_SQL = f"""
SELECT asset_id, asset_type,
       CASE lower(trim(status, {_WS}))
         WHEN 'active' THEN 'ACTIVE' WHEN 'in service' THEN 'IN_SERVICE' WHEN 'retired' THEN 'RETIRED'
         ELSE status END AS status,
       parent_id, updated_at
FROM assets
"""

WHITESPACE_COUNTS_SQL = f"""
SELECT column_name, untrimmed_values FROM (
  SELECT 'asset_type' AS column_name, count(*) FILTER (WHERE asset_type <> trim(asset_type, {_WS})) AS untrimmed_values FROM assets
  UNION ALL
  SELECT 'status', count(*) FILTER (WHERE status <> trim(status, {_WS})) FROM assets
  UNION ALL
  SELECT 'label', count(*) FILTER (WHERE label <> trim(label, {_WS})) FROM assets
) WHERE untrimmed_values > 0
"""

CATEGORY_VARIANT_COUNTS_SQL = f"""
SELECT 'status' AS column_name, count(*) AS variant_values
FROM assets WHERE lower(trim(status, {_WS})) IN ('active', 'in service', 'retired')
HAVING count(*) > 0
"""

OUT_OF_BOUNDS_ASSETS_SQL = f"""
SELECT asset_id, updated_at, srid, minx, miny, maxx, maxy FROM (
  SELECT asset_id, updated_at, geom.srid AS srid,
         list_min(list_transform({_FINITE}, lambda v: v.x)) AS minx,
         list_min(list_transform({_FINITE}, lambda v: v.y)) AS miny,
         list_max(list_transform({_FINITE}, lambda v: v.x)) AS maxx,
         list_max(list_transform({_FINITE}, lambda v: v.y)) AS maxy
  FROM assets WHERE geom IS NOT NULL
) WHERE minx < -180 OR miny < -90 OR maxx > 180 OR maxy > 90
"""

DATASET_EXTENT_CHECK_SQL = f"""
SELECT minx, miny, maxx, maxy,
       CASE WHEN minx IS NULL THEN NULL ELSE minx >= -180 AND miny >= -90 AND maxx <= 180 AND maxy <= 90 END AS within_bounds
FROM (
  SELECT min(v.x) AS minx, min(v.y) AS miny, max(v.x) AS maxx, max(v.y) AS maxy
  FROM (SELECT unnest({_FINITE}) AS v FROM assets WHERE geom IS NOT NULL)
)
"""

ZERO_LENGTH_LINES_SQL = f"""
SELECT asset_id, updated_at, geom.type AS geom_type, CAST(len({_VERTS}) AS INTEGER) AS vertex_count
FROM assets
WHERE geom IS NOT NULL AND len(list_filter(
  flatten(list_transform(list_filter(geom.parts, lambda p: p.dim = 1), lambda p: p.paths)),
  lambda l: len(l) > 0 AND len(list_filter(l, lambda v: NOT (v.x = l[1].x AND v.y = l[1].y AND NOT isnan(v.x) AND NOT isnan(v.y)))) = 0
)) > 0
"""

DROP_EMPTY_GEOMETRIES_SQL = f"""
SELECT asset_id, asset_type, status, parent_id, updated_at, geom
FROM assets
WHERE geom IS NOT NULL AND len({_VERTS}) > 0
"""

TRIM_ASSET_STRINGS_SQL = f"""
SELECT asset_id, trim(asset_type, {_WS}) AS asset_type, trim(status, {_WS}) AS status,
       parent_id, label, updated_at, geom
FROM assets
"""

TRIM_ALL_ASSET_STRINGS_SQL = f"""
SELECT asset_id, trim(asset_type, {_WS}) AS asset_type, trim(status, {_WS}) AS status,
       parent_id, trim(label, {_WS}) AS label, updated_at, geom
FROM assets
"""

CLOSE_RINGS_SQL = """
SELECT asset_id, updated_at,
  CASE WHEN geom.type IN ('Polygon', 'MultiPolygon') THEN struct_pack(
    type := geom.type, srid := geom.srid,
    parts := list_transform(geom.parts, lambda p: CASE WHEN p.dim = 2 THEN struct_pack(
      dim := p.dim,
      paths := list_transform(p.paths, lambda r: CASE
        WHEN len(r) > 0 AND NOT coalesce(r[1].x = r[-1].x AND r[1].y = r[-1].y
                                         AND NOT isnan(r[1].x) AND NOT isnan(r[1].y), false)
        THEN list_append(r, r[1]) ELSE r END)
    ) ELSE p END)
  ) ELSE geom END AS geom
FROM assets
"""


# Reference SQL (DuckDB) for the geometries outside the target SRID.
SRID_MISMATCHES_PER_SRID_SQL = """
SELECT geom.srid AS srid, count(*) AS row_count FROM assets
WHERE geom IS NOT NULL AND geom.srid IS DISTINCT FROM 4326 GROUP BY 1
"""


def srid_mismatches_per_srid(spark: SparkSession, folder: str) -> DataFrame:
    """Assets whose geometry is not in longitude and latitude, counted per SRID as stored; null is a value of its own."""
    return checks.srid_mismatches(table(spark, folder, "assets"), per_srid=True).select("srid", F.col("rows").alias("row_count"))
