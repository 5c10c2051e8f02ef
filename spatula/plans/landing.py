"""Jobs over uploaded parcel files: ingest, inspect, recommend rules, quick clean, export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions import text
from spatula.operators import checks, clean
from spatula.session import new_run_dir, shared_dir, spread_rows, table
from spatula.sources import geojson, landing
from spatula.sources.landing import PROPERTIES

LAND_USE_MAP = {
    "res": "residential",
    "residential use": "residential",
    "comm": "commercial",
    "commercial use": "commercial",
}
CATEGORY_MAPS = {"land_use": LAND_USE_MAP}
REQUIRED = ["parcel_id", "owner_name", "land_use"]
TARGET_CRS = "EPSG:4326"
EXPECTED_TYPES = ["Polygon", "MultiPolygon"]
BOUNDS = (-180.0, -90.0, 180.0, 90.0)


def files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table, spread over every core when small: each row is a whole file to parse."""
    return spread_rows(table(spark, folder, "landing_files"))


def landing_features(spark: SparkSession, folder: str) -> DataFrame:
    feats, _ = landing.ingest(files(spark, folder))
    return feats


def ingest_landing_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every newest supported file as feature rows; unreadable files quarantined."""
    out_dir = out_dir or new_run_dir(spark, "ingest_landing_files")
    feats, bad = landing.ingest(files(spark, folder))
    feats.write.mode("overwrite").parquet(f"{out_dir}/features")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return feats.sparkSession.read.parquet(f"{out_dir}/features")


def ingest_latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the single newest supported file; fails when there is none or it is unreadable."""
    newest = landing.latest_file(files(spark, folder))
    parsed = geojson.parse_documents(newest).cache()
    bad = parsed.filter(F.col("kind").isNull()).select("path").first()
    if bad is not None:
        raise ValueError(f"cannot read landing file {bad['path']}")
    feats = geojson.feature_table(geojson.features(parsed), PROPERTIES)
    return feats.select("path", "feature_no", "declared_crs", *PROPERTIES, "geom")


def declared_crs_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per FeatureCollection file: the declared CRS and whether it is missing, matches or differs."""
    parsed = landing.parsed_files(files(spark, folder)).filter(F.col("kind") == "collection")
    crs = F.col("declared_crs")
    verdict = F.when(crs.isNull(), "missing").when(geojson.is_wgs84_name(crs), "matches").otherwise("differs")
    return parsed.select(
        "path", "declared_crs", verdict.alias("verdict"), F.size("features").cast("bigint").alias("feature_count")
    )


def geometry_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose non-null geometry is not a Polygon or MultiPolygon."""
    feats = landing_features(spark, folder)
    return checks.geometry_type_violations(feats, EXPECTED_TYPES).select(
        "path", "feature_no", "parcel_id", F.col("geom.type").alias("geometry_type")
    )


def property_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct property names across all features."""
    parsed = landing.parsed_files(files(spark, folder))
    feats = geojson.features(parsed)
    return (
        feats.select(F.explode(F.map_keys("properties")).alias("column_name"))
        .distinct()
        .orderBy("column_name")
    )


def geometry_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct geometry types; a null geometry is ``Missing``."""
    feats = landing_features(spark, folder)
    return feats.select(
        F.when(F.col("geom").isNull(), F.lit("Missing")).otherwise(F.col("geom.type")).alias("geometry_type")
    ).distinct()


def _property_values(feats: DataFrame) -> DataFrame:
    return feats.select(F.explode("properties").alias("column_name", "value"))


def property_whitespace_counts(feats: DataFrame) -> DataFrame:
    """Per property name, non-null values that trimming would change."""
    vals = _property_values(feats)
    return (
        vals.groupBy("column_name")
        .agg(F.count_if(F.col("value").isNotNull() & (F.col("value") != text.trim_ws("value"))).alias("untrimmed_values"))
        .filter(F.col("untrimmed_values") > 0)
    )


def issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue table of the uploaded features: severity, affected count and whether it is fixable."""
    return issues_of(files(spark, folder))


def issues_of(landing_files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The issue table for a landing-files DataFrame ``(path, modified_at, size_bytes, content)``.

    Parsing whole files is the costly step and every count needs it, so the
    files are parsed once into a written table of features under ``out_dir``
    (a fresh run folder by default), with one extra row for each readable
    file without features; all counts are read from that table.
    """
    spark = landing_files.sparkSession
    out_dir = out_dir or new_run_dir(spark, "inspect_landing_features")
    parsed = landing.parsed_files(landing_files)
    every = geojson.feature_table(geojson.features(parsed, keep_empty_files=True), PROPERTIES)
    every.write.mode("overwrite").parquet(f"{out_dir}/features")
    stored = spark.read.parquet(f"{out_dir}/features")
    # One row per file: its first feature, or the row of a file without any.
    parsed = stored.filter(F.coalesce(F.col("feature_no") == 0, F.lit(True))).select("path", "declared_crs")
    flat = stored.filter(F.col("feature_no").isNotNull())
    feats = flat
    g = F.col("geom")
    rings = G.paths(g, 2)
    crs = F.col("declared_crs")
    box = checks.with_bbox(flat.select("geom"))
    singles = flat.agg(
        F.count_if(g.isNull()).alias("missing_geometry"),
        F.count_if(F.coalesce(G.has_bad_coordinate(g), F.lit(False))).alias("invalid_coordinates"),
        F.coalesce(
            F.sum(F.when(g["type"].isin("Polygon", "MultiPolygon"), F.size(F.filter(rings, G.ring_is_open)))), F.lit(0)
        ).cast("bigint").alias("unclosed_rings"),
        *[F.count_if(F.coalesce(F.map_contains_key("properties", c), F.lit(False))).alias(f"has_{c}") for c in REQUIRED],
    )
    file_counts = parsed.agg(
        F.count_if(crs.isNull()).alias("crs_missing"),
        F.count_if(crs.isNotNull() & ~geojson.is_wgs84_name(crs)).alias("crs_differs"),
    )
    ext = box.agg(F.min("minx").alias("minx"), F.min("miny").alias("miny"), F.max("maxx").alias("maxx"), F.max("maxy").alias("maxy"))
    minx, miny, maxx, maxy = BOUNDS
    ext = ext.select(
        F.when(
            F.coalesce((F.col("minx") < minx) | (F.col("miny") < miny) | (F.col("maxx") > maxx) | (F.col("maxy") > maxy), F.lit(False)),
            F.lit(1),
        ).otherwise(F.lit(0)).cast("bigint").alias("extent_out_of_bounds")
    )
    ids = flat.filter(F.col("parcel_id").isNotNull() & (F.col("parcel_id") != ""))
    dups = checks.flag_duplicates(ids.select("parcel_id"), "parcel_id").agg(F.count_if("is_duplicate").alias("duplicate_ids"))

    def row(issue, severity, count, fixable):
        return F.struct(
            F.lit(issue).alias("issue"), F.lit(severity).alias("severity"),
            count.cast("bigint").alias("affected_count"), F.lit(fixable).alias("fixable"),
        )

    base = (
        singles.select(
            F.inline(
                F.array(
                    *[row(f"missing_column:{c}", "high", F.when(F.col(f"has_{c}") == 0, 1).otherwise(0), False) for c in REQUIRED],
                    row("missing_geometry", "high", F.col("missing_geometry"), True),
                    row("invalid_coordinates", "high", F.col("invalid_coordinates"), False),
                    row("unclosed_rings", "high", F.col("unclosed_rings"), True),
                )
            )
        )
        .unionByName(
            file_counts.select(
                F.inline(
                    F.array(
                        row("crs_missing", "medium", F.col("crs_missing"), False),
                        row("crs_differs", "low", F.col("crs_differs"), True),
                    )
                )
            )
        )
        .unionByName(ext.select(F.inline(F.array(row("extent_out_of_bounds", "medium", F.col("extent_out_of_bounds"), False)))))
        .unionByName(dups.select(F.inline(F.array(row("duplicate_ids", "medium", F.col("duplicate_ids"), False)))))
    )
    untrimmed = property_whitespace_counts(feats).select(
        F.concat(F.lit("untrimmed:"), "column_name").alias("issue"),
        F.lit("low").alias("severity"),
        F.col("untrimmed_values").alias("affected_count"),
        F.lit(True).alias("fixable"),
    )
    variants = checks.category_variant_counts(flat, {"land_use": LAND_USE_MAP}).select(
        F.concat(F.lit("category_variants:"), "column_name").alias("issue"),
        F.lit("low").alias("severity"),
        F.col("variant_values").alias("affected_count"),
        F.lit(True).alias("fixable"),
    )
    return base.unionByName(untrimmed).unionByName(variants).filter(F.col("affected_count") > 0)


def inspect_landing_features(spark: SparkSession, folder: str) -> DataFrame:
    return issues(spark, folder)


def recommend_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules drawn from the data, numbered in a fixed order."""
    return recommend(spark, issues(spark, folder))


def recommend(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Rules from an issue table: fixed rules plus trim and category rules where data needs them."""
    fixed = [("require_column", c, False) for c in REQUIRED] + [
        ("normalize_crs", TARGET_CRS, False),
        ("drop_empty_geometry", "geometry", False),
        ("make_valid", "geometry", False),
        ("check_bounds", "geometry", False),
    ]
    head = spark.createDataFrame(
        [(i, r, t, rv) for i, (r, t, rv) in enumerate(fixed)], "ord int, rule_type string, target string, review_required boolean"
    )
    trims = found.filter(F.col("issue").startswith("untrimmed:")).select(
        F.lit(100).alias("ord"),
        F.lit("trim_string").alias("rule_type"),
        F.regexp_replace("issue", "^untrimmed:", "").alias("target"),
        F.lit(False).alias("review_required"),
    )
    cats = found.filter(F.col("issue") == "category_variants:land_use").select(
        F.lit(200).alias("ord"), F.lit("normalize_category").alias("rule_type"), F.lit("land_use").alias("target"), F.lit(False).alias("review_required")
    )
    tail = spark.createDataFrame([(300, "flag_duplicates", "parcel_id", True)], "ord int, rule_type string, target string, review_required boolean")
    rules = head.unionByName(trims).unionByName(cats).unionByName(tail)
    # A handful of rows: one ordered numbering over the whole (tiny) table.
    rules = rules.coalesce(1)
    w = Window.orderBy("ord", "target")
    return rules.select(F.row_number().over(w).cast("int").alias("rule_no"), "rule_type", "target", "review_required")


def quick_clean(feats: DataFrame) -> DataFrame:
    """Drop missing or empty geometry, trim text, map land use, close rings; no reprojection."""
    kept = clean.drop_empty_geometry(feats)
    kept = clean.trim_strings(kept, ["parcel_id", "owner_name", "land_use"])
    kept = clean.normalize_category(kept, "land_use", LAND_USE_MAP)
    return clean.close_rings(kept)


def quick_clean_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = landing_features(spark, folder)
    return quick_clean(feats).select("path", "feature_no", "parcel_id", "owner_name", "land_use", "geom")


def write_features(df: DataFrame, path: str, properties: list[str] = ("parcel_id", "owner_name", "land_use")) -> None:
    """Write features as GeoJSON text, one Feature per line."""
    df.select(geojson.feature_json(list(properties), F.col("geom")).alias("value")).write.mode("overwrite").text(path)


def read_feature_lines(spark: SparkSession, path: str, properties: list[str] = ("parcel_id", "owner_name", "land_use")) -> DataFrame:
    """Read one-Feature-per-line text back into property columns and the geometry."""
    f = F.from_json(F.col("value"), geojson.FEATURE)
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(
        *[f["properties"].getItem(p).alias(p) for p in properties],
        geojson.geometry(f["geometry"], F.lit(None)).alias("geom"),
    )


def write_cleaned_geojson(spark: SparkSession, folder: str, out_dir: str | None = None, enabled: bool = True) -> DataFrame:
    """Write the quick-cleaned features as GeoJSON lines and report what was written.

    With ``enabled=False`` nothing is written and the report comes from the
    cleaned rows themselves.
    """
    cleaned = quick_clean_features(spark, folder)
    if enabled:
        out_dir = out_dir or new_run_dir(spark, "write_cleaned_geojson")
        write_features(cleaned, f"{out_dir}/cleaned.geojson")
        back = read_feature_lines(spark, f"{out_dir}/cleaned.geojson")
    else:
        back = cleaned
    return back.select(
        "parcel_id", "owner_name", "land_use",
        F.col("geom.type").alias("geometry_type"),
        G.vertex_count("geom").cast("int").alias("vertex_count"),
    )


def cleanse_features(
    feats: DataFrame,
    trim_columns: Iterable[str] = ("owner_name", "land_use"),
    category_maps: Mapping[str, Mapping[str, str]] = CATEGORY_MAPS,
    target_srid: int = 4326,
) -> tuple[DataFrame, list[tuple[str, str, object]]]:
    """Reproject, drop empty, repair, trim, map categories and flag repeated ids, in that order.

    Returns the kept rows and ``(rule, target, count expression)`` for the
    rules applied after the drop, aggregated over the kept rows.
    """
    from spatula.functions import crs
    from spatula.functions.validity import with_validity
    from spatula.operators import repair

    g = F.col("geom")
    steps = []
    dropped = g.isNull() | G.is_empty(g)
    # Repeated ids first: they need only the key and the cheap emptiness test,
    # so the geometry work below runs once per row, after the key shuffle.
    kept = feats.filter(~dropped)
    df = checks.flag_duplicates(kept, "parcel_id", "__id_rows", "is_duplicate")
    df = df.withColumn("__reprojected", F.coalesce(crs.supported(g["srid"]) & (g["srid"] != target_srid), F.lit(False)))
    df = df.withColumn("geom", crs.reproject("geom", target_srid))
    df = with_validity(df, "geom", "__validity")
    df = repair.repair(df, "geom", validity="__validity")
    steps.append(("make_valid", "geometry", F.count_if("repaired")))
    for c in trim_columns:
        df = df.withColumn(f"__trim_{c}", ~F.col(c).eqNullSafe(text.trim_ws(c))).withColumn(c, text.trim_ws(c))
        steps.append(("trim_string", c, F.count_if(f"__trim_{c}")))
    for c, mapping in category_maps.items():
        mapped = text.normalize_category(c, mapping)
        df = df.withColumn(f"__cat_{c}", ~F.col(c).eqNullSafe(mapped)).withColumn(c, mapped)
        steps.append(("normalize_category", c, F.count_if(f"__cat_{c}")))
    steps.append(("flag_duplicates", "parcel_id", F.count_if("is_duplicate")))
    return df, steps


def cleanse_landing_parcels(spark: SparkSession, folder: str, out_dir: str | None = None, bounds: tuple = BOUNDS, **settings) -> DataFrame:
    """Full cleansing of uploaded parcels; writes GeoJSON, the extent check and a JSON audit.

    ``settings`` are those of :func:`cleanse_features`.
    """
    from spatula.functions import crs

    out_dir = out_dir or new_run_dir(spark, "cleanse_landing_parcels")
    shared_dir(spark)
    # Parsed once and checkpointed: several counts and writes read the features.
    feats = landing_features(spark, folder).checkpoint()
    before = feats.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    cleaned, steps = cleanse_features(feats, **settings)
    cols = ["path", "feature_no", "parcel_id", "owner_name", "land_use", "is_duplicate", "geom"]
    flagged_path = f"{out_dir}/flagged"
    cleaned.write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    kept_steps = steps
    agg = flagged.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, e) in enumerate(kept_steps)]).first()
    pre_counts = feats.agg(
        F.count_if(F.coalesce(F.col("geom").isNotNull() & crs.supported(F.col("geom.srid")) & (F.col("geom.srid") != crs.WGS84), F.lit(False))).alias("reprojected"),
        F.count_if(F.col("geom").isNull() | G.is_empty("geom")).alias("dropped"),
    ).first()
    counts = [("normalize_crs", "geometry", pre_counts["reprojected"]), ("drop_empty_geometry", "geometry", pre_counts["dropped"])]
    counts += [(r, t, agg[f"c{i}"]) for i, (r, t, _) in enumerate(kept_steps)]
    write_features(flagged.select(*cols), f"{out_dir}/cleaned.geojson", ["parcel_id", "owner_name", "land_use", "is_duplicate"])
    ext = checks.check_extent(flagged, bounds)
    ext.write.mode("overwrite").json(f"{out_dir}/extent")
    spark.createDataFrame(
        [(i + 1, r, t, int(c or 0)) for i, (r, t, c) in enumerate(counts)] + [(len(counts) + 1, "features_read", "all", int(before))],
        "step_no int, rule_type string, target string, affected_count bigint",
    ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/audit")
    return flagged.select(*cols)


# Reference SQL (DuckDB) for the property names and geometry types of the
# uploaded features; tests run it over the same tables and compare.  The
# features are those of the newest version of each .geojson/.json path: the
# members of a FeatureCollection, or the lines of a file whose every
# non-blank line is a Feature object.
_FEATURES_SQL = r"""
WITH newest AS (
  SELECT path, content FROM (
    SELECT path, content, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn
    FROM landing_files
    WHERE lower(path) LIKE '%.geojson' OR lower(path) LIKE '%.json'
  ) WHERE rn = 1
),
docs AS (
  SELECT path, content,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
              THEN coalesce(json_extract_string(content, '$.type') = 'FeatureCollection', false)
              ELSE false END AS is_collection
  FROM newest
),
collections AS (
  SELECT path, generate_subscripts(arr, 1) - 1 AS feature_no, unnest(arr) AS f
  FROM (SELECT path, json_extract(content, '$.features[*]') AS arr FROM docs WHERE is_collection)
),
lines AS (
  SELECT path, idx, line FROM (
    SELECT path, generate_subscripts(parts, 1) AS idx, unnest(parts) AS line
    FROM (SELECT path, string_split(content, chr(10)) AS parts FROM docs WHERE NOT is_collection)
  ) WHERE trim(line) <> ''
),
line_files AS (
  SELECT path FROM lines GROUP BY path
  HAVING bool_and(CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                       THEN coalesce(json_extract_string(line, '$.type') = 'Feature', false)
                       ELSE false END)
),
features AS (
  SELECT path, feature_no, f FROM collections
  UNION ALL
  SELECT l.path, row_number() OVER (PARTITION BY l.path ORDER BY l.idx) - 1 AS feature_no, l.line::JSON AS f
  FROM lines l JOIN line_files USING (path)
)
"""

PROPERTY_COLUMNS_SQL = _FEATURES_SQL + """
SELECT DISTINCT unnest(json_keys(f, '$.properties')) AS column_name
FROM features WHERE json_type(f, '$.properties') = 'OBJECT'
"""

GEOMETRY_TYPES_SQL = _FEATURES_SQL + """
SELECT DISTINCT CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN 'Missing'
                     ELSE json_extract_string(f, '$.geometry.type') END AS geometry_type
FROM features
"""

DECLARED_CRS_CHECK_SQL = _FEATURES_SQL + """
SELECT path, declared_crs,
       CASE WHEN declared_crs IS NULL THEN 'missing'
            WHEN lower(declared_crs) IN ('epsg:4326', 'urn:ogc:def:crs:epsg::4326', 'urn:ogc:def:crs:ogc:1.3:crs84') THEN 'matches'
            ELSE 'differs' END AS verdict,
       CAST(coalesce(json_array_length(content, '$.features'), 0) AS BIGINT) AS feature_count
FROM (SELECT path, content, json_extract_string(content, '$.crs.properties.name') AS declared_crs FROM docs WHERE is_collection)
"""

GEOMETRY_TYPE_VIOLATIONS_SQL = _FEATURES_SQL + """
SELECT path, CAST(feature_no AS INTEGER) AS feature_no,
       json_extract_string(f, '$.properties.parcel_id') AS parcel_id,
       json_extract_string(f, '$.geometry.type') AS geometry_type
FROM features
WHERE coalesce(json_type(f, '$.geometry'), 'NULL') <> 'NULL'
  AND json_extract_string(f, '$.geometry.type') NOT IN ('Polygon', 'MultiPolygon')
"""
