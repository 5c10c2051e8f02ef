"""The full cleansing run over source assets, its dry run, audit and outputs.

The rule order matters and is kept: require columns, reproject, drop empty
geometry, repair, check bounds (after reprojection), trim, map categories and
flag duplicate ids (after empty rows are dropped).  Every rule is a flag
column on one DataFrame; the flagged table is written once to the run folder
and the per-rule counts, cleaned rows and outcome tables are all read from it,
so the source is scanned and validated once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.functions import crs
from spatula.functions import geometry as G
from spatula.functions import text
from spatula.functions.validity import with_validity
from spatula.operators import audit, checks, load, repair, route, skew
from spatula.session import new_run_dir, shared_dir, spread_rows, table

REQUIRED = ["asset_id", "asset_type", "status", "geom"]
TRIM_COLUMNS = ["asset_type", "status"]
CATEGORY_MAPS = {"status": route.STATUS_MAP}
BOUNDS = (-180.0, -90.0, 180.0, 90.0)
ACTIONS = {
    "require_column": "check",
    "normalize_crs": "change",
    "drop_empty_geometry": "drop",
    "make_valid": "change",
    "check_bounds": "flag",
    "trim_string": "change",
    "normalize_category": "change",
    "flag_duplicates": "flag",
}


def flag_rules(
    df: DataFrame,
    id_column: str = "asset_id",
    geom: str = "geom",
    target_srid: int = crs.WGS84,
    required: list[str] = REQUIRED,
    trim_columns: list[str] = TRIM_COLUMNS,
    category_maps: Mapping[str, Mapping[str, str]] = CATEGORY_MAPS,
    bounds=BOUNDS,
    keep_raw_validity: bool = True,
) -> tuple[DataFrame, list[tuple[str, str, Column]]]:
    """Apply every rule in order; return the flagged rows and ``(rule, target, count expr)``.

    The count expressions aggregate over the flagged rows in one pass.
    """
    present = set(df.columns)
    g = F.col(geom)
    steps: list[tuple[str, str, Column]] = []
    for c in required:
        steps.append(("require_column", c, F.lit(0 if c in present else 1)))
    srid = g["srid"]
    # Repeated ids among the rows that survive the drop: only the key and the
    # cheap emptiness test are needed (reprojection keeps emptiness), so the
    # key shuffle happens before any geometry work and that work runs once.
    kept_early = df.filter(g.isNotNull() & ~G.is_empty(g))
    if id_column in present:
        counts = checks.key_counts(kept_early, id_column, "__id_rows")
        hot = skew.hot_keys(counts, id_column, "__id_rows")
        df = skew.split_hot_join(df, counts.filter(F.col("__id_rows") > 1), id_column, "left", hot)
    if keep_raw_validity:
        df = with_validity(df, geom, "__raw_validity")
    df = df.withColumn("__reprojected", F.coalesce(g.isNotNull() & ((srid == crs.WEB_MERCATOR) | crs.is_utm(srid)), F.lit(False)))
    df = df.withColumn(geom, crs.reproject(geom, target_srid))
    steps.append(("normalize_crs", geom, F.count_if("__reprojected")))
    df = df.withColumn("__dropped", g.isNull() | G.is_empty(g))
    kept = ~F.col("__dropped")
    steps.append(("drop_empty_geometry", geom, F.count_if("__dropped")))
    if keep_raw_validity:
        df = with_validity(df, geom, "__validity", previous="__raw_validity", changed=F.col("__reprojected"))
    else:
        df = with_validity(df, geom, "__validity")
    steps.append(("make_valid", geom, F.count_if(kept & (F.col("__validity") != "TRUE"))))
    # Bounds are checked on the reprojected geometry, before repair changes it.
    df = df.withColumn("__box", G.bbox(geom)).withColumn(
        "__out_of_bounds", F.coalesce(G.crosses_bounds(F.col("__box"), bounds), F.lit(False))
    ).drop("__box")
    df = repair.repair(df, geom, validity="__validity")
    steps.append(("check_bounds", geom, F.count_if(kept & F.col("__out_of_bounds"))))
    for c in trim_columns:
        if c in present:
            df = df.withColumn(f"__trim_{c}", ~F.col(c).eqNullSafe(text.trim_ws(c))).withColumn(c, text.trim_ws(c))
            steps.append(("trim_string", c, F.count_if(kept & F.col(f"__trim_{c}"))))
    for c, mapping in category_maps.items():
        if c in present:
            mapped = text.normalize_category(c, mapping)
            df = df.withColumn(f"__cat_{c}", ~F.col(c).eqNullSafe(mapped)).withColumn(c, mapped)
            steps.append(("normalize_category", c, F.count_if(kept & F.col(f"__cat_{c}"))))
    if id_column in present:
        df = df.withColumn("__dup", kept & F.coalesce(F.col("__id_rows") > 1, F.lit(False))).drop("__id_rows")
        steps.append(("flag_duplicates", id_column, F.count_if("__dup")))
    return df, steps


def rule_counts(flagged: DataFrame, steps: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per rule: ``step_no, rule_type, target, affected_count`` from one aggregate."""
    agg = flagged.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, _, expr) in enumerate(steps)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step_no"), F.lit(r).alias("rule_type"), F.lit(t).alias("target"),
                F.col(f"c{i}").alias("affected_count"),
            )
            for i, (r, t, _) in enumerate(steps)
        ]
    )
    return agg.select(F.inline(rows))


def _flag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


def cleansed_rows(flagged: DataFrame) -> DataFrame:
    """The cleaned rows: dropped rows removed, flags removed."""
    return flagged.filter(~F.col("__dropped")).drop(*_flag_columns(flagged), "repaired", "unrepairable")


def outcome_rows(source: DataFrame, validity: str | None = None) -> DataFrame:
    """Source rows with their outcome table memberships (as the split defines them)."""
    return route.with_outcomes(source, validity=validity)


def cleanse_table(spark: SparkSession, source: DataFrame, out_dir: str, **settings) -> tuple[DataFrame, DataFrame]:
    """Apply every rule to any table; write the flagged and the cleaned rows; return the flagged rows and the rule counts.

    ``settings`` are those of :func:`flag_rules`: the id and geometry columns, required and
    trimmed columns, category maps, bounds and the target SRID.
    """
    flagged, steps = flag_rules(source, **settings)
    flagged.write.mode("overwrite").parquet(f"{out_dir}/flagged")
    flagged = spark.read.parquet(f"{out_dir}/flagged")
    cleansed_rows(flagged).write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    return flagged, rule_counts(flagged, steps)


def cleanse(
    spark: SparkSession, source: DataFrame, out_dir: str, run_name: str = "cleanse_assets", audit_path: str | None = None, **settings
) -> DataFrame:
    """Run every rule, write cleaned data, outcome tables and audit rows; return the rule counts.

    ``settings`` as for :func:`cleanse_table`.
    """
    started = audit.now()
    columns = source.columns
    flagged, counts = cleanse_table(spark, source.withColumn("__raw_geom", F.col("geom")), out_dir, **settings)
    # Outcome tables hold cleaned texts and the geometry as it came.
    src = flagged.select(*[F.col("__raw_geom").alias(c) if c == "geom" else F.col(c) for c in columns], "__raw_validity")
    outcomes = write_outcomes(spark, outcome_rows(src, validity="__raw_validity").drop("__raw_validity"), columns, out_dir)
    audit_path = audit_path or f"{out_dir}/audit"
    audit.append(spark, audit_path, run_name, counts, created_at=started)
    # Without any row in an outcome there is no file whose statistics could be taken.
    has_outcomes = outcomes.where("rows_written > 0").count() > 0
    load.refresh_statistics(spark, {"cleaned_assets": f"{out_dir}/cleaned"} | ({"asset_outcomes": f"{out_dir}/outcomes"} if has_outcomes else {}))
    return counts


def write_outcomes(spark: SparkSession, flagged: DataFrame, columns: list[str], out_dir: str) -> DataFrame:
    """Replace the four outcome tables in one pass; return ``(outcome, rows_written)``.

    The tables are the ``outcome=<name>`` partitions of ``<out_dir>/outcomes``;
    a row in two outcomes is written to both.
    """
    rows = route.split(flagged.select(*columns, *[f"in_{o}" for o in route.OUTCOMES]))
    rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/outcomes")
    written = spark.read.schema(rows.schema).parquet(f"{out_dir}/outcomes")
    got = {r["outcome"]: r["count"] for r in written.groupBy("outcome").count().collect()}
    return spark.createDataFrame([(o, int(got.get(o, 0))) for o in route.OUTCOMES], "outcome string, rows_written bigint")


def outcome_table(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """One outcome table written by :func:`write_outcomes`."""
    return spark.read.parquet(f"{out_dir}/outcomes").filter(F.col("outcome") == outcome).drop("outcome")


def assets(spark: SparkSession, folder: str) -> DataFrame:
    """The asset table, spread over every core when small: every job here works per geometry."""
    return spread_rows(table(spark, folder, "assets"))


def cleanse_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Full cleansing run: one audit count per rule; cleaned data and outcome tables written."""
    out_dir = out_dir or new_run_dir(spark, "cleanse_assets")
    cleanse(spark, assets(spark, folder), out_dir)
    return spark.read.parquet(f"{out_dir}/audit").select(
        F.get_json_object("details", "$.step").cast("int").alias("step_no"), "rule_type", "target", "affected_count"
    )


def preview_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: what every rule would change, drop or flag; nothing is written."""
    flagged, steps = flag_rules(assets(spark, folder), keep_raw_validity=False)
    counts = rule_counts(flagged, steps)
    action = F.create_map(*[x for k, v in ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    return counts.select("step_no", "rule_type", "target", action[F.col("rule_type")].alias("action"), F.col("affected_count").alias("would_affect"))


def append_run_audit(spark: SparkSession, folder: str, run_name: str = "cleanse_assets", audit_path: str | None = None) -> DataFrame:
    """Append one audit row per rule of a cleansing run; ids continue after the existing ones."""
    started = audit.now()
    existing = table(spark, folder, "cleansing_audit")
    flagged, steps = flag_rules(assets(spark, folder), keep_raw_validity=False)
    counts = rule_counts(flagged, steps)
    audit_path = audit_path or new_run_dir(spark, "append_run_audit") + "/cleansing_audit"
    return audit.append(spark, audit_path, run_name, counts, existing=existing, created_at=started)


LOGGED = "asset_id, updated_at, step_no, rule_type, target, old_value, new_value, valid_after"


def change_log(source: DataFrame, **settings) -> DataFrame:
    """One row for each row that a rule changed or dropped, with the value before and after that rule.

    Repairs are told by the fault found and whether it is gone, reprojections by their
    SRIDs.  ``settings`` are those of :func:`flag_rules`.
    """
    trimmed = settings.get("trim_columns", TRIM_COLUMNS)
    texts = {*trimmed, *settings.get("category_maps", CATEGORY_MAPS)}
    raw = {f"__raw_{c}": F.col(c) for c in texts} | {"__raw_srid": F.col("geom.srid"), "__raw_missing": F.col("geom").isNull()}
    flagged, steps = flag_rules(source.withColumns(raw), keep_raw_validity=False, **settings)
    flagged = with_validity(flagged, "geom", "__after", previous="__validity", changed=F.col("repaired"))
    kept, none = ~F.col("__dropped"), F.lit(None).cast("string")

    def entry(rule: str, c: str) -> tuple[Column, Column, Column] | None:
        """When the rule changed a row, and the values before and after."""
        if rule == "normalize_crs":
            return F.col("__reprojected"), F.col("__raw_srid").cast("string"), F.col("geom.srid").cast("string")
        if rule == "drop_empty_geometry":
            return F.col("__dropped"), F.when(F.col("__raw_missing"), "missing").otherwise("empty"), none
        if rule == "make_valid":
            return kept & (F.col("__validity") != "TRUE"), F.col("__validity"), none
        before = F.col(f"__raw_{c}")
        if rule == "trim_string":
            return kept & F.col(f"__trim_{c}"), before, text.trim_ws(before)
        if rule == "normalize_category":
            return kept & F.col(f"__cat_{c}"), text.trim_ws(before) if c in trimmed else before, F.col(c)
        return None

    entries = []
    for number, (rule, target, _) in enumerate(steps, 1):
        if found := entry(rule, target):
            there, old, new = found
            after = F.col("__after") == "TRUE" if rule == "make_valid" else F.lit(None).cast("boolean")
            values = [F.lit(number).alias("step_no"), F.lit(rule).alias("rule_type"), F.lit(target).alias("target"), old.alias("old_value"), new.alias("new_value"), after.alias("valid_after")]
            entries.append(F.when(there, F.struct(*values)))
    return flagged.select("asset_id", "updated_at", F.inline(F.array_compact(F.array(*entries))))


def log_asset_changes(spark: SparkSession, folder: str, log_path: str | None = None, run_name: str = "cleanse_assets") -> DataFrame:
    """Append to the change log what a cleansing run does to each asset; return the rows of this run."""
    log_path = log_path or new_run_dir(spark, "log_asset_changes") + "/changes"
    started = F.lit(audit.now()).cast("timestamp")
    run = new_run_dir(spark, run_name).rsplit("/", 1)[1]
    changes = change_log(assets(spark, folder)).withColumns({"run_name": F.lit(run_name), "run_id": F.lit(run), "logged_at": started})
    changes.write.mode("append").parquet(log_path)
    return spark.read.schema(changes.schema).parquet(log_path).where(F.col("run_id") == run).select(*LOGGED.split(", "))


def write_asset_outcomes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four outcome tables and audit each one's row count."""
    out_dir = out_dir or new_run_dir(spark, "write_asset_outcomes")
    src = assets(spark, folder)
    counts = write_outcomes(spark, route.with_outcomes(src), src.columns, out_dir)
    audit.append(
        spark,
        f"{out_dir}/audit",
        "write_asset_outcomes",
        counts.select(
            F.row_number().over(Window.orderBy("outcome")).alias("step_no"),
            F.lit("split_outcome").alias("rule_type"),
            F.col("outcome").alias("target"),
            F.col("rows_written").alias("affected_count"),
        ),
    )
    return counts


def ready_for_register(valid: DataFrame) -> DataFrame:
    """Rows whose geometry is valid as it came, reprojected to 4326 and repaired where that broke it."""
    moved = valid.withColumns({"__moved": F.col("geom.srid") != crs.WGS84, "__source_validity": F.lit("TRUE")})
    moved = moved.withColumn("geom", crs.reproject("geom"))
    checked = with_validity(moved, "geom", "__stage_validity", previous="__source_validity", changed=F.col("__moved"))
    return repair.repair(checked, validity="__stage_validity").drop("repaired", "unrepairable", "__moved", "__source_validity", "__stage_validity")


def clean_stage_rows(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Clean rows of the split, reprojected to 4326 and repaired."""
    return ready_for_register(route.with_outcomes(source).filter("in_clean").drop(*[f"in_{o}" for o in route.OUTCOMES]))


def stage_clean_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Default staging mode: overwrite the stage with the mapped clean rows and stop."""
    out_dir = out_dir or new_run_dir(spark, "stage_clean_assets")
    staged = load.stage(clean_stage_rows(spark, assets(spark, folder)), ["asset_id", "asset_type", "status", "geom"])
    staged.write.mode("overwrite").parquet(f"{out_dir}/stage")
    written = spark.read.parquet(f"{out_dir}/stage")
    audit.append(spark, f"{out_dir}/audit", "stage_clean_assets", audit.simple_counts(spark, [("load_stage", "stage", written.count())]))
    return written


def import_batches(spark: SparkSession, folder: str, out_dir: str | None = None, batch_size: int = 100000) -> DataFrame:
    """Number the staged clean rows into import batches by ascending asset_id (nulls last)."""
    out_dir = out_dir or new_run_dir(spark, "import_batches")
    shared_dir(spark)
    staged = load.stage(clean_stage_rows(spark, assets(spark, folder)), ["asset_id"])
    batches = load.batch_windows(staged, "asset_id", batch_size).select("batch_no", "asset_id")
    batches.write.mode("overwrite").parquet(f"{out_dir}/batches")
    return spark.read.parquet(f"{out_dir}/batches")


def reproject_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Geometries brought to lon/lat; unknown or unsupported SRIDs left alone and flagged."""
    df = assets(spark, folder).select("asset_id", "updated_at", "geom")
    return df.select("asset_id", "updated_at", crs.reproject("geom").alias("geom"), crs.crs_status("geom").alias("crs_status"))


def repair_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid geometries made valid with their point set kept; area of the result."""
    df = assets(spark, folder).select("asset_id", "updated_at", "geom")
    fixed = repair.repair(df)
    area = F.when(F.col("geom").isNull() | F.col("unrepairable"), F.lit(None).cast("double")).otherwise(repair.polygon_area("geom"))
    return fixed.select("asset_id", "updated_at", "geom", "repaired", "unrepairable", area.alias("area"))
