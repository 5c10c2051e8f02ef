"""Jobs over the telecom network: spans matched to the ducts that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.operators import audit, match
from spatula.session import new_run_dir, spread_rows, table

K = 8
MAX_DISTANCE = 25.0
ANGLE_TOLERANCE = 25.0
PENALTY = 1000.0


def _inputs(spark: SparkSession, folder: str):
    return spread_rows(table(spark, folder, "spans")), spread_rows(table(spark, folder, "ducts"))


def nearest_ducts(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight nearest ducts within 25 m of each span, with distance and rank."""
    spans, ducts = _inputs(spark, folder)
    pairs = match.candidate_pairs(spans, ducts, max_distance=MAX_DISTANCE, k=K)
    return match.nearest(pairs, K).select("span_id", "duct_id", "distance_m", "candidate_rank")


def score_candidates(spans: DataFrame, ducts: DataFrame) -> DataFrame:
    pairs = match.candidate_pairs(spans, ducts, max_distance=MAX_DISTANCE, k=K)
    return match.score(match.nearest(pairs, K), spans, ducts, angle_tolerance=ANGLE_TOLERANCE, penalty=PENALTY)


def score_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate pair scored by distance plus alignment."""
    spans, ducts = _inputs(spark, folder)
    return score_candidates(spans, ducts).select(
        "span_id", "duct_id", "distance_m", "span_bearing", "duct_bearing", "alignment_delta", "match_score", "score_rank"
    )


def association(spark: SparkSession, folder: str) -> DataFrame:
    spans, ducts = _inputs(spark, folder)
    return match.best_match(score_candidates(spans, ducts), spans)


def associate_spans_to_ducts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recommend a duct per span; the result table is replaced and mismatches audited."""
    out_dir = out_dir or new_run_dir(spark, "associate_spans_to_ducts")
    result = association(spark, folder)
    result.write.mode("overwrite").parquet(f"{out_dir}/association")
    written = spark.read.parquet(f"{out_dir}/association")
    incorrect = written.filter(F.col("association_status") == "INCORRECT_ASSOCIATION").count()
    audit.append(
        spark,
        f"{out_dir}/audit",
        "associate_spans_to_ducts",
        audit.simple_counts(spark, [("validate_parallel_association", "INCORRECT_ASSOCIATION", incorrect)]),
    )
    return written


def known_correction_check(spark: SparkSession, folder: str) -> DataFrame:
    """Field-verified pairs against the current and the recommended duct."""
    spans, _ = _inputs(spark, folder)
    corrections = table(spark, folder, "span_corrections")
    return match.known_corrections(corrections, spans, association(spark, folder)).select(
        "span_id", "expected_duct_id", "current_duct_id", "recommended_duct_id", "current_agrees", "recommended_agrees"
    )


def corrected(spans: DataFrame, ducts: DataFrame, corrections: DataFrame, association: DataFrame) -> DataFrame:
    """The spans with ``old_duct_id``, ``new_duct_id``, ``decision`` and ``changed``.

    A duct verified in the field comes first if it exists, then the recommended one if it runs
    along the span; other spans keep their duct.
    """
    verified = corrections.select("span_id", F.col("expected_duct_id").alias("duct_id")).join(ducts.select("duct_id"), "duct_id", "left_semi")
    along = association.where(F.col("alignment_delta") <= ANGLE_TOLERANCE).select("span_id", "recommended_duct_id")
    found = spans.join(verified.withColumnRenamed("duct_id", "__verified"), "span_id", "left").join(along, "span_id", "left")
    decision = F.when(F.col("__verified").isNotNull(), "verified").when(F.col("recommended_duct_id").isNotNull(), "recommended").otherwise("kept")
    new = F.coalesce("__verified", "recommended_duct_id", "matched_duct_id")
    found = found.withColumns({"old_duct_id": F.col("matched_duct_id"), "new_duct_id": new, "decision": decision, "changed": ~new.eqNullSafe(F.col("matched_duct_id"))})
    return found.drop("__verified", "recommended_duct_id")


def correct_span_associations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the spans with corrected duct references as a new version, and list those left without a duct for survey."""
    out_dir = out_dir or new_run_dir(spark, "correct_span_associations")
    spans, ducts = _inputs(spark, folder)
    corrected(spans, ducts, table(spark, folder, "span_corrections"), association(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/decisions")
    decided = spark.read.parquet(f"{out_dir}/decisions")
    decided.withColumn("matched_duct_id", F.col("new_duct_id")).select(spans.columns).write.mode("overwrite").parquet(f"{out_dir}/spans")
    kept = decided.where("decision = 'kept'").select("span_id", F.col("new_duct_id").alias("duct_id"))
    kept.join(ducts.select("duct_id"), "duct_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/to_survey")
    changed = {r["decision"]: r["changed"] for r in decided.groupBy("decision").agg(F.count_if("changed").alias("changed")).collect()}
    counts = [("correct_association", decision, changed.get(decision, 0)) for decision in ("verified", "recommended", "kept")]
    audit.append(spark, f"{out_dir}/audit", "correct_span_associations", audit.simple_counts(spark, counts))
    return decided.select("span_id", "old_duct_id", "new_duct_id", "decision", "changed")
