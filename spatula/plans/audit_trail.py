"""Reports over the append-only audit trail of cleansing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.session import new_run_dir, table

REVIEW_THRESHOLD = 0.85
NUMBER_TYPES = r"^(BIGINT|DOUBLE|DECIMAL.*)$"


def summarize(audit: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Per run, rule and target: rows, affected total, malformed details and the review mark.

    A run needs review if its details are one JSON object whose own `review_required` is
    true or whose own `confidence` is a number below the threshold.
    """
    # Inside brackets, text after the first JSON value is an error or a second value.
    parsed = F.try_parse_json(F.concat(F.lit("["), "details", F.lit("]")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    is_object = kind("$[0]").startswith("OBJECT") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    low_conf = kind("$[0].confidence").rlike(NUMBER_TYPES) & (F.try_variant_get(parsed, "$[0].confidence", "double") < threshold)
    review = (kind("$[0].review_required") == "BOOLEAN") & F.try_variant_get(parsed, "$[0].review_required", "boolean")
    low_conf, review = F.coalesce(low_conf, F.lit(False)), F.coalesce(review, F.lit(False))
    flagged = F.coalesce(is_object & (review | low_conf), F.lit(False))
    return audit.groupBy("run_name", F.lower("rule_type").alias("rule_type"), "target").agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.sum("affected_count").cast("bigint").alias("affected_total"),
        F.count_if(~F.coalesce(is_object, F.lit(False))).alias("bad_details"),
        F.max(flagged).alias("needs_review"),
    )


def audit_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The audit summary, also written as JSON to the run folder."""
    out_dir = out_dir or new_run_dir(spark, "audit_report")
    report = summarize(table(spark, folder, "cleansing_audit"))
    report.write.mode("overwrite").json(f"{out_dir}/report")
    return report


# Reference SQL (DuckDB) for the audit summary, using DuckDB's JSON functions.
AUDIT_REPORT_SQL = """
SELECT run_name, lower(rule_type) AS rule_type, target,
       count(*) AS audit_rows,
       CAST(sum(affected_count) AS BIGINT) AS affected_total,
       count(*) FILTER (WHERE NOT coalesce(json_valid(details) AND json_type(details) = 'OBJECT', false)) AS bad_details,
       coalesce(bool_or(coalesce(json_valid(details) AND json_type(details) = 'OBJECT' AND (
           coalesce(json_extract(details, '$.review_required') = 'true'::JSON, false)
           OR (json_type(details, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
               AND CAST(json_extract(details, '$.confidence') AS DOUBLE) < 0.85)), false)), false) AS needs_review
FROM cleansing_audit
GROUP BY run_name, lower(rule_type), target
"""
