"""The audit trail: one row per rule and run, appended, never rewritten."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.schema import AUDIT


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def max_id(spark: SparkSession, audit_path: str | None, existing: DataFrame | None = None) -> int:
    """The largest audit id so far (0 for a new table)."""
    frames = []
    if audit_path and path_exists(spark, audit_path):
        frames.append(spark.read.parquet(audit_path).select("id"))
    if existing is not None:
        frames.append(existing.select("id"))
    best = 0
    for f in frames:
        value = f.agg(F.max("id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def audit_rows(
    spark: SparkSession,
    run_name: str,
    counts: DataFrame,
    first_id: int,
    created_at: datetime | None = None,
    extra: dict | None = None,
) -> DataFrame:
    """Audit rows from ``counts(step_no, rule_type, target, affected_count)``.

    ``details`` is a JSON object with the rule, target and step number (and
    anything in ``extra``).  Ids are ``first_id + step_no - 1``.
    """
    created_at = created_at or now()
    details = F.to_json(
        F.struct(
            F.col("rule_type").alias("rule"),
            F.col("target").alias("target"),
            F.col("step_no").alias("step"),
            *[F.lit(v).alias(k) for k, v in (extra or {}).items()],
        )
    )
    return counts.select(
        (F.lit(first_id) + F.col("step_no") - 1).cast("bigint").alias("id"),
        F.lit(run_name).alias("run_name"),
        F.col("rule_type").cast("string").alias("rule_type"),
        F.col("target").cast("string").alias("target"),
        F.col("affected_count").cast("bigint").alias("affected_count"),
        details.alias("details"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def simple_counts(spark: SparkSession, entries: list[tuple[str, str, int]]) -> DataFrame:
    """A small counts table from driver-side values (already aggregated)."""
    rows = [(i + 1, r, t, int(c) if c is not None else None) for i, (r, t, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "step_no int, rule_type string, target string, affected_count bigint")


def append(
    spark: SparkSession,
    audit_path: str,
    run_name: str,
    counts: DataFrame,
    existing: DataFrame | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Append audit rows for ``counts`` to the Parquet table at ``audit_path``.

    The table is created when absent; existing rows are never rewritten.  The
    appended rows are returned (read back from what was written).
    """
    first = max_id(spark, audit_path, existing) + 1
    created_at = created_at or now()
    rows = audit_rows(spark, run_name, counts, first, created_at)
    rows.select([F.col(f.name).cast(f.dataType) for f in AUDIT.fields]).write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path).filter((F.col("id") >= first) & (F.col("run_name") == run_name))


def details_json(**kwargs) -> str:
    return json.dumps(kwargs, sort_keys=True)
