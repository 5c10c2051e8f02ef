"""Routing rows into outcome tables.

``split`` reproduces the four overlapping outcome tables (reject, redundant,
quarantine, clean) in SQL three-valued logic, and reports the rows that fall in
none.  ``classify`` instead gives every row exactly one outcome and the list of
reasons behind it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions import text
from spatula.functions.validity import with_validity
from spatula.operators import checks, skew

ALLOWED_STATUSES = ["ACTIVE", "PLANNED", "BUILT", "IN_SERVICE"]
REDUNDANT_STATUSES = ["RETIRED", "ABANDONED", "DUPLICATE", "DECOMMISSIONED"]
STATUS_MAP = {"active": "ACTIVE", "in service": "IN_SERVICE", "retired": "RETIRED"}
OUTCOMES = ["reject", "redundant", "quarantine", "clean"]


def clean_status(status: Column, mapping: Mapping[str, str] = STATUS_MAP) -> Column:
    """Status as the cleansing run leaves it: trimmed, then mapped."""
    return text.normalize_category(text.trim_ws(status), mapping)


def status_key(cleaned: Column) -> Column:
    """``upper(trim(status))``, the value compared with the status lists."""
    return F.upper(text.trim_ws(cleaned))


def outcome_flags(
    validity: Column,
    geom: Column,
    key: Column,
    status: Column,
    allowed: Iterable[str] = ALLOWED_STATUSES,
    redundant: Iterable[str] = REDUNDANT_STATUSES,
) -> dict[str, Column]:
    """Membership of each outcome table, in three-valued logic (null means no)."""
    allowed = [s.upper() for s in allowed]
    redundant = [s.upper() for s in redundant]
    reject = geom.isNull() | (validity != "TRUE")
    red = key.isin(redundant) if redundant else F.lit(False)
    quar = (status.isNotNull() & ~key.isin(allowed + redundant)) if allowed else F.lit(False)
    clean = ~reject & ~red & ~quar
    return {
        "reject": F.coalesce(reject, F.lit(False)),
        "redundant": F.coalesce(red, F.lit(False)),
        "quarantine": F.coalesce(quar, F.lit(False)),
        "clean": F.coalesce(clean, F.lit(False)),
    }


def with_outcomes(
    df: DataFrame,
    status: str = "status",
    geom: str = "geom",
    mapping: Mapping[str, str] = STATUS_MAP,
    allowed: Iterable[str] = ALLOWED_STATUSES,
    redundant: Iterable[str] = REDUNDANT_STATUSES,
    validity: str | None = None,
    trim_columns: Iterable[str] = ("asset_type",),
) -> DataFrame:
    """Add one boolean per outcome table (``in_<outcome>``); the status and ``trim_columns`` are cleaned on the way."""
    if validity is None:
        df = with_validity(df, geom, "__validity")
        validity = "__validity"
    cleaned = df.withColumns({c: text.trim_ws(c) for c in trim_columns if c in df.columns})
    cleaned = cleaned.withColumn(status, clean_status(F.col(status), mapping))
    flags = outcome_flags(F.col(validity), F.col(geom), status_key(F.col(status)), F.col(status), allowed, redundant)
    out = cleaned.withColumns({f"in_{k}": v for k, v in flags.items()})
    return out.drop("__validity")


def split(flagged: DataFrame) -> DataFrame:
    """One row per (row, outcome it falls in); a row in two tables appears twice."""
    names = F.array(*[F.when(F.col(f"in_{o}"), F.lit(o)) for o in OUTCOMES])
    return (
        flagged.withColumn("outcome", F.explode(F.array_compact(names)))
        .drop(*[f"in_{o}" for o in OUTCOMES])
    )


def unrouted(flagged: DataFrame) -> DataFrame:
    """Rows in no outcome table (valid geometry and a null status)."""
    none = ~(F.col("in_reject") | F.col("in_redundant") | F.col("in_quarantine") | F.col("in_clean"))
    return flagged.filter(none).drop(*[f"in_{o}" for o in OUTCOMES])


CLASSES = ["approved", "fixed", "needs_review", "quarantined", "redundant", "rejected"]
REASONS = [
    "null_geometry",
    "invalid_geometry",
    "zero_length_line",
    "redundant_status",
    "null_status",
    "unknown_status",
    "missing_parent",
    "duplicate_id",
    "changed",
]


def reason_columns(
    df: DataFrame,
    validity: Column,
    missing_parent: Column,
    duplicate_id: Column,
    id_column: str = "asset_id",
    type_column: str = "asset_type",
    status: str = "status",
    geom: str = "geom",
    mapping: Mapping[str, str] = STATUS_MAP,
    allowed: Iterable[str] = ALLOWED_STATUSES,
    redundant: Iterable[str] = REDUNDANT_STATUSES,
) -> dict[str, Column]:
    """Each reason as a boolean column."""
    raw = F.col(status)
    cleaned = clean_status(raw, mapping)
    key = F.upper(cleaned)
    allowed = [s.upper() for s in allowed]
    redundant = [s.upper() for s in redundant]
    g = F.col(geom)
    return {
        "null_geometry": g.isNull(),
        "invalid_geometry": g.isNotNull() & (validity != "TRUE"),
        "zero_length_line": g.isNotNull() & G.has_zero_length_line(g),
        "redundant_status": key.isin(redundant),
        "null_status": raw.isNull(),
        "unknown_status": raw.isNotNull() & ~key.isin(redundant) & ~key.isin(allowed),
        "missing_parent": missing_parent,
        "duplicate_id": duplicate_id,
        "changed": ~F.col(type_column).eqNullSafe(text.trim_ws(type_column)) | ~raw.eqNullSafe(cleaned),
    }


def with_cross_row_flags(
    df: DataFrame,
    id_column: str = "asset_id",
    parent_column: str = "parent_id",
    parents: DataFrame | None = None,
    target_rows: int = skew.TARGET_ROWS,
) -> DataFrame:
    """Add ``__id_rows`` and ``__dup`` (repeated id) and ``__missing`` (parent not found, else null).

    References are counted map-side and anti-joined with the distinct parent
    keys; ids and parents on more than ``target_rows`` rows, and null keys,
    are spread over several tasks when joined back.
    """
    parents = df if parents is None else parents
    refs = checks.key_counts(df, parent_column, "__refs")
    keys = parents.select(F.col(id_column).alias(parent_column)).filter(F.col(parent_column).isNotNull()).distinct()
    missing = refs.select(parent_column).join(keys, parent_column, "left_anti").withColumn("__missing", F.lit(True))
    flagged = checks.flag_duplicates(df, id_column, "__id_rows", "__dup", target_rows)
    hot = skew.hot_keys(refs, parent_column, "__refs", target_rows)
    return skew.split_hot_join(flagged, missing, parent_column, "left", hot)


def classify(
    df: DataFrame,
    id_column: str = "asset_id",
    parent_column: str = "parent_id",
    type_column: str = "asset_type",
    status: str = "status",
    geom: str = "geom",
    mapping: Mapping[str, str] = STATUS_MAP,
    allowed: Iterable[str] = ALLOWED_STATUSES,
    redundant: Iterable[str] = REDUNDANT_STATUSES,
    parents: DataFrame | None = None,
    extra_checks: Mapping[str, Column] | None = None,
    default_failure_action: str = "quarantined",
    target_rows: int = skew.TARGET_ROWS,
) -> DataFrame:
    """One outcome per row, with ``reasons`` in a fixed order.

    Precedence: rejected (null, invalid or zero-length geometry), redundant,
    quarantined (null or unknown status, missing parent), needs_review
    (repeated id), fixed (changed by cleaning), approved.  ``extra_checks``
    are user boolean columns that are true where a row fails; a failure sends
    the row to ``default_failure_action`` unless an earlier outcome applies.
    Keys (ids, parents) on more than ``target_rows`` rows are spread over
    several tasks in the joins that flag repeats and missing parents.
    """
    flagged = with_cross_row_flags(df, id_column, parent_column, parents, target_rows)
    flagged = with_validity(flagged, geom, "__validity")
    cols = reason_columns(
        flagged,
        F.col("__validity"),
        F.coalesce(F.col("__missing"), F.lit(False)),
        F.col("__dup"),
        id_column,
        type_column,
        status,
        geom,
        mapping,
        allowed,
        redundant,
    )
    extra = dict(extra_checks or {})
    cols = {k: F.coalesce(v, F.lit(False)) for k, v in {**cols, **extra}.items()}
    reasons = F.array_compact(F.array(*[F.when(v, F.lit(k)) for k, v in cols.items()]))
    c = cols
    extra_fail = F.lit(False)
    for k in extra:
        extra_fail = extra_fail | c[k]
    outcome = (
        F.when(c["null_geometry"] | c["invalid_geometry"] | c["zero_length_line"], "rejected")
        .when(c["redundant_status"], "redundant")
        .when(c["null_status"] | c["unknown_status"] | c["missing_parent"], "quarantined")
        .when(extra_fail, default_failure_action)
        .when(c["duplicate_id"], "needs_review")
        .when(c["changed"], "fixed")
        .otherwise("approved")
    )
    return flagged.withColumns({"outcome": outcome, "reasons": reasons}).drop(
        "__validity", "__missing", "__dup", "__id_rows"
    )


def outcome_counts(flagged: DataFrame) -> DataFrame:
    """Rows per outcome table, plus ``unrouted`` for rows in none, in one pass."""
    unrouted_flag = ~(F.col("in_reject") | F.col("in_redundant") | F.col("in_quarantine") | F.col("in_clean"))
    agg = flagged.agg(
        *[F.count_if(F.col(f"in_{o}")).alias(o) for o in OUTCOMES],
        F.count_if(unrouted_flag).alias("unrouted"),
    )
    names = OUTCOMES + ["unrouted"]
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("row_count")) for o in names])
    return agg.select(F.inline(rows))


LOCAL_REASONS = ["null_geometry", "invalid_geometry", "zero_length_line", "redundant_status", "null_status", "unknown_status", "changed"]


def local_reasons(
    df: DataFrame,
    type_column: str = "asset_type",
    status: str = "status",
    geom: str = "geom",
    mapping: Mapping[str, str] = STATUS_MAP,
    allowed: Iterable[str] = ALLOWED_STATUSES,
    redundant: Iterable[str] = REDUNDANT_STATUSES,
) -> DataFrame:
    """The reasons that depend on the row alone, as boolean columns ``r_<reason>``.

    Missing parents and repeated ids depend on other rows; a stream keeps
    those as state and calls :func:`outcome_of` once they are known.
    """
    validated = with_validity(df, geom, "__validity")
    cols = reason_columns(
        validated, F.col("__validity"), F.lit(False), F.lit(False), type_column=type_column, status=status,
        geom=geom, mapping=mapping, allowed=allowed, redundant=redundant,
    )
    return validated.withColumns({f"r_{k}": F.coalesce(cols[k], F.lit(False)) for k in LOCAL_REASONS}).drop("__validity")


def outcome_of(missing_parent: Column, duplicate_id: Column) -> Column:
    """The outcome from ``r_<reason>`` columns and the two cross-row reasons."""
    c = {k: F.col(f"r_{k}") for k in LOCAL_REASONS}
    return (
        F.when(c["null_geometry"] | c["invalid_geometry"] | c["zero_length_line"], "rejected")
        .when(c["redundant_status"], "redundant")
        .when(c["null_status"] | c["unknown_status"] | missing_parent, "quarantined")
        .when(duplicate_id, "needs_review")
        .when(c["changed"], "fixed")
        .otherwise("approved")
    )
