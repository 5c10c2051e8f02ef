"""Spatial database tables over JDBC: partitioned reads and a staged MERGE.

Reads select the geometry as WKB plus its SRID in the database, split the
table into ``partitions`` id ranges (one JDBC query per task), and decode the
WKB on the executors.  Exports write the stage with ``DataFrame.write.jdbc``
and then run one MERGE statement in the database, so the target is changed in
one transaction there.  These functions need a live database and its JDBC
driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.functions import wkb

# How each dialect exposes a geometry as WKB and its SRID, and quotes names.
DIALECTS = {
    "postgis": {"wkb": "ST_AsBinary({g})", "srid": "ST_SRID({g})", "default_schema": "public", "upper": False},
    "oracle": {"wkb": "SDO_UTIL.TO_WKBGEOMETRY({g})", "srid": "t.{g}.SDO_SRID", "default_schema": "GIS", "upper": True},
}


def _qualified(table: str, dialect: str) -> str:
    d = DIALECTS[dialect]
    name = table if "." in table else f"{d['default_schema']}.{table}"
    return name.upper() if d["upper"] else name


def read_spatial_table(
    spark: SparkSession,
    url: str,
    table: str,
    geometry_column: str = "geom",
    id_column: str | None = None,
    dialect: str = "postgis",
    partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The table with its geometry decoded into the geometry struct.

    With an ``id_column`` the read is split into ``partitions`` id ranges
    (bounds found with one small query); otherwise it runs as one task.
    """
    d = DIALECTS[dialect]
    g = geometry_column.upper() if d["upper"] else geometry_column
    name = _qualified(table, dialect)
    query = (
        f"(SELECT t.*, {d['wkb'].format(g=g)} AS spatula_wkb, {d['srid'].format(g=g)} AS spatula_srid "
        f"FROM {name} t) q"
    )
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query).options(**props)
    if id_column:
        bounds = (
            spark.read.format("jdbc").option("url", url).options(**props)
            .option("dbtable", f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {name}) b")
            .load().first()
        )
        if bounds and bounds[0] is not None:
            reader = (
                reader.option("partitionColumn", id_column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", str(partitions))
            )
    raw = reader.load()
    srid = F.when(F.col("spatula_srid") > 0, F.col("spatula_srid").cast("int"))
    return (
        raw.drop(g)
        .withColumn("__p", wkb.parse(F.col("spatula_wkb"), srid))
        .withColumn(geometry_column, F.col("__p.geom"))
        .withColumn(f"{geometry_column}_error", F.col("__p.error"))
        .drop("__p", "spatula_wkb", "spatula_srid")
    )


def merge_statement(target: str, stage: str, keys: Iterable[str], columns: Iterable[str], dialect: str = "postgis") -> str:
    """A MERGE that updates matched non-key columns and inserts the rest; nothing is deleted.

    When every column is a key the statement only inserts.
    """
    keys, columns = list(keys), list(columns)
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = [c for c in columns if c not in keys]
    cols = keys + updates
    insert = f"INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    update = f"WHEN MATCHED THEN UPDATE SET {', '.join(f't.{c} = s.{c}' for c in updates)} " if updates else ""
    return f"MERGE INTO {_qualified(target, dialect)} t USING {_qualified(stage, dialect)} s ON ({on}) {update}WHEN NOT MATCHED THEN {insert}"


def export_stage(
    spark: SparkSession,
    stage: DataFrame,
    url: str,
    stage_table: str,
    target_table: str,
    keys: Iterable[str],
    geometry_column: str | None = "geom",
    dialect: str = "postgis",
    properties: Mapping[str, str] | None = None,
) -> str:
    """Overwrite the stage table in the database, then run one MERGE into the target.

    Geometries are written as WKB.  Returns the statement that was run.
    """
    props = dict(properties or {})
    out = stage
    if geometry_column and geometry_column in stage.columns:
        out = stage.withColumn(geometry_column, wkb.to_wkb(F.col(geometry_column)))
    out.write.mode("overwrite").jdbc(url, _qualified(stage_table, dialect), properties=props)
    statement = merge_statement(target_table, stage_table, keys, out.columns, dialect)
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        conn.createStatement().executeUpdate(statement)
        conn.commit()
    finally:
        conn.close()
    return statement
