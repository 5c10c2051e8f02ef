"""Shared column types.

A geometry is stored as a plain struct so that it round-trips through Parquet
and can hold the broken input a cleansing run must report (open rings,
non-numeric coordinates):

    geom: struct<type: string,        GeoJSON type name
                 srid: int,           null or 0 = unknown
                 parts: array<struct<
                   dim: tinyint,      0 point, 1 line, 2 polygon
                   paths: array<array<struct<x, y, z: double>>>>>>

A polygon part's first path is its shell, later paths are holes.  Collections
are flattened into parts.  ``z`` is carried but ignored by every test.
"""

from pyspark.sql import types as T

VERTEX = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)
PART = T.StructType(
    [
        T.StructField("dim", T.ByteType()),
        T.StructField("paths", T.ArrayType(T.ArrayType(VERTEX))),
    ]
)
GEOM = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(PART)),
    ]
)
GEOM_DDL = GEOM.simpleString()

# Part dimensions.
POINT, LINE, POLYGON = 0, 1, 2

# The audit table written by every run.
AUDIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("affected_count", T.LongType()),
        T.StructField("details", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
