"""Shared pieces of the file-format readers: file listing, type mapping, registration."""

from __future__ import annotations

import glob
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from spatula.schema import GEOM


def expand(paths: str, suffix: str) -> list[str]:
    """Comma-separated files, folders or globs to a sorted list of ``suffix`` files, in either case."""
    out: list[str] = []
    for p in [x.strip() for x in paths.split(",") if x.strip()]:
        p = p[len("file:"):] if p.startswith("file:") else p
        if os.path.isdir(p):
            p = os.path.join(glob.escape(p), "**", "*")
        out += [f for f in glob.glob(p, recursive=True) if f.lower().endswith(suffix)]
    return sorted(set(out))


def feature_schema(attributes: list[tuple[str, T.DataType]]) -> T.StructType:
    """``path``, the attribute columns, then ``geom``."""
    fields = [T.StructField("path", T.StringType())]
    fields += [T.StructField(n, t) for n, t in attributes]
    fields.append(T.StructField("geom", GEOM))
    return T.StructType(fields)


def register_all(spark: SparkSession) -> None:
    """Register the GeoPackage, shapefile and FlatGeobuf data sources with the session."""
    from spatula.sources.flatgeobuf import FlatGeobufDataSource
    from spatula.sources.geopackage import GeoPackageDataSource
    from spatula.sources.shapefile import ShapefileDataSource

    for source in (GeoPackageDataSource, ShapefileDataSource, FlatGeobufDataSource):
        spark.dataSource.register(source)
