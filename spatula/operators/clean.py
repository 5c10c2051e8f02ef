"""Cleaning operators: trimming, category mapping, empty geometry, rings, field maps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spatula.functions import geometry as G
from spatula.functions import text


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None, spaces_only: bool = False) -> DataFrame:
    """Strip white space at both ends of ``columns`` (every string column if None).

    Null stays null and an all-blank value becomes ''; values are not cast.
    Absent columns are skipped.
    """
    present = set(df.columns)
    cols = string_columns(df) if columns is None else [c for c in columns if c in present]
    if not cols:
        return df
    return df.withColumns({c: text.trim_ws(c, spaces_only) for c in cols})


def normalize_category(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace aliases in ``column`` by canonical values; misses keep their value."""
    if column not in df.columns:
        return df
    return df.withColumn(column, text.normalize_category(column, mapping))


def drop_empty_geometry(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Keep rows whose geometry has at least one vertex (even a non-finite one)."""
    return df.filter(F.col(geom).isNotNull() & ~G.is_empty(geom))


def empty_geometry_counts(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row: ``missing`` (null geometry) and ``empty`` (no vertex) counts."""
    return df.agg(
        F.count_if(F.col(geom).isNull()).alias("missing"),
        F.count_if(F.coalesce(G.is_empty(geom), F.lit(False))).alias("empty"),
    )


def close_rings(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Append the first vertex to every open ring of Polygon and MultiPolygon rows."""
    return df.withColumn(geom, G.close_rings(geom))


def map_fields(df: DataFrame, columns: Iterable[str], field_map: Mapping[str, str] | None = None) -> DataFrame:
    """Select target ``columns``; ``field_map`` maps target to source, others map to themselves."""
    field_map = dict(field_map or {})
    return df.select([F.col(field_map.get(c, c)).alias(c) for c in columns])


def points_from_lon_lat(df: DataFrame, lon: str, lat: str, out: str = "geom", srid: int = 4326) -> DataFrame:
    """Add a Point geometry built from two coordinate columns."""
    return df.withColumn(out, G.point(lon, lat, srid))


def changed(before: Column, after: Column) -> Column:
    """True where a cleaning step changed a value (null-safe)."""
    return ~before.eqNullSafe(after)
