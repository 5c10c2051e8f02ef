"""GeoPackage layers as a Spark data source.

A GeoPackage is an SQLite file; a layer is a table whose geometry column
holds GeoPackage binary (a short header with the SRID and an optional
envelope, then standard WKB).  Planning reads only each file's catalog and
``fid`` range; every task then opens one file and reads one ``fid`` range,
so a large layer is split across many tasks.  Files must sit on a file
system every executor can open (SQLite needs a file path).

    spark.read.format("geopackage").option("layer", "parcels").load("/data/*.gpkg")
"""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterable

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spatula.functions import wkb as wkb_codec
from spatula.session import share_package_path
from spatula.sources.files import expand, feature_schema

ENVELOPE_DOUBLES = {0: 0, 1: 4, 2: 6, 3: 6, 4: 8}
SQLITE_TYPES = {"INTEGER": T.LongType(), "INT": T.LongType(), "MEDIUMINT": T.LongType(), "SMALLINT": T.LongType(),
                "TINYINT": T.LongType(), "BOOLEAN": T.BooleanType(), "REAL": T.DoubleType(), "DOUBLE": T.DoubleType(),
                "FLOAT": T.DoubleType(), "TEXT": T.StringType(), "BLOB": T.BinaryType(), "DATE": T.StringType(),
                "DATETIME": T.StringType()}


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def layer_info(con: sqlite3.Connection, layer: str | None) -> tuple[str, str, int | None]:
    """``(table, geometry column, srs id)`` of a feature layer (the first one if unnamed)."""
    rows = con.execute(
        "SELECT c.table_name, g.column_name, g.srs_id FROM gpkg_contents c "
        "JOIN gpkg_geometry_columns g ON g.table_name = c.table_name WHERE c.data_type = 'features' ORDER BY c.table_name"
    ).fetchall()
    for t, col, srs in rows:
        if layer is None or t == layer:
            return t, col, srs
    raise ValueError(f"no feature layer {layer!r}")


def decode_geometry(blob: bytes | None, default_srid: int | None) -> dict | None:
    """GeoPackage binary to the geometry struct (as a dict)."""
    if blob is None:
        return None
    data = bytes(blob)
    if data[:2] != b"GP":
        raise ValueError("not GeoPackage binary")
    flags = data[3]
    order = "<" if flags & 1 else ">"
    (srs,) = struct.unpack_from(order + "i", data, 4)
    offset = 8 + 8 * ENVELOPE_DOUBLES.get((flags >> 1) & 7, 0)
    name, parts = wkb_codec.decode(data[offset:])
    srid = srs if srs and srs > 0 else default_srid
    return {"type": name, "srid": srid, "parts": parts}


def encode_geometry(g: dict | None) -> bytes | None:
    """The geometry struct (as a dict) to GeoPackage binary without an envelope."""
    if g is None:
        return None
    empty = 0 if g.get("parts") else 1
    header = b"GP" + bytes([0, 1 | (empty << 4)]) + struct.pack("<i", g.get("srid") or 0)
    return header + wkb_codec.encode(g)


class FidRange(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        self.path, self.lo, self.hi = path, lo, hi


class GeoPackageDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def _files(self) -> list[str]:
        return expand(self.options.get("path", self.options.get("paths", "")), ".gpkg")

    def schema(self):
        files = self._files()
        if not files:
            raise FileNotFoundError("no .gpkg files")
        con = _connect(files[0])
        try:
            table, geom_col, _ = layer_info(con, self.options.get("layer"))
            cols = con.execute(f'PRAGMA table_info("{table}")').fetchall()
        finally:
            con.close()
        attrs = [(c[1], SQLITE_TYPES.get((c[2] or "TEXT").upper().split("(")[0], T.StringType())) for c in cols if c[1] != geom_col]
        return feature_schema(attrs)

    def reader(self, schema):
        return GeoPackageReader(self.options, schema, self._files())


class GeoPackageReader(DataSourceReader):
    def __init__(self, options, schema, files):
        self.options, self.schema, self.files = options, schema, files
        self.rows_per_task = int(options.get("rowsPerPartition", "100000"))

    def partitions(self):
        out = []
        for path in self.files:
            con = _connect(path)
            try:
                table, _, _ = layer_info(con, self.options.get("layer"))
                lo, hi = con.execute(f'SELECT MIN(rowid), MAX(rowid) FROM "{table}"').fetchone()
            finally:
                con.close()
            if lo is None:
                continue
            for start in range(lo, hi + 1, self.rows_per_task):
                out.append(FidRange(path, start, min(hi, start + self.rows_per_task - 1)))
        return out or [FidRange("", 1, 0)]

    def read(self, partition):
        if not partition.path:
            return
        con = _connect(partition.path)
        try:
            table, geom_col, srs = layer_info(con, self.options.get("layer"))
            names = [f.name for f in self.schema.fields if f.name not in ("path", "geom")]
            select = ", ".join([f'"{n}"' for n in names] + [f'"{geom_col}"'])
            cur = con.execute(
                f'SELECT {select} FROM "{table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid', (partition.lo, partition.hi)
            )
            for row in cur:
                try:
                    geom = decode_geometry(row[-1], srs if srs and srs > 0 else None)
                except (ValueError, struct.error):
                    geom = None
                yield (partition.path, *row[:-1], geom)
        finally:
            con.close()


def write_layer(path: str, layer: str, rows: Iterable[dict], attributes: list[tuple[str, str]], srid: int = 4326) -> None:
    """Write one GeoPackage file with one feature layer (used to export features); rows are written as they come."""
    con = sqlite3.connect(path)
    try:
        con.execute("CREATE TABLE gpkg_contents (table_name TEXT PRIMARY KEY, data_type TEXT, identifier TEXT, srs_id INTEGER)")
        con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, geometry_type_name TEXT, srs_id INTEGER, z TINYINT, m TINYINT)")
        con.execute("INSERT INTO gpkg_contents VALUES (?, 'features', ?, ?)", (layer, layer, srid))
        con.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 'GEOMETRY', ?, 0, 0)", (layer, srid))
        cols = ", ".join(f'"{n}" {t}' for n, t in attributes)
        con.execute(f'CREATE TABLE "{layer}" (fid INTEGER PRIMARY KEY AUTOINCREMENT, {cols}, geom BLOB)')
        names = [n for n, _ in attributes]
        marks = ", ".join("?" for _ in range(len(names) + 1))
        con.executemany(
            f'INSERT INTO "{layer}" ({", ".join(chr(34) + n + chr(34) for n in names)}, geom) VALUES ({marks})',
            (tuple(r.get(n) for n in names) + (encode_geometry(r.get("geom")),) for r in rows),
        )
        con.commit()
    finally:
        con.close()


def read_geopackage(spark, paths: str, layer: str | None = None, rows_per_partition: int = 100000):
    """Read one layer of GeoPackage files into the feature table."""
    share_package_path(spark)
    spark.dataSource.register(GeoPackageDataSource)
    reader = spark.read.format("geopackage").option("rowsPerPartition", str(rows_per_partition))
    if layer:
        reader = reader.option("layer", layer)
    return reader.load(paths)
