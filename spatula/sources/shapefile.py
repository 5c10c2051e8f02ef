"""Shapefile datasets (``.shp`` with ``.shx`` and ``.dbf``) as a Spark data source.

The index file gives every record's offset, so planning only counts index
entries and each task reads one record range of one dataset: geometries from
the ``.shp`` at the indexed offsets and attributes from the fixed-length
``.dbf`` records.  Outer rings (clockwise) start polygons and the
counter-clockwise rings that follow are their holes.  The SRID comes from the
``.prj`` text when it names WGS 84, Web Mercator or a WGS 84 UTM zone, or from
the ``srid`` option.

    spark.read.format("shapefile").load("/data/parcels/*.shp")
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spatula.schema import LINE, POINT, POLYGON
from spatula.session import share_package_path
from spatula.sources.files import expand, feature_schema

NULL, POINT_T, POLYLINE, POLYGON_T, MULTIPOINT = 0, 1, 3, 5, 8


def _sidecar(shp: str, ext: str) -> str | None:
    base = shp[:-4]
    for e in (ext, ext.upper()):
        if os.path.exists(base + e):
            return base + e
    return None


def srid_from_prj(text: str | None) -> int | None:
    if not text:
        return None
    t = text.upper()
    utm = re.search(r"UTM[_ ]ZONE[_ ](\d+)([NS])", t)
    if utm and "WGS" in t:
        return (32600 if utm.group(2) == "N" else 32700) + int(utm.group(1))
    if "MERCATOR_AUXILIARY_SPHERE" in t or "PSEUDO-MERCATOR" in t or "PSEUDO_MERCATOR" in t:
        return 3857
    if t.startswith("GEOGCS") and "WGS" in t and "84" in t:
        return 4326
    return None


def dbf_fields(path: str) -> tuple[int, int, int, list[tuple[str, str, int, int, int]]]:
    """``(records, header length, record length, [(name, type, offset, length, decimals)])``."""
    with open(path, "rb") as f:
        head = f.read(32)
        count, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields, offset = [], 1
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00")[0].decode("ascii", "replace")
            ftype = chr(d[11])
            length, decimals = d[16], d[17]
            fields.append((name, ftype, offset, length, decimals))
            offset += length
    return count, header_len, record_len, fields


def _spark_type(ftype: str, decimals: int) -> T.DataType:
    if ftype == "N":
        return T.LongType() if decimals == 0 else T.DoubleType()
    if ftype in ("F", "O"):
        return T.DoubleType()
    if ftype == "L":
        return T.BooleanType()
    return T.StringType()


def _value(raw: bytes, ftype: str, decimals: int, encoding: str):
    text = raw.decode(encoding, "replace").strip()
    if ftype in ("N", "F", "O"):
        if not text or set(text) <= {"*"}:
            return None
        try:
            return int(text) if ftype == "N" and decimals == 0 else float(text)
        except ValueError:
            return None
    if ftype == "L":
        return None if text in ("", "?") else text.upper() in ("T", "Y")
    return text.rstrip() if text else (None if not raw.strip(b" \x00") else "")


def _ring_area(pts: list[dict]) -> float:
    return 0.5 * sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(pts, pts[1:]))


def decode_shape(data: bytes, srid: int | None) -> dict | None:
    """One ``.shp`` record's content to the geometry struct (as a dict)."""
    (stype,) = struct.unpack_from("<i", data, 0)
    base = stype % 10
    has_z = stype in (11, 13, 15, 18)
    if stype == NULL:
        return None
    if base == POINT_T:
        x, y = struct.unpack_from("<dd", data, 4)
        z = struct.unpack_from("<d", data, 20)[0] if has_z else None
        return {"type": "Point", "srid": srid, "parts": [{"dim": POINT, "paths": [[{"x": x, "y": y, "z": z}]]}]}
    if base == MULTIPOINT:
        (n,) = struct.unpack_from("<i", data, 36)
        xy = struct.unpack_from(f"<{2 * n}d", data, 40)
        zs = struct.unpack_from(f"<{n}d", data, 40 + 16 * n + 16) if has_z else [None] * n
        parts = [{"dim": POINT, "paths": [[{"x": xy[2 * i], "y": xy[2 * i + 1], "z": zs[i]}]]} for i in range(n)]
        return {"type": "MultiPoint", "srid": srid, "parts": parts}
    nparts, npoints = struct.unpack_from("<ii", data, 36)
    starts = list(struct.unpack_from(f"<{nparts}i", data, 44)) + [npoints]
    pos = 44 + 4 * nparts
    xy = struct.unpack_from(f"<{2 * npoints}d", data, pos)
    zs = struct.unpack_from(f"<{npoints}d", data, pos + 16 * npoints + 16) if has_z else [None] * npoints
    paths = [[{"x": xy[2 * i], "y": xy[2 * i + 1], "z": zs[i]} for i in range(a, b)] for a, b in zip(starts, starts[1:])]
    if base == POLYLINE:
        parts = [{"dim": LINE, "paths": [p]} for p in paths]
        return {"type": "LineString" if len(parts) == 1 else "MultiLineString", "srid": srid, "parts": parts}
    polygons: list[list] = []
    for ring in paths:
        if _ring_area(ring) <= 0 or not polygons:
            polygons.append([ring])
        else:
            polygons[-1].append(ring)
    parts = [{"dim": POLYGON, "paths": p} for p in polygons]
    return {"type": "Polygon" if len(parts) == 1 else "MultiPolygon", "srid": srid, "parts": parts}


class RecordRange(InputPartition):
    def __init__(self, path: str, start: int, stop: int):
        self.path, self.start, self.stop = path, start, stop


class ShapefileDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _files(self) -> list[str]:
        return expand(self.options.get("path", self.options.get("paths", "")), ".shp")

    def schema(self):
        files = self._files()
        if not files:
            raise FileNotFoundError("no .shp files")
        dbf = _sidecar(files[0], ".dbf")
        attrs = []
        if dbf:
            attrs = [(n, _spark_type(t, d)) for n, t, _, _, d in dbf_fields(dbf)[3]]
        return feature_schema(attrs)

    def reader(self, schema):
        return ShapefileReader(self.options, schema, self._files())


def record_index(shp: str, shx: str | None = None, start: int = 0, stop: int | None = None) -> bytes:
    """Offset and length of the records from ``start`` to ``stop``, from the index file or, without one, from the record headers."""
    if shx:
        with open(shx, "rb") as f:
            f.seek(100 + 8 * start)
            return f.read() if stop is None else f.read(8 * (stop - start))
    index, size = [], os.path.getsize(shp)
    with open(shp, "rb") as f:
        at = 100
        while at + 8 <= size:
            f.seek(at)
            _, length = struct.unpack(">ii", f.read(8))
            index.append(struct.pack(">ii", at // 2, length))
            at += 8 + 2 * length
    return b"".join(index[start:stop])


class ShapefileReader(DataSourceReader):
    def __init__(self, options, schema, files):
        self.options, self.schema, self.files = options, schema, files
        self.per_task = int(options.get("recordsPerPartition", "100000"))

    def partitions(self):
        out = []
        for shp in self.files:
            shx = _sidecar(shp, ".shx")
            n = (os.path.getsize(shx) - 100) // 8 if shx else len(record_index(shp)) // 8
            out += [RecordRange(shp, s, min(n, s + self.per_task)) for s in range(0, n, self.per_task)]
        return out or [RecordRange("", 0, 0)]

    def read(self, partition):
        if not partition.path:
            return
        shp, shx, dbf = partition.path, _sidecar(partition.path, ".shx"), _sidecar(partition.path, ".dbf")
        prj, cpg = _sidecar(shp, ".prj"), _sidecar(shp, ".cpg")
        srid = int(self.options["srid"]) if "srid" in self.options else srid_from_prj(open(prj).read() if prj else None)
        encoding = open(cpg).read().strip() if cpg else self.options.get("encoding", "utf-8")
        names = [f.name for f in self.schema.fields if f.name not in ("path", "geom")]
        count = 0
        fields = []
        if dbf:
            count, header_len, record_len, fields = dbf_fields(dbf)
        by_name = {f[0]: f for f in fields}
        with open(shp, "rb") as fs, (open(dbf, "rb") if dbf else open(os.devnull, "rb")) as fd:
            index = record_index(shp, shx, partition.start, partition.stop)
            for k in range(partition.stop - partition.start):
                offset, length = struct.unpack_from(">ii", index, 8 * k)
                fs.seek(2 * offset + 8)
                geom = decode_shape(fs.read(2 * length), srid)
                values = []
                if dbf and partition.start + k < count:
                    fd.seek(header_len + (partition.start + k) * record_len)
                    rec = fd.read(record_len)
                    for n in names:
                        _, t, off, ln, dec = by_name[n]
                        values.append(_value(rec[off:off + ln], t, dec, encoding))
                else:
                    values = [None] * len(names)
                yield (shp, *values, geom)


def encode_shape(g: dict | None) -> bytes:
    """The geometry struct (as a dict) to one ``.shp`` record's content: shells clockwise, holes counter-clockwise."""
    if g is None or not any(path for p in g.get("parts") or [] for path in p["paths"] or []):
        return struct.pack("<i", NULL)
    parts = [{**p, "paths": [path for path in p["paths"] if path]} for p in g["parts"] if any(p["paths"] or [])]
    dims = {p["dim"] for p in parts}
    if dims == {POINT} and len(parts) == 1:
        v = parts[0]["paths"][0][0]
        return struct.pack("<idd", POINT_T, v["x"], v["y"])
    if dims == {POINT}:
        pts = [p["paths"][0][0] for p in parts]
        xs, ys = [v["x"] for v in pts], [v["y"] for v in pts]
        body = struct.pack("<i4di", MULTIPOINT, min(xs), min(ys), max(xs), max(ys), len(pts))
        return body + b"".join(struct.pack("<dd", v["x"], v["y"]) for v in pts)
    stype = POLYGON_T if POLYGON in dims else POLYLINE
    paths = []
    for p in parts:
        for i, path in enumerate(p["paths"]):
            if p["dim"] == POLYGON:
                area = _ring_area(path)
                want_cw = i == 0
                if (area > 0) == want_cw:
                    path = list(reversed(path))
            paths.append(path)
    pts = [v for p in paths for v in p]
    xs, ys = [v["x"] for v in pts], [v["y"] for v in pts]
    starts, acc = [], 0
    for p in paths:
        starts.append(acc)
        acc += len(p)
    body = struct.pack("<i4dii", stype, min(xs), min(ys), max(xs), max(ys), len(paths), len(pts))
    return body + struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<dd", v["x"], v["y"]) for v in pts)


def write_shapefile(base: str, rows: Iterable[dict], attributes: list[tuple[str, str, int, int]], prj: str | None = None) -> None:
    """Write ``base.shp/.shx/.dbf`` (and ``.prj``, ``.cpg``) for point, line and polygon rows.

    ``attributes`` are ``(name, dbf type, length, decimals)``.  Rings are
    written clockwise for shells and counter-clockwise for holes.  Rows are written
    as they come, never held together; the headers get their lengths at the end.
    """
    def header(length_words: int, shape_type: int) -> bytes:
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i8d", 1000, shape_type, 0, 0, 0, 0, 0, 0, 0, 0)

    def table_header(count: int) -> bytes:
        return struct.pack("<B3BIHH20x", 3, 124, 1, 1, count, 32 + 32 * len(attributes) + 1, 1 + sum(a[2] for a in attributes))

    count, offset, shape_type = 0, 50, NULL
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx, open(base + ".dbf", "wb") as dbf:
        shp.write(header(0, NULL))
        shx.write(header(0, NULL))
        dbf.write(table_header(0))
        for name, ftype, length, dec in attributes:
            dbf.write(name.encode("ascii")[:11].ljust(11, b"\x00") + ftype.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14)
        dbf.write(b"\x0D")
        for r in rows:
            rec = encode_shape(r.get("geom"))
            count += 1
            shape_type = shape_type or struct.unpack_from("<i", rec)[0]
            shp.write(struct.pack(">ii", count, len(rec) // 2) + rec)
            shx.write(struct.pack(">ii", offset, len(rec) // 2))
            offset += 4 + len(rec) // 2
            dbf.write(b" ")
            for name, ftype, length, dec in attributes:
                v = r.get(name)
                if v is None:
                    text = b" " * length
                elif ftype == "N":
                    text = (f"{v:.{dec}f}" if dec else str(int(v))).encode().rjust(length)[:length]
                else:
                    text = str(v).encode("utf-8")[:length].ljust(length)
                dbf.write(text)
        dbf.write(b"\x1A")
        for f, head in ((shp, header(offset, shape_type)), (shx, header(50 + 4 * count, shape_type)), (dbf, table_header(count))):
            f.seek(0)
            f.write(head)
    with open(base + ".cpg", "w") as f:
        f.write("UTF-8")
    if prj:
        with open(base + ".prj", "w") as f:
            f.write(prj)


def read_shapefiles(spark, paths: str, srid: int | None = None, records_per_partition: int = 100000):
    """Read shapefile datasets into the feature table."""
    share_package_path(spark)
    spark.dataSource.register(ShapefileDataSource)
    reader = spark.read.format("shapefile").option("recordsPerPartition", str(records_per_partition))
    if srid is not None:
        reader = reader.option("srid", str(srid))
    return reader.load(paths)
