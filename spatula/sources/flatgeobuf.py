"""FlatGeobuf files as a Spark data source.

A file is a magic number, a size-prefixed header (columns, geometry type,
CRS, feature count), an optional packed Hilbert R-tree and size-prefixed
features.  Planning finds feature byte offsets (from the tree's leaf items
when there is an index, else by stepping over the size prefixes) and cuts
each file into ranges of ``featuresPerPartition`` features, so one file can
be read by several tasks.

    spark.read.format("flatgeobuf").load("/data/*.fgb")
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

from flatbuffers import builder as fbb
from flatbuffers import number_types as N
from flatbuffers.table import Table
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spatula.schema import LINE, POINT, POLYGON
from spatula.session import share_package_path
from spatula.sources.files import expand, feature_schema

MAGIC = b"fgb\x03fgb\x00"
TYPES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon", 7: "GeometryCollection"}
CODES = {v: k for k, v in TYPES.items()}
# Column types: code -> (struct format or None for length-prefixed, Spark type).
COLUMN_TYPES = {
    0: ("b", T.LongType()), 1: ("B", T.LongType()), 2: ("?", T.BooleanType()), 3: ("h", T.LongType()),
    4: ("H", T.LongType()), 5: ("i", T.LongType()), 6: ("I", T.LongType()), 7: ("q", T.LongType()),
    8: ("Q", T.LongType()), 9: ("f", T.DoubleType()), 10: ("d", T.DoubleType()), 11: (None, T.StringType()),
    12: (None, T.StringType()), 13: (None, T.StringType()), 14: (None, T.BinaryType()),
}
NODE_ITEM = 40


class _T:
    """Field access on a flatbuffer table without generated code."""

    def __init__(self, buf: bytes, pos: int):
        self.t = Table(bytearray(buf) if not isinstance(buf, bytearray) else buf, pos)

    def _off(self, field: int) -> int:
        return self.t.Offset(4 + 2 * field)

    def scalar(self, field: int, flags, default=0):
        o = self._off(field)
        return self.t.Get(flags, o + self.t.Pos) if o else default

    def string(self, field: int) -> str | None:
        o = self._off(field)
        return self.t.String(o + self.t.Pos).decode("utf-8") if o else None

    def vector(self, field: int, fmt: str) -> tuple:
        o = self._off(field)
        if not o:
            return ()
        n = self.t.VectorLen(o)
        start = self.t.Vector(o)
        return struct.unpack_from(f"<{n}{fmt}", self.t.Bytes, start)

    def tables(self, field: int) -> list["_T"]:
        o = self._off(field)
        if not o:
            return []
        n = self.t.VectorLen(o)
        start = self.t.Vector(o)
        out = []
        for i in range(n):
            p = start + 4 * i
            out.append(_T(self.t.Bytes, self.t.Indirect(p)))
        return out

    def table(self, field: int) -> "_T | None":
        o = self._off(field)
        return _T(self.t.Bytes, self.t.Indirect(o + self.t.Pos)) if o else None

    def bytes_(self, field: int) -> bytes:
        o = self._off(field)
        if not o:
            return b""
        start = self.t.Vector(o)
        return bytes(self.t.Bytes[start:start + self.t.VectorLen(o)])


def read_header(data: bytes) -> tuple[dict, int]:
    """Header fields and the offset where the index (or the features) start."""
    if data[:8] != MAGIC:
        raise ValueError("not a FlatGeobuf file")
    (size,) = struct.unpack_from("<I", data, 8)
    buf = bytearray(data[12:12 + size])
    root = _T(buf, struct.unpack_from("<I", buf, 0)[0])
    cols = [(c.string(0), c.scalar(1, N.Uint8Flags)) for c in root.tables(7)]
    crs = root.table(10)
    header = {
        "geometry_type": root.scalar(2, N.Uint8Flags),
        "has_z": bool(root.scalar(3, N.BoolFlags, False)),
        "columns": cols,
        "features_count": root.scalar(8, N.Uint64Flags),
        "index_node_size": root.scalar(9, N.Uint16Flags, 16),
        "srid": crs.scalar(1, N.Int32Flags) if crs is not None else None,
    }
    return header, 12 + size


def index_size(count: int, node_size: int) -> int:
    if node_size < 2 or count == 0:
        return 0
    n, total = count, count
    while n > 1:
        n = -(-n // node_size)
        total += n
    return total * NODE_ITEM


def _geometry(g: _T, gtype: int, has_z: bool) -> list[dict]:
    gtype = g.scalar(6, N.Uint8Flags) or gtype
    xy = g.vector(1, "d")
    zs = g.vector(2, "d") if has_z else ()
    ends = g.vector(0, "I")
    pts = [{"x": xy[2 * i], "y": xy[2 * i + 1], "z": zs[i] if zs else None} for i in range(len(xy) // 2)]

    def split(points):
        if not ends:
            return [points] if points else []
        out, a = [], 0
        for e in ends:
            out.append(points[a:e])
            a = e
        return out

    if gtype == 1:
        return [{"dim": POINT, "paths": [pts]}] if pts else []
    if gtype == 4:
        return [{"dim": POINT, "paths": [[p]]} for p in pts]
    if gtype == 2:
        return [{"dim": LINE, "paths": [pts]}] if pts else []
    if gtype == 5:
        return [{"dim": LINE, "paths": [p]} for p in split(pts)]
    if gtype == 3:
        rings = split(pts)
        return [{"dim": POLYGON, "paths": rings}] if rings else []
    parts = []
    for sub in g.tables(7):
        parts += _geometry(sub, 3 if gtype == 6 else 0, has_z)
    return parts


def decode_feature(buf: bytes, header: dict) -> tuple[dict | None, dict]:
    f = _T(bytearray(buf), struct.unpack_from("<I", buf, 0)[0])
    g = f.table(0)
    geom = None
    if g is not None:
        gtype = g.scalar(6, N.Uint8Flags) or header["geometry_type"]
        geom = {"type": TYPES.get(gtype, "GeometryCollection"), "srid": header["srid"], "parts": _geometry(g, gtype, header["has_z"])}
    props, raw, pos = {}, f.bytes_(1), 0
    while pos < len(raw):
        (col,) = struct.unpack_from("<H", raw, pos)
        pos += 2
        name, ctype = header["columns"][col]
        fmt = COLUMN_TYPES[ctype][0]
        if fmt is None:
            (n,) = struct.unpack_from("<I", raw, pos)
            value = raw[pos + 4:pos + 4 + n]
            props[name] = value if ctype == 14 else value.decode("utf-8")
            pos += 4 + n
        else:
            (props[name],) = struct.unpack_from("<" + fmt, raw, pos)
            pos += struct.calcsize(fmt)
    return geom, props


class FeatureRange(InputPartition):
    def __init__(self, path: str, offset: int, count: int):
        self.path, self.offset, self.count = path, offset, count


class FlatGeobufDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "flatgeobuf"

    def _files(self) -> list[str]:
        return expand(self.options.get("path", self.options.get("paths", "")), ".fgb")

    def schema(self):
        files = self._files()
        if not files:
            raise FileNotFoundError("no .fgb files")
        with open(files[0], "rb") as f:
            head = f.read(12)
            (size,) = struct.unpack_from("<I", head, 8)
            header, _ = read_header(head + f.read(size))
        return feature_schema([(n, COLUMN_TYPES[t][1]) for n, t in header["columns"]])

    def reader(self, schema):
        return FlatGeobufReader(self.options, schema, self._files())


def feature_offsets(path: str, step: int) -> list[tuple[int, int]]:
    """``(byte offset, count)`` ranges of ``step`` features."""
    with open(path, "rb") as f:
        head = f.read(12)
        (size,) = struct.unpack_from("<I", head, 8)
        header, start = read_header(head + f.read(size))
        count = header["features_count"]
        isize = index_size(count, header["index_node_size"])
        first = start + isize
        offsets = []
        if isize and count:
            f.seek(start + isize - NODE_ITEM * count)
            leaves = f.read(NODE_ITEM * count)
            rel = sorted(struct.unpack_from("<Q", leaves, NODE_ITEM * i + 32)[0] for i in range(0, count))
            offsets = [first + rel[i] for i in range(0, count, step)]
            return [(o, min(step, count - i * step)) for i, o in enumerate(offsets)]
        f.seek(first)
        pos, n, out = first, 0, []
        while True:
            b = f.read(4)
            if len(b) < 4:
                break
            if n % step == 0:
                out.append([pos, 0])
            out[-1][1] += 1
            (fs,) = struct.unpack("<I", b)
            pos += 4 + fs
            f.seek(pos)
            n += 1
        return [tuple(x) for x in out]


class FlatGeobufReader(DataSourceReader):
    def __init__(self, options, schema, files):
        self.options, self.schema, self.files = options, schema, files
        self.step = int(options.get("featuresPerPartition", "100000"))

    def partitions(self):
        out = [FeatureRange(p, o, c) for p in self.files for o, c in feature_offsets(p, self.step)]
        return out or [FeatureRange("", 0, 0)]

    def read(self, partition):
        if not partition.path:
            return
        names = [f.name for f in self.schema.fields if f.name not in ("path", "geom")]
        with open(partition.path, "rb") as f:
            head = f.read(12)
            (size,) = struct.unpack_from("<I", head, 8)
            header, _ = read_header(head + f.read(size))
            f.seek(partition.offset)
            for _ in range(partition.count):
                (fs,) = struct.unpack("<I", f.read(4))
                geom, props = decode_feature(f.read(fs), header)
                yield (partition.path, *[props.get(n) for n in names], geom)


def _vec_doubles(b: fbb.Builder, values) -> int:
    b.StartVector(8, len(values), 8)
    for v in reversed(values):
        b.PrependFloat64(v)
    return b.EndVector()


def _vec_uints(b: fbb.Builder, values) -> int:
    b.StartVector(4, len(values), 4)
    for v in reversed(values):
        b.PrependUint32(v)
    return b.EndVector()


def _vec_bytes(b: fbb.Builder, data: bytes) -> int:
    return b.CreateByteVector(data)


def _vec_tables(b: fbb.Builder, offs) -> int:
    b.StartVector(4, len(offs), 4)
    for o in reversed(offs):
        b.PrependUOffsetTRelative(o)
    return b.EndVector()


def _build_geometry(b: fbb.Builder, parts: list[dict], gtype: int) -> int:
    if gtype in (6, 7):
        subs = []
        for p in parts:
            sub_type = 3 if gtype == 6 else {POINT: 1, LINE: 2, POLYGON: 3}[p["dim"]]
            subs.append(_build_geometry(b, [p], sub_type))
        vec = _vec_tables(b, subs)
        b.StartObject(8)
        b.PrependUint8Slot(6, gtype, 0)
        b.PrependUOffsetTRelativeSlot(7, vec, 0)
        return b.EndObject()
    paths = [path for p in parts for path in p["paths"]]
    pts = [v for path in paths for v in path]
    xy = _vec_doubles(b, [c for v in pts for c in (v["x"], v["y"])])
    ends = None
    if gtype in (3, 5) and len(paths) > 1:
        acc, e = 0, []
        for path in paths:
            acc += len(path)
            e.append(acc)
        ends = _vec_uints(b, e)
    b.StartObject(8)
    if ends is not None:
        b.PrependUOffsetTRelativeSlot(0, ends, 0)
    b.PrependUOffsetTRelativeSlot(1, xy, 0)
    b.PrependUint8Slot(6, gtype, 0)
    return b.EndObject()


def build_header(columns: list[tuple[str, int]], srid: int | None, count: int) -> bytes:
    """A file's size-prefixed header; its length is the same for every ``count`` above 0."""
    b = fbb.Builder(1024)
    col_offs = []
    for name, ctype in columns:
        n = b.CreateString(name)
        b.StartObject(11)
        b.PrependUOffsetTRelativeSlot(0, n, 0)
        b.PrependUint8Slot(1, ctype, 0)
        col_offs.append(b.EndObject())
    cols = _vec_tables(b, col_offs)
    crs = None
    if srid:
        org = b.CreateString("EPSG")
        b.StartObject(6)
        b.PrependUOffsetTRelativeSlot(0, org, 0)
        b.PrependInt32Slot(1, srid, 0)
        crs = b.EndObject()
    name = b.CreateString("features")
    b.StartObject(14)
    b.PrependUOffsetTRelativeSlot(0, name, 0)
    b.PrependUint8Slot(2, 0, 0)
    b.PrependUOffsetTRelativeSlot(7, cols, 0)
    b.PrependUint64Slot(8, count, 0)
    b.PrependUint16Slot(9, 0, 16)
    if crs is not None:
        b.PrependUOffsetTRelativeSlot(10, crs, 0)
    b.Finish(b.EndObject())
    header = bytes(b.Output())
    return struct.pack("<I", len(header)) + header


def build_feature(row: dict, columns: list[tuple[str, int]]) -> bytes:
    """One size-prefixed feature."""
    fb = fbb.Builder(256)
    props = bytearray()
    for i, (cname, ctype) in enumerate(columns):
        v = row.get(cname)
        if v is None:
            continue
        fmt = COLUMN_TYPES[ctype][0]
        props += struct.pack("<H", i)
        if fmt is None:
            data = v if isinstance(v, (bytes, bytearray)) else str(v).encode("utf-8")
            props += struct.pack("<I", len(data)) + data
        else:
            props += struct.pack("<" + fmt, v)
    pvec = _vec_bytes(fb, bytes(props))
    geom = None
    g = row.get("geom")
    if g is not None:
        geom = _build_geometry(fb, g.get("parts") or [], CODES.get(g.get("type"), 7))
    fb.StartObject(3)
    if geom is not None:
        fb.PrependUOffsetTRelativeSlot(0, geom, 0)
    fb.PrependUOffsetTRelativeSlot(1, pvec, 0)
    fb.Finish(fb.EndObject())
    feature = bytes(fb.Output())
    return struct.pack("<I", len(feature)) + feature


def write_flatgeobuf(path: str, rows: Iterable[dict], columns: list[tuple[str, int]], srid: int | None = 4326) -> None:
    """Write rows (attributes and ``geom`` dicts) as a FlatGeobuf file without an index.

    Rows are written as they come, never held together; the header gets their number at the end.
    """
    count = 0
    with open(path, "wb") as f:
        f.write(MAGIC + build_header(columns, srid, 1))
        for row in rows:
            f.write(build_feature(row, columns))
            count += 1
        f.seek(0)
        f.write(MAGIC + build_header(columns, srid, count))
        if not count:
            f.truncate()


def read_flatgeobuf(spark, paths: str, features_per_partition: int = 100000):
    """Read FlatGeobuf files into the feature table."""
    share_package_path(spark)
    spark.dataSource.register(FlatGeobufDataSource)
    return spark.read.format("flatgeobuf").option("featuresPerPartition", str(features_per_partition)).load(paths)
