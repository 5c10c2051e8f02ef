"""GeoPackage, shapefile and FlatGeobuf data sources read what was written, in several tasks."""

import os
import weakref

import pytest

from spatula.sources import files, flatgeobuf, geopackage, shapefile


def _pt(x, y):
    return {"x": float(x), "y": float(y), "z": None}


ROWS = [
    {"name": "a", "n": 1, "geom": {"type": "Polygon", "srid": 4326, "parts": [{"dim": 2, "paths": [[_pt(0, 0), _pt(1, 0), _pt(1, 1), _pt(0, 0)]]}]}},
    {"name": "bé", "n": None, "geom": {"type": "Point", "srid": 4326, "parts": [{"dim": 0, "paths": [[_pt(2, 3)]]}]}},
    {"name": None, "n": 3, "geom": None},
    {"name": "d", "n": 4, "geom": {"type": "MultiLineString", "srid": 4326, "parts": [
        {"dim": 1, "paths": [[_pt(0, 0), _pt(1, 1)]]}, {"dim": 1, "paths": [[_pt(5, 5), _pt(6, 6)]]}]}},
] * 3


def _simplify(r):
    g = r["geom"]
    pts = None if g is None else sorted((v["x"], v["y"]) for p in g["parts"] for path in p["paths"] for v in path)
    return (r["name"], r["n"], None if g is None else g["type"], pts)


@pytest.mark.parametrize("fmt", ["gpkg", "fgb", "shp"])
def test_round_trip(spark, tmp_path, fmt):
    folder = str(tmp_path)
    rows = ROWS if fmt != "shp" else [r for r in ROWS if r["geom"] is None or r["geom"]["type"] != "Point"]
    if fmt == "gpkg":
        for i in range(2):
            geopackage.write_layer(os.path.join(folder, f"p{i}.gpkg"), "parcels", rows, [("name", "TEXT"), ("n", "INTEGER")])
        df = geopackage.read_geopackage(spark, folder, "parcels", rows_per_partition=5)
    elif fmt == "fgb":
        for i in range(2):
            flatgeobuf.write_flatgeobuf(os.path.join(folder, f"p{i}.fgb"), rows, [("name", 11), ("n", 7)])
        df = flatgeobuf.read_flatgeobuf(spark, folder, features_per_partition=5)
    else:
        for i in range(2):
            shapefile.write_shapefile(os.path.join(folder, f"p{i}"), rows, [("name", "C", 20, 0), ("n", "N", 10, 0)])
        df = shapefile.read_shapefiles(spark, folder, srid=4326, records_per_partition=5)
    assert df.rdd.getNumPartitions() >= 4
    got = sorted((_simplify(r.asDict(recursive=True)) for r in df.collect()), key=repr)
    want = sorted((_simplify(r) for r in rows * 2), key=repr)
    assert got == want


def test_records_are_found_without_an_index_and_endings_in_either_case(tmp_path):
    base = str(tmp_path / "plots")
    rows = [r for r in ROWS if r["geom"] is None or r["geom"]["type"] != "Point"]
    shapefile.write_shapefile(base, rows, [("name", "C", 20, 0)])
    assert shapefile.record_index(base + ".shp") == shapefile.record_index(base + ".shp", base + ".shx")
    (tmp_path / "OLD.SHP").write_bytes((tmp_path / "plots.shp").read_bytes())
    assert files.expand(str(tmp_path), ".shp") == [str(tmp_path / "OLD.SHP"), base + ".shp"]


class Row(dict):
    """A row that can be watched by a weak reference."""


WRITERS = {
    "fgb": lambda path, rows: flatgeobuf.write_flatgeobuf(path, rows, [("name", 11), ("n", 7)]),
    "shp": lambda path, rows: shapefile.write_shapefile(path, rows, [("name", "C", 20, 0), ("n", "N", 10, 0)]),
    "gpkg": lambda path, rows: geopackage.write_layer(path, "parcels", rows, [("name", "TEXT"), ("n", "INTEGER")]),
}


@pytest.mark.parametrize("fmt", WRITERS)
def test_rows_are_written_as_they_come(tmp_path, fmt):
    alive, most = weakref.WeakValueDictionary(), 0

    def rows():
        nonlocal most
        for i in range(500):
            row = Row(ROWS[0])
            alive[i] = row
            most = max(most, len(alive))
            yield row

    WRITERS[fmt](str(tmp_path / "written"), rows())
    assert len(list(tmp_path.iterdir())) > 0 and most <= 3
