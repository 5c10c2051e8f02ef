"""Uploaded GeoJSON files: parsing, the sample file's issues and rules, quick clean."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from spatula.plans import landing

# Made up for the test: a survey of garden plots.  The first ring is open, a track runs
# past the north pole, one plot has no outline, and two plots share an id.
SAMPLE = {
    "type": "FeatureCollection",
    "name": "garden plots",
    "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}},
    "features": [
        {"type": "Feature", "properties": {"parcel_id": "K7", "owner_name": " Noor", "land_use": "park"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[7, 47], [7.5, 47], [7.5, 47.5], [7, 47.25]]], [[[8, 46], [9, 46], [8, 45], [8, 46]]]]}},
        {"type": "Feature", "properties": {"parcel_id": "K8", "owner_name": "Imre", "land_use": "COMM"},
         "geometry": {"type": "LineString", "coordinates": [[6, 80], [6, 95]]}},
        {"type": "Feature", "properties": {"parcel_id": "K8", "owner_name": "Sol ", "land_use": "agricultural"}, "geometry": None},
        {"type": "Feature", "properties": {"parcel_id": "K9", "owner_name": "Tam", "land_use": "residential use"},
         "geometry": {"type": "Polygon", "coordinates": [[[10, 50], [11, 50], [11, 51], [10, 50]]]}},
    ],
}


def files_df(spark, docs):
    rows = [(path, datetime(2024, 1, 1, 0, 0, i), len(text.encode()), text) for i, (path, text) in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, content string")


def test_geojson_write_read_round_trip(spark, sf01, tmp_path):
    cleaned = landing.quick_clean_features(spark, sf01)
    path = str(tmp_path / "out.geojson")
    landing.write_features(cleaned, path)
    back = landing.read_feature_lines(spark, path)
    cols = ["parcel_id", "owner_name", "land_use", "geom"]
    a = cleaned.select(*cols).withColumn("geom", F.col("geom").withField("srid", F.lit(None).cast("int")))
    assert a.exceptAll(back.select(*cols)).count() == 0 and back.count() == a.count()


def test_files_without_features_still_count_for_crs(spark):
    # Made up for the test: an empty collection without a CRS, one with a
    # foreign CRS and no features, and the sample (CRS84) beside them.
    empty = {"type": "FeatureCollection", "features": []}
    foreign = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "EPSG:27700"}}, "features": []}
    files = files_df(spark, [("a/empty.geojson", json.dumps(empty)), ("a/foreign.json", json.dumps(foreign)),
                             ("a/sample.geojson", json.dumps(SAMPLE))])
    issues = {r.issue: r.affected_count for r in landing.issues_of(files).collect()}
    assert issues["crs_missing"] == 1
    assert issues["crs_differs"] == 1
    assert issues["missing_geometry"] == 1


def test_cleaned_geojson_round_trip(spark, odd, tmp_path):
    written = landing.write_cleaned_geojson(spark, odd, str(tmp_path / "out"))
    direct = landing.write_cleaned_geojson(spark, odd, enabled=False)
    assert written.count() == direct.count() > 0
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    back = landing.read_feature_lines(spark, str(tmp_path / "out" / "cleaned.geojson")).select("geom")
    cleaned = landing.quick_clean_features(spark, odd).select("geom")
    # Coordinates survive the text form exactly; the SRID is not written.
    strip = F.col("geom").withField("srid", F.lit(None).cast("int"))
    assert back.select(strip.alias("g")).exceptAll(cleaned.select(strip.alias("g"))).count() == 0
