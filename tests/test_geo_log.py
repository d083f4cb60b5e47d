"""County shapes, point placement, projection, grid cells and log checks."""

import json

from pyspark.sql import functions as F

from crashflow.functions.geo import grid_cell, project
from crashflow.operators import log as logops
from crashflow.operators.geo import county_boxes, county_extent, county_polygons, counts_per_county, locate_points

FEATURES = "objectid bigint, county_name string, county_code string, geometry_type string, coordinates_json string"
LOG = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"

SQUARE_WITH_HOLE = json.dumps([[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]])
ISLANDS = json.dumps([[[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]], [[[20, 20], [21, 20], [21, 21], [20, 20]]]])


def shapes(spark):
    rows = [(1, "Square", "01", "Polygon", SQUARE_WITH_HOLE), (2, "Isles", "02", "MultiPolygon", ISLANDS)]
    return county_polygons(spark.createDataFrame(rows, FEATURES))


def test_polygons_are_four_levels_for_both_geometry_types(spark):
    rows = {r.county_name: r.polygons for r in shapes(spark).collect()}
    assert len(rows["Square"]) == 1 and len(rows["Square"][0]) == 2
    assert len(rows["Isles"]) == 2 and rows["Isles"][1][0][-1] == [20.0, 20.0]


def test_boxes_and_extent(spark):
    boxes = {r.county_name: tuple(r)[1:] for r in county_boxes(shapes(spark)).collect()}
    assert boxes["Square"] == (0.0, 4.0, 0.0, 4.0) and boxes["Isles"] == (10.0, 21.0, 10.0, 21.0)
    assert tuple(county_extent(shapes(spark)).first()) == (0.0, 21.0, 0.0, 21.0)


def test_point_in_square_with_hole(spark):
    pts = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (5.0, 5.0), (0.0, 2.0), (4.0, 2.0), (10.5, 10.5), (None, 1.0)],
                                "longitude double, latitude double")
    got = [r.county_name for r in locate_points(pts, shapes(spark)).collect()]
    assert got == ["Square", None, None, "Square", None, "Isles", None]


def test_located_rows_keep_repeats_and_shuffle_path_agrees(spark):
    pts = spark.createDataFrame([(0.5, 0.5)] * 3 + [(2.0, 2.0)], "longitude double, latitude double")
    broadcast = sorted(str(r) for r in locate_points(pts, shapes(spark)).collect())
    shuffled = sorted(str(r) for r in locate_points(pts, shapes(spark), max_broadcast_edges=0).collect())
    assert broadcast == shuffled and len(broadcast) == 4


def test_counts_per_county_lists_empty_and_outside(spark):
    pts = spark.createDataFrame([(0.5, 0.5), (50.0, 50.0)], "longitude double, latitude double")
    located = locate_points(pts, shapes(spark))
    counties = spark.createDataFrame([("Square",), ("Isles",)], "county_name string")
    got = {r.county_name: r.collisions for r in counts_per_county(located, counties).collect()}
    assert got == {"Square": 1, "Isles": 0, None: 1}


def test_projection_fits_extent(spark):
    pts = spark.createDataFrame([(-124.0, 40.0), (-119.0, 36.0), (-125.0, 36.0)], "lon double, lat double")
    xy = project("lon", "lat", F.lit(-124.0), F.lit(-114.0), F.lit(32.0), F.lit(40.0))
    got = [(r.x, r.y) for r in pts.select(xy["x"].alias("x"), xy["y"].alias("y")).collect()]
    assert got == [(0.0, 90.0), (450.0, 450.0), (-90.0, 450.0)]


def test_grid_cells_use_decimal_text(spark):
    df = spark.createDataFrame([(34.2,), (-118.25,), (0.3,), (-0.05,)], "v double")
    assert [r.c for r in df.select(grid_cell("v").alias("c")).collect()] == [342, -1183, 3, -1]


def _log(spark):
    # A made-up log with a null value, a non-object value and a key 'None'.
    rows = [("COORDINATES", 0, 0, b"A", b'{"case_id": "A", "latitude": 1.0}'),
            ("COORDINATES", 0, 1, b"None", b'{"case_id": "B"}'),
            ("COORDINATES", 0, 2, None, b"[1]"),
            ("COORDINATES", 1, 0, b"A", b'{"case_id": "A", "latitude": 1.0}'),
            ("COLLISIONS", 0, 0, b"C", None),
            ("COLLISIONS", 0, 1, None, b'{"case_id": null}')]
    df = spark.createDataFrame([(t, p, o, k, v) for t, p, o, k, v in rows],
                               "topic string, partition int, offset bigint, key binary, value binary")
    return df.withColumn("timestamp", F.current_timestamp()).select("topic", "partition", "offset", "timestamp", "key", "value")


def test_bad_messages_and_key_mismatches(spark):
    log = _log(spark)
    bad = {(r.topic, r.partition, r.offset) for r in logops.bad_messages(log, "COLLISIONS", "COORDINATES").collect()}
    assert bad == {("COORDINATES", 0, 2), ("COLLISIONS", 0, 0)}
    mism = {(r.topic, r.offset, r.key_text, r.case_id)
            for r in logops.key_payload_mismatches(log, "COLLISIONS", "COORDINATES").collect()}
    assert mism == {("COORDINATES", 1, "None", "B"), ("COLLISIONS", 0, "C", None)}


def test_repeated_deliveries_and_backlog(spark):
    log = _log(spark)
    rep = logops.repeated_deliveries(log).collect()
    assert len(rep) == 1 and rep[0].copies == 2 and rep[0].key_text == "A"
    summary = {(r.topic, r.partition): (r.messages, r.null_keys, r.null_values) for r in logops.backlog_summary(log).collect()}
    assert summary[("COORDINATES", 0)] == (3, 1, 0) and summary[("COLLISIONS", 0)] == (2, 1, 1)
