"""Record functions: decoding, decimal parsing, JSON parsing and encoding."""

import json
import math

from crashflow.functions.records import (encode_json, is_json_object, parse_decimal, parse_json, replace_where,
                                         to_records, to_text)
from crashflow.operators.enrich import clean_coordinates, coordinate_rejects
from crashflow.schemas import COORDINATE_SCHEMA


def test_to_text_replaces_invalid_bytes_like_python(spark):
    # Deliberately corrupted byte strings, made up for the test.
    samples = [b'{"a": "x\xffy"}', b"\xe2\x82", b"\xc0\xaf", b"", None, "ÉLAN".encode()]
    df = spark.createDataFrame([(b,) for b in samples], "v binary").select(to_text("v").alias("t"))
    got = [r.t for r in df.collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in samples]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    texts = [" 34.1 ", "-118.2", "NaN", "NA", "", None, "1e999", "Infinity", "0x10", "1.5d", "+.5", "7", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t").alias("v"))
    got = [r.v for r in df.collect()]
    assert got == [34.1, -118.2, None, None, None, None, None, None, None, None, 0.5, 7.0, 1000.0]


def test_clean_coordinates_keeps_rows_and_text_ids(spark):
    raw = spark.createDataFrame(
        [("0", "0081715", "34.1", "-118.2"), ("1", "9870011231152508671", " NaN", "-118.5 "),
         ("2", None, "NA", ""), ("3", "0081715", "34.1", "-118.2")],
        "row_index string, case_id string, latitude string, longitude string")
    rows = [tuple(r) for r in clean_coordinates(raw).collect()]
    assert rows == [("0081715", 34.1, -118.2), ("9870011231152508671", None, -118.5),
                    (None, None, None), ("0081715", 34.1, -118.2)]
    rejects = [r.row_index for r in coordinate_rejects(raw).collect()]
    assert rejects == ["1", "2"]


def test_clean_coordinates_drops_first_column_whatever_its_name(spark):
    raw = spark.createDataFrame([("9", "00017", "1.0", "2.0")], "_c0 string, case_id string, latitude string, longitude string")
    assert clean_coordinates(raw).columns == ["case_id", "latitude", "longitude"]


def test_parse_json_is_permissive(spark):
    # Made-up message values, some deliberately malformed.
    values = ['{"case_id": 3, "latitude": "1.5", "longitude": NaN}', '{"CASE_ID": "x", "latitude": 2.0}',
              '{"case_id": "a", "case_id": "b"}', "[1, 2]", "", None, '{"case_id": 10.0, "extra": 1}',
              '{"case_id": "z", "latitude": 5']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_json("v", COORDINATE_SCHEMA).alias("p")).select("p.*").collect()
    assert rows[0].case_id == "3" and rows[0].latitude is None and math.isnan(rows[0].longitude)
    assert rows[1].case_id is None and rows[1].latitude == 2.0
    assert rows[2].case_id == "b"
    for r in rows[3:6] + rows[7:]:
        assert (r.case_id, r.latitude, r.longitude) == (None, None, None)
    assert rows[6].case_id == "10.0"


def test_is_json_object(spark):
    # Made-up values, some deliberately malformed.
    values = ['{"a": 1}', '{"latitude": NaN}', "{}", '{"distance": 5.0, "n": "x"}', "[{}]", "", None, "nope",
              '{"a": 1, "b":', '"text"', "5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.o for r in df.select(is_json_object("v").alias("o")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_to_records_keys_first_column_and_writes_nulls(spark):
    df = spark.createDataFrame([(7, "a", None), (None, None, 1.5)], "id bigint, name string, x double")
    rows = to_records(df).collect()
    assert rows[0].key == "7" and rows[1].key is None
    assert json.loads(rows[0].value) == {"id": 7, "name": "a", "x": None}
    assert list(json.loads(rows[1].value)) == ["id", "name", "x"]


def test_encode_json_round_trips(spark):
    df = spark.createDataFrame([("0001", None, -118.25)], COORDINATE_SCHEMA)
    back = df.select(encode_json("case_id", "latitude", "longitude").alias("v")) \
        .select(parse_json("v", COORDINATE_SCHEMA).alias("p")).select("p.*")
    assert [tuple(r) for r in back.collect()] == [("0001", None, -118.25)]


def test_geojson_reader_matches_table_columns(spark, scratch):
    from crashflow.operators.geo import county_polygons
    from crashflow.sources.tables import scan_geojson
    # A made-up two-county feature collection.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"CountyName": "Square"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"CountyName": "Isles"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 5], [6, 5], [6, 6], [5, 5]]]]}}]}
    path = f"{scratch}/counties.geojson"
    with open(path, "w") as fh:
        json.dump(doc, fh)
    shapes = {r.county_name: r.polygons for r in county_polygons(scan_geojson(spark, path)).collect()}
    assert shapes["Square"] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert shapes["Isles"][0][0][1] == [6.0, 5.0]


def test_combine_sql_equals_combine(spark):
    from crashflow.operators.enrich import combine, combine_sql
    from crashflow.schemas import COLLISION_SCHEMA
    coords = spark.createDataFrame([("A", 1.0, 2.0), ("A", None, 3.0), ("B", 0.0, 0.0), (None, 1.0, 1.0)],
                                   COORDINATE_SCHEMA)
    row = {f.name: None for f in COLLISION_SCHEMA.fields}
    collisions = spark.createDataFrame([{**row, "case_id": c, "distance": 5} for c in ["A", "A", "A", "C", None]],
                                       COLLISION_SCHEMA)
    a = sorted(str(r) for r in combine(coords, collisions).collect())
    b = sorted(str(r) for r in combine_sql(coords, collisions).collect())
    assert a == b and len(a) == 6


def test_non_finite_doubles_are_bare_tokens(spark):
    # Made-up row: a NaN coordinate and a string field whose text looks like a number token.
    df = spark.createDataFrame([("N", float("nan"), float("inf"), 'say "latitude":"NaN"', "NaN")],
                               "case_id string, latitude double, longitude double, note string, road string")
    value = to_records(df).first().value
    back = json.loads(value)
    assert math.isnan(back["latitude"]) and back["longitude"] == float("inf")
    assert back["note"] == 'say "latitude":"NaN"' and back["road"] == "NaN"
    again = spark.createDataFrame([(value,)], "v string").select(
        parse_json("v", COORDINATE_SCHEMA).alias("p")).select("p.*").first()
    assert math.isnan(again.latitude) and again.longitude == float("inf")


def test_csv_file_keeps_identifiers_as_text(spark, scratch):
    from crashflow.sources.tables import scan_csv
    path = f"{scratch}/coordinates.csv"
    # A made-up export: blank first header, a leading-zero id, a 19-digit id and bad numbers.
    with open(path, "w") as fh:
        fh.write(",case_id,latitude,longitude\n0,0081715,34.1,-118.2\n1,9870011231152508671,NA, -118.5 \n2,,NaN,\n")
    raw = scan_csv(spark, path)
    assert raw.columns == ["_c0", "case_id", "latitude", "longitude"]
    rows = [tuple(r) for r in clean_coordinates(raw).collect()]
    assert rows == [("0081715", 34.1, -118.2), ("9870011231152508671", None, -118.5), (None, None, None)]


def test_replace_where_changes_only_texts_that_match(spark):
    texts = ["a\r\n\nb\rc", "plain", "", None, "\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(replace_where("t", ["\r", "\n"], r"[\r\n]+", " ").alias("v"))
    assert [r.v for r in df.collect()] == ["a b c", "plain", "", None, " "]
