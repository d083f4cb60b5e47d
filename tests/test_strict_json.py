"""Message values that a lenient JSON reader would accept or misread; all made up for the tests."""

import json
import math

import pytest
from pyspark.sql import functions as F

from crashflow.functions.geo import grid_cell
from crashflow.functions.records import is_json_object, parse_decimal, parse_json
from crashflow.operators.log import bad_messages
from crashflow.operators.reports import rank_by_count
from crashflow.schemas import struct

SCHEMA = struct("case_id string, latitude double, distance int")

NOT_OBJECTS = ["{'case_id':'A'}", '{"case_id":"A"} junk', '{"case_id":"A"}{"case_id":"B"}', '{"case_id":"A"},{"case_id":"B"}',
               '[{"case_id":"A"}]', '{"case_id":"A"', "7", '"x"', "null", "", None, '{"case_id":"A"}]', "{case_id:1}"]

OBJECTS = {
    '{"latitude":"NaN"}': (None, None, None),
    '{"latitude":1.5,"latitude":"x"}': (None, None, None),
    '{"latitude":"x","latitude":1.5}': (None, 1.5, None),
    '{"case_id":1e5}': ("1e5", None, None),
    '{"case_id":1.10, "latitude" : 2}': ("1.10", 2.0, None),
    '{"case_id":-12}': ("-12", None, None),
    '{"distance":5.0}': (None, None, None),
    '{"distance":7,"distance":"12"}': (None, None, None),
    '{"distance":99999999999}': (None, None, None),
    '{"case_id":"say \\"latitude\\": \\"x\\" 5","latitude":3.5,"distance":4}': ('say "latitude": "x" 5', 3.5, 4),
    ' {"case_id":"A","other":{"distance":1}}\n': ("A", None, None),
    "{}": (None, None, None),
    '{"latitude":"-INF","distance":3}': (None, None, 3),
    '{"latitude":true,"case_id":"A"}': ("A", None, None),
    '{"distance":"","case_id":7}': ("7", None, None),
    '{"case_id"          :          2.50}': ("2.50", None, None),
    '{"distance":7,"case_id":"B","distance":true}': ("B", None, None),
    '{"case_id":12345678901234567890123}': ("12345678901234567890123", None, None),
}


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_only_single_objects_count(spark):
    assert not any(r[0] for r in frame(spark, NOT_OBJECTS).select(is_json_object("v")).collect())
    assert all(r[0] for r in frame(spark, OBJECTS).select(is_json_object("v")).collect())
    rows = frame(spark, NOT_OBJECTS).select(parse_json("v", SCHEMA).alias("p")).select("p.*").collect()
    assert {tuple(r) for r in rows} == {(None, None, None)}


@pytest.mark.parametrize("text", OBJECTS)
def test_values_that_do_not_fit_are_null(spark, text):
    assert tuple(frame(spark, [text]).select(parse_json("v", SCHEMA).alias("p")).select("p.*").first()) == OBJECTS[text]


def test_bare_nan_is_a_number(spark):
    row = frame(spark, ['{"latitude":NaN}']).select(parse_json("v", SCHEMA)["latitude"], is_json_object("v")).first()
    assert math.isnan(row[0]) and row[1]


def test_quarantine_lists_what_is_no_object(spark):
    rows = [("COLLISIONS", 0, k, v) for k, v in enumerate([*NOT_OBJECTS, *OBJECTS])]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value string") \
        .withColumn("value", F.col("value").cast("binary"))
    assert sorted(r["offset"] for r in bad_messages(log, "COLLISIONS").collect()) == list(range(len(NOT_OBJECTS)))


def test_grid_cells_next_to_zero(spark):
    cases = {0.09999999999999999: 0, -1e-19: -1, -1e-300: -1, 0.0: 0, 0.1: 1, -0.1: -1, 34.2: 342, -118.25: -1183, 0.3: 3}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", grid_cell("x")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_numbers_before_other_line_ends_are_rejected(spark):
    rows = frame(spark, ["34.1\x85", "34.1 ", "34.1\n", "34.1"]).select(parse_decimal("v")).collect()
    assert [r[0] for r in rows] == [None, None, 34.1, 34.1]


def test_ranking_a_long_tail_of_equal_counts(spark):
    makes = sorted([f"{a}{b}{k}" for a in "ABé" for b in "xyz" for k in range(300)] + ["", "A", "漢"], key=str.encode)
    counts = spark.createDataFrame([(m, 1) for m in makes] + [("zz", 9), ("aa", 9)], "make string, count long")
    got = {r["make"]: r["position"] for r in rank_by_count(counts, "make").collect()}
    assert got == {m: k + 1 for k, m in enumerate(["aa", "zz", *makes])}
