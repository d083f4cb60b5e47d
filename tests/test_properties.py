"""Property checks: operators against plain-Python definitions on generated inputs."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashflow.functions.records import parse_decimal
from crashflow.operators.geo import county_polygons, locate_points
from crashflow.operators.reports import rank_by_count, top_k
from crashflow.operators.skew import salted_join

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# White space around the number is ASCII white space only.
DECIMAL = re.compile(r"[ \t\n\x0b\f\r]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


def python_decimal(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A\s{0,2}[+-]?[0-9]{1,4}(\.[0-9]{0,7})?([eE][+-]?[0-9]{1,3})?\s{0,2}\Z"),
    st.sampled_from(["", "NA", "NaN", "nan", "Infinity", "1e999", "0x1p3", "1.5d", ".", "-", "1..2", " 3 4",
                     "\x850", "0\x1f", "\u00a01", "\t7\x0b"]),
    st.text(alphabet="0123456789.-+eE xN", max_size=8),
)


@SETTINGS
@given(st.lists(texts, max_size=30))
def test_parse_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [python_decimal(v) for v in values]


keys = st.sampled_from(["H", "H", "H", "a", "b", "c", None])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), keys), max_size=60),
       st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8),
       st.sampled_from(["inner", "left_semi", "left_anti"]),
       st.integers(1, 5))
def test_salted_join_equals_plain_join(spark, left_rows, right_rows, how, buckets):
    left = spark.createDataFrame(left_rows, "id int, case_id string")
    right = spark.createDataFrame(right_rows, "case_id string, n int")
    if how != "inner":
        right = right.select("case_id").distinct()
    salted = Counter(tuple(r) for r in salted_join(left, right, "case_id", how, ["H"], buckets).collect())
    plain = Counter(tuple(r) for r in left.join(right, "case_id", how).collect())
    assert salted == plain


counts = st.dictionaries(st.text(alphabet="abAB É", min_size=0, max_size=3), st.integers(1, 6), max_size=25)


@SETTINGS
@given(counts)
def test_rank_and_top_k_follow_count_then_code_points(spark, table):
    df = spark.createDataFrame(list(table.items()), "vehicle_make string, count bigint")
    expected = sorted(table.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    ranked = sorted((r.position, r.vehicle_make, r["count"]) for r in rank_by_count(df, "vehicle_make").collect())
    assert ranked == [(i + 1, m, c) for i, (m, c) in enumerate(expected)]
    assert [(r.vehicle_make, r["count"]) for r in top_k(df, "vehicle_make").collect()] == expected[:10]


FEATURES = "objectid bigint, county_name string, county_code string, geometry_type string, coordinates_json string"


def _inside(ring, x, y):
    crossings = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
            crossings += 1
    return crossings % 2 == 1


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10, 10), st.integers(-10, 10)), min_size=3, max_size=7),
       st.lists(st.tuples(st.floats(-12, 12, allow_nan=False), st.floats(-12, 12, allow_nan=False)), max_size=20))
def test_point_placement_matches_even_odd_rule(spark, vertices, pts):
    ring = [[float(x), float(y)] for x, y in vertices]
    closed = ring + [ring[0]]
    features = spark.createDataFrame([(1, "Shape", "01", "Polygon", str([closed]))], FEATURES)
    points = spark.createDataFrame(pts, "longitude double, latitude double")
    got = [r.county_name for r in locate_points(points, county_polygons(features), cell_size=2.0).collect()]
    assert got == ["Shape" if _inside(closed, x, y) else None for x, y in pts]
