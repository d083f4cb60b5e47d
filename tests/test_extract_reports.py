"""Selection of recent rows, skew-safe joins and the make reports."""

from collections import Counter

from crashflow.operators.extract import belonging_to, filter_since, orphans, recent_children
from crashflow.operators.reports import (approx_distinct_per, approx_top_k, count_by, rank_by_count,
                                         scale_to_max, top_k)
from crashflow.operators.skew import hot_keys, salted_join

COLL = "case_id string, process_date string"


def test_filter_since_uses_processing_date_inclusive(spark):
    df = spark.createDataFrame([("a", "2018-12-31"), ("b", "2019-01-01"), ("c", None), ("d", "2020-05-01")], COLL)
    assert sorted(r.case_id for r in filter_since(df).collect()) == ["b", "d"]


def test_recent_children_semi_join(spark):
    collisions = spark.createDataFrame([("A", "2019-02-01"), ("A", "2019-03-01"), ("Z", "2018-01-01")], COLL)
    children = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "Z", "z"), (4, None, "w"), (5, "a", "v")],
                                     "id bigint, case_id string, note string")
    out = recent_children(children, collisions)
    assert out.columns == ["id", "case_id", "note"]
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # A made-up table where one key holds most rows, plus nulls and repeats.
    left_rows = [(i, "HOT" if i % 3 else f"k{i % 7}") for i in range(600)] + [(900, None), (901, "k1"), (901, "k1")]
    left = spark.createDataFrame(left_rows, "id bigint, case_id string")
    right = spark.createDataFrame([("HOT", "h"), ("k1", "one"), ("k3", "three"), (None, "n")],
                                  "case_id string, label string")
    hot = hot_keys(left, "case_id", min_share=0.05, sample_fraction=1.0)
    assert hot == ["HOT"]
    for how in ("inner", "left_semi", "left_anti"):
        keys = right.select("case_id").distinct() if how != "inner" else right
        salted = Counter(tuple(r) for r in salted_join(left, keys, "case_id", how, hot, buckets=8).collect())
        plain = Counter(tuple(r) for r in left.join(keys, "case_id", how).collect())
        assert salted == plain, how


def test_belonging_to_and_orphans_partition_the_children(spark):
    collisions = spark.createDataFrame([("A", "2019-01-01"), ("B", None)], COLL)
    children = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None)], "id bigint, case_id string")
    inside = {r.id for r in belonging_to(children, collisions.select("case_id").distinct()).collect()}
    outside = {r.id for r in orphans(children, collisions).collect()}
    assert inside == {1, 2} and outside == {3, 4}


def test_count_by_is_exact_text(spark):
    rows = [("ford",), ("ford",), ("Ford",), ("",), (None,), ("ford ",)]
    df = spark.createDataFrame(rows, "vehicle_make string").where("vehicle_make IS NOT NULL")
    got = {r.vehicle_make: r["count"] for r in count_by(df).collect()}
    assert got == {"ford": 2, "Ford": 1, "": 1, "ford ": 1}


def test_top_k_breaks_ties_by_make(spark):
    counts = spark.createDataFrame([(f"m{i:02d}", 5) for i in range(11, 0, -1)], "vehicle_make string, count bigint")
    assert [r.vehicle_make for r in top_k(counts, "vehicle_make").collect()] == [f"m{i:02d}" for i in range(1, 11)]


def test_rank_by_count_has_no_gaps_or_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 9), ("d", 1), ("e", 3)], "vehicle_make string, count bigint")
    got = [(r.vehicle_make, r.position) for r in rank_by_count(counts, "vehicle_make").orderBy("position").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), ("e", 4), ("d", 5)]


def test_scale_to_max(spark):
    df = spark.createDataFrame([("a", 100), ("b", 50), ("c", 25)], "vehicle_make string, count bigint")
    assert [r.bar_length for r in scale_to_max(df).orderBy("vehicle_make").collect()] == [800.0, 400.0, 200.0]


def test_approx_top_k_within_error_bound(spark):
    # Made-up skewed makes: a heavy head and a long tail of rare values.
    rows = [(f"make{i % 40 if i % 5 else i % 3}",) for i in range(20000)] + [(f"rare{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "vehicle_make string").repartition(6)
    exact = Counter(r.vehicle_make for r in df.collect())
    n = sum(exact.values())
    eps = 0.001
    approx = approx_top_k(df, "vehicle_make", 10, eps).collect()
    assert len(approx) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in approx:
        assert abs(r.count_estimate - exact[r.vehicle_make]) <= eps * n
        assert exact[r.vehicle_make] >= tenth - 2 * eps * n
    returned = {r.vehicle_make for r in approx}
    assert all(m in returned for m, c in exact.items() if c > tenth + 2 * eps * n)


def test_approx_distinct_within_five_percent(spark):
    rows = [("a", str(i)) for i in range(5000)] + [("b", str(i % 37)) for i in range(900)]
    df = spark.createDataFrame(rows, "vehicle_make string, case_id string")
    got = {r.vehicle_make: r.collisions_estimate for r in approx_distinct_per(df, "vehicle_make", "case_id", "collisions_estimate").collect()}
    assert abs(got["a"] - 5000) <= 250 and abs(got["b"] - 37) <= 1.85
