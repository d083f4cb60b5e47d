"""Revised reports and dense road miles against plain-Python versions."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shuffles import shuffled_bytes

from crashflow.functions.records import plain_decimal
from crashflow.operators.quality import version_changes
from crashflow.operators.skew import may_be_among
from crashflow.plans import quality


def as_text(value):
    return value if value is None or isinstance(value, str) else str(value)


def plain_changes(rows, columns, key, date):
    order = [date, *[c for c in columns if c not in (key, date)]]

    def place(row):
        return [(v is not None, isinstance(v, float) and math.isnan(v), v.encode() if isinstance(v, str) else v) for v in
                (row[c] for c in order)]

    versions = defaultdict(dict)
    for row in rows:
        versions[row[key]].setdefault(repr([row[c] for c in order]), row)
    out = []
    for name, found in versions.items():
        found = sorted(found.values(), key=lambda r: [(a, b, c if a and not b else 0) for a, b, c in place(r)])
        for k, (old, new) in enumerate(zip(found, found[1:])):
            out += [(name, k + 2, old[date], new[date], c, as_text(old[c]), as_text(new[c])) for c in order[1:]
                    if repr(old[c]) != repr(new[c])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_revised_reports(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    reports = spark.read.parquet(f"{root}/collisions.parquet")
    want = plain_changes(reports.collect(), reports.columns, "case_id", "process_date")
    assert want and sorted(map(tuple, quality.report_changes(spark, root).collect()), key=repr) == want


def test_versions_that_differ_in_nulls_and_numbers(spark):
    rows = [("A", "2020", "x", None, 1.0), ("A", "2020", None, "x", 1.0), ("A", "2021", None, "x", math.nan), ("A", "2021", None, "x", math.nan),
            ("B", "2020", "x", "x", 2.0), ("B", "2020", "x", "x", 2.0)]
    frame = spark.createDataFrame(rows, "id string, day string, a string, b string, mile double")
    got = {tuple(r) for r in version_changes(frame, "id", "day").collect()}
    assert got == {("A", 2, "2020", "2020", "a", None, "x"), ("A", 2, "2020", "2020", "b", "x", None), ("A", 3, "2020", "2021", "a", "x", None),
                   ("A", 3, "2020", "2021", "b", None, "x"), ("A", 3, "2020", "2021", "mile", "1.0", "NaN")}


def test_only_revised_reports_are_shuffled_whole(spark):
    """Made-up reports with long texts, of which one was revised; reports without an id have no versions."""
    text = F.repeat(F.col("id").cast("string"), F.lit(2000))
    reports = spark.range(1000, 2000).select(F.col("id").cast("string"), F.lit("2020").alias("day"), text.alias("note"))
    revised = spark.createDataFrame([("1000", "2021", "new"), (None, "2020", "a"), (None, "2021", "b")], "id string, day string, note string")
    changes = version_changes(reports.union(revised), "id", "day")
    assert shuffled_bytes(spark, changes) < 1000 * 8000 / 2
    assert [tuple(r) for r in changes.collect()] == [("1000", 2, "2020", "2021", "note", "1000" * 2000, "new")]


def test_every_key_may_be_among_the_keys(spark):
    rows, keys = (spark.range(n).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k")) for n in (60_000, 20_000))
    kept = rows.where(may_be_among("k", keys))
    assert kept.intersect(keys).count() == 20_000 and kept.count() < 21_000
    assert rows.where(may_be_among("k", keys.limit(0))).count() == 0


def test_doubles_as_plain_text(spark):
    cases = {12.0: "12.0", 0.0001: "0.0001", 12345678.0: "12345678.0", 1.5e7: "15000000.0", -0.25: "-0.25", 1e300: "1.0E300"}
    frame = spark.createDataFrame([(x,) for x in cases], "x double")
    assert dict(map(tuple, frame.select("x", plain_decimal(F.col("x"))).collect())) == cases
