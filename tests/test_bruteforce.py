"""Jobs without SQL, checked against plain-Python versions over the same tables."""

import json
from collections import Counter

import pandas as pd
import pytest

from crashflow.plans import locations, makes


def _rings(row):
    coords = json.loads(row.coordinates_json)
    polygons = [coords] if row.geometry_type == "Polygon" else coords
    return [ring for polygon in polygons for ring in polygon]


def _inside(rings, x, y):
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
                crossings += 1
    return crossings % 2 == 1


def _county_of(counties, x, y):
    for name, rings in counties:
        if _inside(rings, x, y):
            return name
    return None


@pytest.fixture(scope="module")
def located_by_python(data_dir):
    root = f"{data_dir}/sf0.01"
    features = pd.read_parquet(f"{root}/county_features.parquet")
    counties = [(r.county_name, _rings(r)) for r in features.itertuples()]
    return root, counties


def test_locate_matches_python_even_odd(spark, located_by_python):
    root, counties = located_by_python
    rows = locations.locate_collision_county(spark, root).collect()
    assert rows
    for r in rows:
        assert r.county_name == _county_of(counties, r.longitude, r.latitude), (r.longitude, r.latitude)


def test_county_counts_and_makes_match_python(spark, located_by_python):
    root, counties = located_by_python
    pts = [(r.case_id, _county_of(counties, r.longitude, r.latitude))
           for r in locations.collision_points(spark, root).collect()]
    per_county = Counter(c for _, c in pts)
    expected = {name: per_county.get(name, 0) for name, _ in counties}
    if per_county.get(None):
        expected[None] = per_county[None]
    got = {r.county_name: r.collisions for r in locations.collisions_per_county(spark, root).collect()}
    assert got == expected

    places = {}
    for case_id, county in pts:
        places.setdefault(case_id, set()).add(county)
    parties = makes.counted_parties(spark, root).collect()
    want = Counter((county, p.vehicle_make) for p in parties for county in places.get(p.case_id, ()))
    got = {(r.county_name, r.vehicle_make): r.parties for r in locations.makes_by_county(spark, root).collect()}
    assert got == dict(want)


def test_county_at_point_agrees(spark, located_by_python):
    root, counties = located_by_python
    for lon, lat in [(-119.4179, 36.7783), (-121.0, 38.5), (-130.0, 30.0)]:
        row = locations.county_at_point(spark, root, lon, lat).first()
        assert row.county_name == _county_of(counties, lon, lat)


def test_approximate_make_reports_on_real_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.vehicle_make: r["count"] for r in makes.vehicle_make_counts(spark, root).collect()}
    n = sum(exact.values())
    e = 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = makes.approx_top_makes(spark, root).collect()
    assert 0 < len(approx) <= 10
    for r in approx:
        assert abs(r.count_estimate - exact[r.vehicle_make]) <= e
        assert exact[r.vehicle_make] >= tenth - 2 * e
    kept = {r.vehicle_make for r in approx}
    assert all(m in kept for m, c in exact.items() if c > tenth + 2 * e)

    distinct = {r.vehicle_make: r.collisions for r in makes.distinct_collisions_per_make(spark, root).collect()}
    estimates = {r.vehicle_make: r.collisions_estimate
                 for r in makes.approx_distinct_collisions_per_make(spark, root).collect()}
    assert set(estimates) == set(distinct)
    for make, value in distinct.items():
        assert abs(estimates[make] - value) <= 0.05 * value
