"""Log jobs against plain-Python readings of the same captured log."""

import json
import math
from collections import Counter

import pandas as pd
import pytest

from crashflow.plans import log, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(data_dir, request):
    root = f"{data_dir}/{request.param}"
    df = pd.read_parquet(f"{root}/topic_log.parquet")
    out = []
    for r in df.itertuples():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        try:
            obj = json.loads(text) if text else None
        except ValueError:
            obj = None
        out.append((r.topic, r.partition, r.offset, key, text, obj if isinstance(obj, dict) else None))
    return root, out


def test_decode_matches_python(spark, messages):
    root, msgs = messages
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
           for r in log.decode_log_messages(spark, root).collect()}
    assert got == {(t, p, o): (k, v) for t, p, o, k, v, _ in msgs}


def test_quarantine_matches_python(spark, messages):
    root, msgs = messages
    got = {(r.topic, r.partition, r.offset) for r in log.quarantine_bad_messages(spark, root).collect()}
    want = {(t, p, o) for t, p, o, _, _, obj in msgs if t in ("COLLISIONS", "COORDINATES") and obj is None}
    assert got == want


def test_repeated_deliveries_matches_python(spark, messages):
    root, msgs = messages
    groups = Counter((t, k, v) for t, _, _, k, v, _ in msgs)
    want = {g: c for g, c in groups.items() if c >= 2}
    got = {(r.topic, r.key_text, r.value_text): r.copies for r in log.repeated_deliveries(spark, root).collect()}
    assert got == want


def _make(obj):
    value = obj.get("vehicle_make") if obj else None
    return value if isinstance(value, str) else None


def test_make_counts_from_log_match_python(spark, messages):
    root, msgs = messages
    want = Counter(_make(obj) for t, *_, obj in msgs if t == "PARTIES" and _make(obj) is not None)
    got = {r.vehicle_make: r["count"] for r in streams.streaming_make_counts(spark, root).collect()}
    assert got == dict(want)
    top = [(r.vehicle_make, r["count"]) for r in log.top_makes_from_log(spark, root).collect()]
    assert top == sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]


def _case(obj):
    if not obj or "case_id" not in obj or obj["case_id"] is None:
        return None
    value = obj["case_id"]
    return value if isinstance(value, str) else json.dumps(value)


def test_stream_join_matches_python(spark, messages):
    root, msgs = messages
    coords = Counter(_case(obj) for t, *_, obj in msgs if t == "COORDINATES")
    colls = Counter(_case(obj) for t, *_, obj in msgs if t == "COLLISIONS")
    want = Counter()
    for case, m in coords.items():
        if case is not None and case in colls:
            want[case] = m * colls[case]
    got = Counter(r.key for r in streams.combine_collision_stream(spark, root).collect())
    assert got == want


def test_recent_parties_from_log_match_python(spark, messages):
    root, msgs = messages
    recent = {_case(obj) for t, *_, obj in msgs if t == "COLLISIONS" and obj
              and isinstance(obj.get("process_date"), str) and obj["process_date"] >= "2019-01-01"}
    recent.discard(None)
    want = {(t, p, o) for t, p, o, _, v, obj in msgs if t == "PARTIES" and _case(obj) in recent}
    got = {(r.topic, r.partition, r.offset) for r in streams.recent_parties_from_log(spark, root).collect()}
    assert got == want


def test_map_points_from_log_order(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    records = [json.loads(r.value) for r in streams.combine_collision_stream(spark, root).collect()]
    points = [(r["case_id"], r["longitude"], r["latitude"]) for r in records
              if r["longitude"] is not None and r["latitude"] is not None]
    # NaN sorts after every number.
    points.sort(key=lambda p: (p[0].encode(), *((math.isnan(x), 0 if math.isnan(x) else x) for x in p[1:])))
    n = len(points) // 2
    got = [(r.longitude, r.latitude) for r in streams.map_points_from_log(spark, root, n).collect()]
    assert n > 50 and list(map(repr, got)) == [repr(p[1:]) for p in points[:n]]