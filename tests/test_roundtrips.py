"""Publishing and storage jobs: exact round trips and plain-Python readings of real tables."""

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashflow.functions.records import parse_json
from crashflow.plans import locations, log, makes, streams
from crashflow.schemas import COLLISION_SCHEMA, COMBINED_SCHEMA, COORDINATE_SCHEMA, PARTY_SCHEMA, VICTIM_SCHEMA


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def _parsed(records, schema):
    return records.select(parse_json("value", schema).alias("v")).select("v.*")


@pytest.mark.parametrize("job,expected,schema", [
    (streams.publish_recent_collisions, makes.recent_collisions, COLLISION_SCHEMA),
    (streams.publish_recent_parties, makes.recent_parties, PARTY_SCHEMA),
    (streams.publish_recent_victims, makes.recent_victims, VICTIM_SCHEMA),
    (streams.publish_coordinates, locations.clean_coordinates, COORDINATE_SCHEMA),
    (locations.combined_records, locations.combine_batch, COMBINED_SCHEMA),
], ids=["collisions", "parties", "victims", "coordinates", "combined"])
def test_published_values_parse_back_to_the_rows(spark, data_dir, job, expected, schema):
    root = f"{data_dir}/sf0.01"
    records = job(spark, root)
    rows = expected(spark, root)
    assert _bag(_parsed(records, schema)) == _bag(rows)
    first = rows.columns[0]
    keys = Counter(r.key for r in records.collect())
    assert keys == Counter(None if v is None else str(v) for v, in rows.select(first).collect())
    assert all(list(json.loads(r.value)) == rows.columns for r in records.limit(50).collect())


def test_ingest_topics_equal_their_own_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    everything = streams.ingest_all_topics(spark, root)
    for topic, job in [("COLLISIONS", streams.publish_recent_collisions), ("PARTIES", streams.publish_recent_parties),
                       ("VICTIMS", streams.publish_recent_victims), ("COORDINATES", streams.publish_coordinates)]:
        mine = everything.where(F.col("topic") == topic).select("key", "value")
        assert _bag(mine) == _bag(job(spark, root)), topic


INT_RANGE = {"int": 2 ** 31, "bigint": 2 ** 63}


def _field(value, type_name):
    if value is None:
        return None
    if type_name == "string":
        if isinstance(value, str):
            return value
        return json.dumps(value)
    if type_name in INT_RANGE:
        ok = isinstance(value, int) and not isinstance(value, bool) and -INT_RANGE[type_name] <= value < INT_RANGE[type_name]
        return value if ok else None
    if type_name == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    raise AssertionError(type_name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_messages(data_dir, request):
    root = f"{data_dir}/{request.param}"
    out = []
    for r in pd.read_parquet(f"{root}/topic_log.parquet").itertuples():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        try:
            obj = json.loads(text) if text else None
        except ValueError:
            obj = None
        out.append((r.topic, r.partition, r.offset, key, text, obj if isinstance(obj, dict) else None))
    return root, out


def _python_parse(obj, schema):
    types = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if obj is None:
        return tuple(None for _ in types)
    return tuple(_field(obj.get(name), t) for name, t in types)


def _comparable(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("topic,job,schema", [
    ("COORDINATES", log.parse_coordinate_messages, COORDINATE_SCHEMA),
    ("PARTIES", log.parse_party_messages, PARTY_SCHEMA),
    ("COLLISIONS", log.parse_collision_messages, COLLISION_SCHEMA),
], ids=["coordinates", "parties", "collisions"])
def test_message_parsing_matches_python(spark, log_messages, topic, job, schema):
    root, msgs = log_messages
    want = Counter(_comparable(_python_parse(obj, schema)) for t, *_, obj in msgs if t == topic)
    got = Counter(_comparable(tuple(r)) for r in job(spark, root).collect())
    assert got == want


def test_key_mismatches_match_python(spark, log_messages):
    root, msgs = log_messages
    schemas = {"COLLISIONS": COLLISION_SCHEMA, "COORDINATES": COORDINATE_SCHEMA}
    want = set()
    for t, p, o, key, _, obj in msgs:
        if t in schemas:
            case_id = _python_parse(obj, schemas[t])[0]
            if key != case_id:
                want.add((t, p, o, key, case_id))
    got = {tuple(r) for r in log.key_payload_mismatches(spark, root).collect()}
    assert got == want


def test_archive_and_collections_hold_every_object_message(spark, log_messages):
    root, msgs = log_messages
    combined = Counter(r.value for r in streams.combine_collision_stream(spark, root).collect())
    want = Counter((t, text) for t, *_, text, obj in msgs if t in ("PARTIES", "VICTIMS") and obj is not None)
    want.update({("COMBINED", v): c for v, c in combined.items()})
    archived = Counter((r.topic, r.line) for r in streams.archive_topics(spark, root).collect())
    assert archived == want
    docs = streams.load_collections(spark, root).collect()
    assert Counter((d.topic, d.doc) for d in docs) == want
    assert len({d._id for d in docs}) == len(docs)
