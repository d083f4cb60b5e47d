"""Streams stopped, given more input and started again on their checkpoints."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_streaming import _coll, _coord, _write_log

from crashflow.operators import skew
from crashflow.plans import streams
from crashflow.plans.common import polygons
from crashflow.schemas import PARTIES_TOPIC, VICTIMS_TOPIC
from crashflow.sources.topics import Transport, read_topics


def coordinates(case_id, first, n):
    return [("COORDINATES", first + k, case_id, _coord(case_id, 34.0 + k / 1e4, -118.0)) for k in range(n)]


@pytest.mark.parametrize("hot_at_first", [True, False])
def test_combined_stream_keeps_every_pair_when_ids_turn_hot_later(spark, scratch, hot_at_first):
    log, transport = f"{scratch}/log", Transport("parquet", f"{scratch}/topics")

    def run():
        skew._FOUND.clear()  # as in a new process
        streams.start_combine(spark, log, transport, f"{scratch}/ck").awaitTermination()

    _write_log(spark, log, [("COLLISIONS", 0, "H", _coll("H")), ("COLLISIONS", 1, "B", _coll("B")),
                            *coordinates("B", 0, 1), *(coordinates("G", 10, 2000) if hot_at_first else [])], "p1")
    run()
    _write_log(spark, log, coordinates("H", 5000, 2000), "p2")
    run()
    keys = Counter(r["key"].decode() for r in read_topics(spark, transport, ["COMBINED"]).select("key").collect())
    assert keys == {"H": 2000, "B": 1}


def test_used_checkpoint_without_hot_keys_is_refused(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log, [("COLLISIONS", 0, "B", _coll("B")), *coordinates("B", 0, 1)], "p1")
    records = streams.jobs.combine_log(streams.read_log_stream(spark, log))
    transport = Transport("parquet", f"{scratch}/topics")
    streams.publish_stream(records, transport, "COMBINED", f"{scratch}/ck", True).awaitTermination()
    with pytest.raises(RuntimeError, match="hot keys"):
        streams.start_combine(spark, log, transport, f"{scratch}/ck")


@pytest.mark.parametrize("topic", [PARTIES_TOPIC, VICTIMS_TOPIC])
def test_recent_children_after_a_restart(spark, scratch, topic):
    log = f"{scratch}/log"

    def child(offset, case_id):
        return (topic, offset, str(offset), json.dumps({"id": offset, "case_id": case_id}))

    def run():
        skew._FOUND.clear()
        streams.start_recent_children(spark, log, topic, f"{scratch}/rows", f"{scratch}/ck").awaitTermination()

    _write_log(spark, log, [("COLLISIONS", 0, "A", _coll("A")), ("COLLISIONS", 1, "O", _coll("O", "2018-12-31")),
                            child(0, "B"), child(1, "O"), child(2, None)], "p1")
    run()
    _write_log(spark, log, [("COLLISIONS", 2, "B", _coll("B")), *[child(10 + k, "A") for k in range(900)]], "p2")
    run()
    offsets = sorted(r["offset"] for r in spark.read.parquet(f"{scratch}/rows").collect())
    assert offsets == [0, *range(10, 910)]


def test_make_counts_after_a_restart_and_on_a_new_checkpoint(spark, scratch):
    log, out = f"{scratch}/log", f"{scratch}/changes"

    def party(offset, make):
        return (PARTIES_TOPIC, offset, str(offset), json.dumps({"id": offset, "vehicle_make": make}))

    def counts(ck):
        streams.start_make_counts(spark, log, out, f"{scratch}/{ck}").awaitTermination()
        return {r["vehicle_make"]: r["count"] for r in streams.make_counts(spark, out, f"{scratch}/{ck}").collect()}

    _write_log(spark, log, [party(0, "Ardent"), party(1, "Elan")], "p1")
    assert counts("ck1") == {"Ardent": 1, "Elan": 1}
    _write_log(spark, log, [party(2, "Ardent")], "p2")
    assert counts("ck1") == counts("ck2") == {"Ardent": 2, "Elan": 1}


def test_county_counts_after_a_restart(spark, scratch, data_dir):
    counties, transport = polygons(spark, f"{data_dir}/sf0.001"), Transport("parquet", f"{scratch}/topics")

    def add(n):
        rows = spark.createDataFrame([(None, json.dumps({"case_id": str(k), "latitude": 37.0, "longitude": -119.5}))
                                      for k in range(n)], "key string, value string")
        streams.publish_table(rows, transport, "COMBINED")

    def run():
        streams.start_county_counts(spark, transport, counties, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        return streams.county_counts(spark, f"{scratch}/out", f"{scratch}/ck").agg(F.sum("collisions")).first()[0]

    add(3)
    assert run() == 3
    add(4)
    assert run() == 7


def test_archive_of_parties_starts_no_join(spark, data_dir, monkeypatch):
    monkeypatch.setattr(streams, "run_combine", None)
    assert streams.archive_topics(spark, f"{data_dir}/sf0.001", [PARTIES_TOPIC]).count() > 0
