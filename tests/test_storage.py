"""Repeated ingests, the newest version of each record, restored topics and unified spellings."""

import json
import os
import random
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crashflow.operators.spellings import unify_spellings
from crashflow.plans import streams
from crashflow.schemas import LOG_SCHEMA


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_ingest_in_two_runs_publishes_every_record_once(spark, data_dir):
    root = f"{data_dir}/odd"
    twice = streams.ingest_new_records(spark, root).cache()
    assert rows_of(twice, "topic", "key", "value") == rows_of(streams.ingest_all_topics(spark, root), "topic", "key", "value")
    assert {r["run"] for r in twice.select("run").distinct().collect()} == {1, 2}
    late = twice.where("topic = 'COLLISIONS'").select("run", F.get_json_object("value", "$.process_date").alias("d"))
    assert late.where("(run = 1) != (d < '2020-01-01')").count() == 0
    assert twice.where("topic = 'COORDINATES' and run = 2").count() == 0


def test_current_records_keep_the_newest_version_across_restarts(spark, scratch):
    """Made-up messages in random order, against the rule applied in plain Python."""
    rng, log = random.Random(3), f"{scratch}/log"
    messages = []
    for offset in range(120):
        record = {"id": rng.randrange(12), "vehicle_make": rng.choice("AB")} if rng.random() < 0.9 else {"vehicle_make": "C"}
        value = json.dumps(record) if rng.random() < 0.95 else "{cut"
        messages.append((offset % 3, offset // 3, rng.randrange(20), value))
    newest = defaultdict(dict)
    for partition, offset, time, value in sorted(messages):
        if value.startswith('{"id"'):
            newest[str(json.loads(value)["id"])][partition] = (time, partition, offset, value)
    expected = {(i, *max(v.values())[1:]) for i, v in newest.items()}

    rng.shuffle(messages)
    for part in range(3):
        rows = [("PARTIES", p, o, t, None, v) for p, o, t, v in messages[part::3]]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, t int, key string, value string")
        frame.select("topic", "partition", "offset", F.timestamp_seconds("t").alias("timestamp"), F.col("key").cast("binary"),
                     F.col("value").cast("binary")).select(LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(log)
        streams.start_current_records(spark, log, "PARTIES", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = streams.stored_records(spark, f"{scratch}/out", f"{scratch}/ck")
    assert {tuple(r) for r in got.collect()} == expected


def test_restored_topics_hold_the_archived_lines(spark, data_dir):
    root = f"{data_dir}/odd"
    restored = streams.restore_topics(spark, root).cache()
    assert rows_of(restored, "topic", "value") == rows_of(streams.archive_topics(spark, root), "topic", "line")
    ids = restored.where("topic = 'VICTIMS'").select("key", F.get_json_object("value", "$.id").alias("id"))
    assert ids.count() > 0 and ids.where("key is not null and key != id").count() == 0
    assert restored.where("key = 'None'").count() == 0


def plain_names(counts):
    """The same rule, one text at a time."""
    def form(text):
        return unicodedata.normalize("NFC", text.strip().upper())

    weights = Counter()
    for text, n in counts.items():
        weights[form(text)] += n

    def name(f):
        swaps = {f[:i] + f[i + 1] + f[i] + f[i + 2:] for i in range(len(f) - 1)}
        better = [s for s in swaps if weights.get(s, 0) > weights[f]]
        return name(min(better, key=lambda s: (-weights[s], s))) if better else f

    return {text: name(form(text)) for text in counts}


def test_spellings_share_the_name_of_the_most_frequent(spark):
    rng = random.Random(8)
    counts = {"Élan": 9, "ÉLAN ": 2, " élna": 1, "": 4, " ": 1, "x": 2, "straße": 3, "STRASSE": 1, "😀ab": 1, "a😀b": 2}
    for _ in range(80):  # chains of swapped letters
        counts["".join(rng.sample("abcd", 4))] = rng.randrange(1, 30)
    frame = spark.createDataFrame([*counts.items(), (None, 3)], "vehicle_make string, count bigint")
    got = {r["vehicle_make"]: (r["make"], r["count"]) for r in unify_spellings(frame, "vehicle_make", "make").collect()}
    assert got == {t: (n, counts[t]) for t, n in plain_names(counts).items()} | {None: (None, 3)}
