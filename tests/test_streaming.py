"""Streaming jobs: the same result as batch, across stops and restarts."""

import glob
import json
import os
from collections import Counter

from pyspark.sql import functions as F
from crashflow.sources.topics import  read_log_stream

LOG = "topic string, partition int, offset bigint, key binary, value binary"


def _coll(case_id, date="2019-05-01", severity="fatal"):
    return json.dumps({"case_id": case_id, "process_date": date, "collision_severity": severity, "distance": 5})


def _coord(case_id, lat, lon):
    return json.dumps({"case_id": case_id, "latitude": lat, "longitude": lon})


def _write_log(spark, folder, rows, part):
    df = spark.createDataFrame(
        [(t, 0, o, None if k is None else k.encode(), None if v is None else v.encode()) for t, o, k, v in rows], LOG)
    df.withColumn("timestamp", F.current_timestamp()).select("topic", "partition", "offset", "timestamp", "key", "value") \
        .coalesce(1).write.mode("append").parquet(folder)


def _combined_bag(df):
    return Counter((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect())


def test_refresh_reports_equal_the_table_reports(spark, data_dir, scratch):
    from crashflow.plans import locations, makes
    from crashflow.plans.streams import refresh
    root = f"{data_dir}/sf0.001"
    outputs = refresh(spark, root, f"{scratch}/refresh")
    assert [tuple(r) for r in outputs["top_makes"].collect()] == \
        [tuple(r) for r in makes.top_vehicle_makes(spark, root).collect()]
    assert Counter(tuple(r) for r in outputs["map_points"].collect()) == \
        Counter(tuple(r) for r in locations.map_points(spark, root).collect())
    stored = outputs["stored_documents"].collect()
    assert len(stored) == len({r._id for r in stored}) == outputs["archived_lines"].count()
