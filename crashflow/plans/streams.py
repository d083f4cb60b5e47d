"""Ingest, enrichment and storage jobs: publish records, join the streams, land them.

Each job writes under a fresh run folder inside the session's checkpoint
root (``spark.checkpoint.dir``) and returns what it wrote, read back. Stream
jobs run with ``available_now`` so that they process the whole log and stop;
in production the same builders run until stopped.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.records import is_json_object, to_records, to_text
from crashflow.operators.enrich import clean_coordinates, with_both_coordinates
from crashflow.operators.extract import recent_children, recent_collisions
from crashflow.operators.geo import locate_points
from crashflow.operators.log import parse_messages, record_id
from crashflow.operators.reports import cap_rows, count_by, top_k
from crashflow.operators.skew import hot_keys
from crashflow.plans.common import polygons, table
from crashflow.schemas import (COLLISIONS_TOPIC, COMBINED_TOPIC, COORDINATES_TOPIC, PARTIES_TOPIC, VICTIMS_TOPIC)
from crashflow.session import run_folder
from crashflow.sinks import serving
from crashflow.sinks.topics import publish_new, publish_stream, publish_table
from crashflow.sources.tables import table_path
from crashflow.sources.topics import (Transport, read_log, read_log_stream, read_topics, read_topics_stream,
                                      records_text)
from crashflow.streaming import jobs

STORED_TOPICS = [COMBINED_TOPIC, PARTIES_TOPIC, VICTIMS_TOPIC]
MAKE_COUNTS = jobs.last_value("vehicle_make", "count")
COUNTY_COUNTS = jobs.last_value("county_name", "collisions")


def _file_transport(spark: SparkSession, name: str) -> Transport:
    return Transport("parquet", run_folder(spark, name))


# ----------------------------------------------------------------- ingest

def _recent_children_records(name: str):
    return lambda spark, root, reports: to_records(recent_children(table(spark, root, name), reports))


# For each topic, its records of (spark, folder holding the tables, collision reports).
_INGEST = {
    COLLISIONS_TOPIC: lambda spark, root, reports: to_records(recent_collisions(reports)),
    PARTIES_TOPIC: _recent_children_records("parties"),
    VICTIMS_TOPIC: _recent_children_records("victims"),
    COORDINATES_TOPIC: lambda spark, root, reports: to_records(clean_coordinates(table(spark, root, "coordinates_csv")), "case_id"),
}


def ingest(spark: SparkSession, root: str, transport: Transport, topics: list[str] | None = None,
           before: str | None = None, only_new: bool = False) -> None:
    """Publish recent collisions, their parties and victims, and the cleaned
    coordinates, each to its own topic; returns once all have been written.

    ``before`` leaves out collision reports processed on that date or later.
    With ``only_new``, records that a topic already holds aren't published
    again, so the ingest can be repeated, also after it stopped halfway.
    The topics are written by concurrent Spark jobs that share the cluster;
    any failure is raised after all have finished.
    """
    chosen = topics or list(_INGEST)
    reports = table(spark, root, "collisions")
    if before:
        reports = reports.where(F.col("process_date") < before)
    publish = publish_new if only_new else publish_table
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        futures = [pool.submit(publish, _INGEST[t](spark, root, reports), transport, t) for t in chosen]
        for f in futures:
            f.result()


def _publish_one(spark: SparkSession, root: str, topic: str) -> DataFrame:
    transport = _file_transport(spark, f"publish-{topic.lower()}")
    ingest(spark, root, transport, [topic])
    return records_text(read_topics(spark, transport, [topic]))


def publish_recent_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Publish recent collisions to the collisions topic; returns the published records."""
    return _publish_one(spark, root, COLLISIONS_TOPIC)


def publish_recent_parties(spark: SparkSession, root: str) -> DataFrame:
    """Publish the parties of recent collisions to the parties topic."""
    return _publish_one(spark, root, PARTIES_TOPIC)


def publish_recent_victims(spark: SparkSession, root: str) -> DataFrame:
    """Publish the victims of recent collisions to the victims topic."""
    return _publish_one(spark, root, VICTIMS_TOPIC)


def publish_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned coordinates file to the coordinates topic."""
    return _publish_one(spark, root, COORDINATES_TOPIC)


def ingest_all_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish all four data sets, each to its own topic; returns topic, key, value."""
    transport = _file_transport(spark, "ingest")
    ingest(spark, root, transport)
    return read_topics(spark, transport, list(_INGEST)).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def ingest_new_records(spark: SparkSession, root: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Ingest the tables as they stood at ``cutoff``, then as they are now; returns topic, key, value, run.

    The second run publishes only what the topics don't hold yet, so repeated
    ingests never count a record twice in the reports.
    """
    transport = _file_transport(spark, "ingest-new")
    ingest(spark, root, transport, before=cutoff, only_new=True)
    second = time.time_ns() // 1000
    ingest(spark, root, transport, only_new=True)
    return read_topics(spark, transport, list(_INGEST)).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.when(F.unix_micros("timestamp") < second, 1).otherwise(2).alias("run"))


# ------------------------------------------------------------- enrichment

def _hot_ids(spark: SparkSession, source: str | Transport, topic: str, checkpoint: str, hot: list | None = None) -> list:
    """The stream's stored hot case ids; at the first start ``hot``, or those found in a sample of the topic."""
    def choose() -> list:
        if hot is not None:
            return hot
        log = read_topics(spark, source, [topic]) if isinstance(source, Transport) else read_log(spark, source)
        sample = log.where(F.col("topic") == topic).sample(fraction=0.02, seed=17)
        return hot_keys(parse_messages(sample, topic), "case_id", sample_fraction=1.0)

    return jobs.stored_hot_keys(spark, checkpoint, choose)


def start_combine(spark: SparkSession, source: str | Transport, transport: Transport, checkpoint: str,
                  available_now: bool = True, hot: list | None = None):
    """Start the enrichment stream: the collisions and coordinates topics from
    the earliest offset, joined on the payload's case_id, published to the
    combined topic of ``transport``.

    ``source`` is a captured log (a Parquet file or folder) or a transport
    whose topics are read (Kafka in production). Coordinate case ids that
    already hold a large share of the log at the first start (or the ``hot``
    ids given then) are salted in the join. They are kept beside the
    checkpoint, since the salt is part of the join state's key, and every
    restart uses them.
    """
    hot = _hot_ids(spark, source, COORDINATES_TOPIC, checkpoint, hot)
    if isinstance(source, Transport):
        records = jobs.combine_log(read_topics_stream(spark, source, [COORDINATES_TOPIC]), hot,
                                   read_topics_stream(spark, source, [COLLISIONS_TOPIC]))
    else:
        records = jobs.combine_log(read_log_stream(spark, source), hot)
    return publish_stream(records, transport, COMBINED_TOPIC, checkpoint, available_now)


def run_combine(spark: SparkSession, root: str) -> tuple[Transport, str]:
    """Run the enrichment stream over the table folder's log once; returns where it wrote."""
    transport = _file_transport(spark, "combine")
    checkpoint = f"{transport.root}/_checkpoints/combine"
    start_combine(spark, table_path(root, "topic_log"), transport, checkpoint).awaitTermination()
    return transport, checkpoint


def combine_collision_stream(spark: SparkSession, root: str) -> DataFrame:
    """The combined records the enrichment stream published: key, value."""
    transport, _ = run_combine(spark, root)
    return records_text(read_topics(spark, transport, [COMBINED_TOPIC]))


def _stored_stream(spark: SparkSession, root: str, topics: list[str]) -> DataFrame:
    """The log's messages plus the combined records, as one stream of
    (topic, value_text) holding only JSON-object values."""
    log = read_log_stream(spark, table_path(root, "topic_log")).where(
        F.col("topic").isin([t for t in topics if t != COMBINED_TOPIC]))
    streams = [log]
    if COMBINED_TOPIC in topics:
        transport, _ = run_combine(spark, root)
        streams.append(read_topics_stream(spark, transport, [COMBINED_TOPIC]))
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    decoded = merged.select("topic", to_text("value").alias("value_text"))
    return decoded.where(is_json_object("value_text"))


def _archive(spark: SparkSession, root: str, topics: list[str], records_per_file: int | None = None) -> str:
    """Archive the chosen topics once; returns the archive's folder."""
    out = run_folder(spark, "archive")
    serving.archive_topics(_stored_stream(spark, root, topics), f"{out}/archive", f"{out}/_checkpoint",
                           records_per_file, available_now=True).awaitTermination()
    return f"{out}/archive"


def archive_topics(spark: SparkSession, root: str, topics: list[str] | None = None,
                   records_per_file: int | None = None) -> DataFrame:
    """Archive the chosen topics' JSON values as text, one folder per topic."""
    return serving.read_archive(spark, _archive(spark, root, topics or STORED_TOPICS, records_per_file))


def restore(spark: SparkSession, archive: str, transport: Transport, topics: list[str]) -> None:
    """Publish every archived line to the topic it came from, after the log has lost it.

    The archive holds no keys, so a record's key is the id in its text, or
    null. Records that the topic still holds under that key aren't published
    again, so a restore that stopped halfway can be repeated.
    """
    for topic in topics:
        lines = serving.read_archive(spark, archive).where(F.col("topic") == topic)
        publish_new(lines.select(record_id("line", topic).alias("key"), F.col("line").alias("value")), transport, topic)


def restore_topics(spark: SparkSession, root: str) -> DataFrame:
    """Archive the stored topics, then publish them anew from the archive; returns topic, key, value."""
    transport = _file_transport(spark, "restored")
    restore(spark, _archive(spark, root, STORED_TOPICS), transport, STORED_TOPICS)
    return read_topics(spark, transport, STORED_TOPICS).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def load_collections(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Store the chosen topics' records as documents in one serving table per topic."""
    topics = topics or STORED_TOPICS
    out = run_folder(spark, "collections")
    name = f"load_collections_{out.rsplit('-', 1)[-1]}"
    serving.load_collections(_stored_stream(spark, root, topics), f"{out}/store", f"{out}/_checkpoint",
                             topics, name, available_now=True).awaitTermination()
    frames = [serving.read_collection(spark, f"{out}/store", t).select(F.lit(t).alias("topic"), "_id", "doc")
              for t in topics]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def _reached(spark: SparkSession, out: str, checkpoint: str, ddl: str, fold) -> DataFrame:
    """The rows that the query on ``checkpoint`` has reached with ``jobs.write_changes``."""
    return jobs.folded_changes(spark, out, serving.checkpoint_query_id(spark, checkpoint), ddl, fold).drop("batch_id")


def start_current_records(spark: SparkSession, source: str, topic: str, out: str, checkpoint: str, available_now: bool = True):
    """Start keeping the newest version of each record of ``topic`` in the serving table ``out``."""
    versions = jobs.record_versions(read_log_stream(spark, source), topic)
    return jobs.write_changes(versions, out, checkpoint, jobs.last_version, available_now)


def stored_records(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """The records that ``start_current_records`` keeps, each once: record_id, partition, offset, doc.

    The highest offset is newest within a partition of the log. Between the
    newest messages of several partitions the latest timestamp decides, then
    the highest partition.
    """
    ddl = "record_id string, partition int, offset bigint, timestamp timestamp, doc string"
    newest = F.max_by(F.struct("partition", "offset", "doc"), F.struct("timestamp", "partition"))
    versions = _reached(spark, out, checkpoint, ddl, jobs.last_version)
    return versions.groupBy("record_id").agg(newest.alias("__newest")).select("record_id", "__newest.*")


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every record in the log, from one serving table per topic."""
    out, source = run_folder(spark, "current-records"), table_path(root, "topic_log")
    running = [start_current_records(spark, source, t, f"{out}/{t}", f"{out}/_checkpoints/{t}") for t in _INGEST]
    for query in running:
        query.awaitTermination()
    tables = [stored_records(spark, f"{out}/{t}", f"{out}/_checkpoints/{t}").select(F.lit(t).alias("topic"), "*") for t in _INGEST]
    return reduce(DataFrame.unionByName, tables)


def start_make_counts(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True):
    """Start the running count of party messages per vehicle make, written to ``out`` batch by batch."""
    return jobs.write_changes(jobs.party_make_counts(read_log_stream(spark, source)), out, checkpoint, MAKE_COUNTS, available_now)


def make_counts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """The counts that ``start_make_counts`` has reached."""
    return _reached(spark, out, checkpoint, "vehicle_make string, count bigint", MAKE_COUNTS)


def streaming_make_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of party messages per vehicle make, landed batch by batch."""
    out = run_folder(spark, "make-counts")
    start_make_counts(spark, table_path(root, "topic_log"), f"{out}/changes", f"{out}/_checkpoint").awaitTermination()
    return make_counts(spark, f"{out}/changes", f"{out}/_checkpoint")


def start_recent_children(spark: SparkSession, source: str, topic: str, out: str, checkpoint: str,
                          available_now: bool = True):
    """Start writing to ``out`` the messages of ``topic`` (parties or victims) whose collision message is recent.

    Case ids that hold a large share of the topic at the first start are
    salted in the join; they are kept beside the checkpoint for restarts.
    """
    hot = _hot_ids(spark, source, topic, checkpoint)
    writer = (jobs.recent_child_messages(read_log_stream(spark, source), topic, hot=hot).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _recent_children(spark: SparkSession, root: str, topic: str) -> DataFrame:
    out = run_folder(spark, f"recent-{topic.lower()}")
    start_recent_children(spark, table_path(root, "topic_log"), topic, f"{out}/rows", f"{out}/_checkpoint").awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, value_text string").parquet(f"{out}/rows")


def recent_parties_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Party messages whose collision message is recent, joined as two streams."""
    return _recent_children(spark, root, PARTIES_TOPIC)


def streaming_recent_victims_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Victim messages whose collision message is recent, joined as two streams."""
    return _recent_children(spark, root, VICTIMS_TOPIC)


def start_county_counts(spark: SparkSession, transport: Transport, counties: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True):
    """Start the running count of combined records per county, placed by the county shapes."""
    rows = jobs.parse_combined(read_topics_stream(spark, transport, [COMBINED_TOPIC])).select("longitude", "latitude")
    usable = with_both_coordinates(rows).where(~F.isnan("longitude") & ~F.isnan("latitude"))
    counts = locate_points(usable, counties).groupBy("county_name").agg(F.count(F.lit(1)).alias("collisions"))
    return jobs.write_changes(counts, out, checkpoint, COUNTY_COUNTS, available_now)


def county_counts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """The counts that ``start_county_counts`` has reached."""
    return _reached(spark, out, checkpoint, "county_name string, collisions bigint", COUNTY_COUNTS)


def streaming_county_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of combined records per county, landed batch by batch."""
    transport, _ = run_combine(spark, root)
    out = run_folder(spark, "county-counts")
    start_county_counts(spark, transport, polygons(spark, root), f"{out}/changes", f"{out}/_checkpoint").awaitTermination()
    return county_counts(spark, f"{out}/changes", f"{out}/_checkpoint")


def map_points_from_log(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """Map points from the stored combined records: first ``n`` by case_id,
    longitude, latitude (NaN sorts after every number)."""
    transport, _ = run_combine(spark, root)
    rows = jobs.parse_combined(read_topics(spark, transport, [COMBINED_TOPIC]))
    return cap_rows(with_both_coordinates(rows), n, ["case_id", "longitude", "latitude"]) \
        .select("longitude", "latitude")


def refresh(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Run the whole chain once under ``out`` and return every output.

    Ingest the tables to topics; run the enrichment stream over those
    topics; archive and store the combined, party and victim topics; then
    compute both dashboard reports from the serving tables.
    """
    transport = Transport("parquet", f"{out}/topics")
    ingest(spark, root, transport)

    start_combine(spark, transport, transport, f"{out}/_checkpoints/combine").awaitTermination()

    def stored(*topics: str) -> DataFrame:
        texts = read_topics_stream(spark, transport, list(topics)).select("topic", to_text("value").alias("value_text"))
        return texts.where(is_json_object("value_text"))

    serving.archive_topics(stored(*STORED_TOPICS), f"{out}/archive", f"{out}/_checkpoints/archive",
                           available_now=True).awaitTermination()
    # Each topic is read by a query of its own, so no batch has to be kept for the other topics.
    running = [serving.load_collections(stored(topic), f"{out}/store", f"{out}/_checkpoints/store-{topic}", [topic],
                                        f"refresh_store_{topic}_{out.rsplit('-', 1)[-1]}", available_now=True)
               for topic in STORED_TOPICS]
    for query in running:
        query.awaitTermination()

    parties = serving.read_collection(spark, f"{out}/store", PARTIES_TOPIC)
    combined = serving.read_collection(spark, f"{out}/store", COMBINED_TOPIC)
    victims = serving.read_collection(spark, f"{out}/store", VICTIMS_TOPIC)
    return {
        "topic_records": read_topics(spark, transport, list(_INGEST)),
        "combined_records": read_topics(spark, transport, [COMBINED_TOPIC]),
        "archived_lines": serving.read_archive(spark, f"{out}/archive"),
        "stored_documents": parties.select("_id").unionByName(combined.select("_id"))
        .unionByName(victims.select("_id")),
        "top_makes": top_k(count_by(parties.where(F.col("vehicle_make").isNotNull()), "vehicle_make"),
                           "vehicle_make", 10),
        "map_points": cap_rows(with_both_coordinates(combined), 10_000, ["case_id", "longitude", "latitude"])
        .select("longitude", "latitude"),
    }


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole chain once and report the row count of every output."""
    outputs = refresh(spark, root, run_folder(spark, "refresh"))
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, df in outputs.items()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
