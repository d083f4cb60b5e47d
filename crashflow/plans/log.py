"""Jobs over the keyed message log: decoding, parsing and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.records import parse_json
from crashflow.operators import log as ops
from crashflow.operators.reports import count_by, top_k
from crashflow.schemas import COLLISIONS_TOPIC, COORDINATES_TOPIC, PARTIES_TOPIC, PARTY_SCHEMA
from crashflow.sources.tables import read_table

LOG_BACKLOG_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_log GROUP BY topic, partition
"""


def log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_log")


def decode_log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its key and value decoded as UTF-8 text."""
    return ops.decode(log(spark, root))


def log_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: what a replay from the earliest offset reads."""
    return ops.backlog_summary(log(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once: same topic, key and value at several offsets."""
    return ops.repeated_deliveries(log(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Collision and coordinate messages whose value is not one JSON object."""
    return ops.bad_messages(log(spark, root), COLLISIONS_TOPIC, COORDINATES_TOPIC) \
        .select("topic", "partition", "offset", "value_text")


def parse_coordinate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates-topic values parsed permissively into case_id, latitude, longitude."""
    return ops.parse_messages(log(spark, root), COORDINATES_TOPIC)


def parse_collision_messages(spark: SparkSession, root: str) -> DataFrame:
    """Collisions-topic values parsed permissively into the 73 collision columns."""
    return ops.parse_messages(log(spark, root), COLLISIONS_TOPIC)


def parse_party_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parties-topic values parsed permissively into the 17 party columns."""
    return ops.parse_messages(log(spark, root), PARTIES_TOPIC)


def key_payload_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Collision and coordinate messages whose key differs from the case_id inside."""
    return ops.key_payload_mismatches(log(spark, root), COLLISIONS_TOPIC, COORDINATES_TOPIC)


def party_documents(spark: SparkSession, root: str) -> DataFrame:
    """Party messages whose value is a JSON object, as the documents a serving table stores."""
    objects = ops.object_messages(log(spark, root), PARTIES_TOPIC)
    v = parse_json("value_text", PARTY_SCHEMA)
    return objects.select(F.col("value_text").alias("doc"), v["vehicle_make"].alias("vehicle_make"))


def top_makes_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent makes over the stored party documents (every delivery counts)."""
    docs = party_documents(spark, root).where(F.col("vehicle_make").isNotNull())
    return top_k(count_by(docs, "vehicle_make"), "vehicle_make", 10)
