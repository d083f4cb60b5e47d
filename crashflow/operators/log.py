"""Operators over the keyed message log: decoding, parsing and log health checks.

Each works on a batch frame or a stream with the log's columns
(topic, partition, offset, timestamp, key, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashflow.functions.records import as_key, is_json_object, parse_json, parsed_fields, to_text
from crashflow.schemas import TOPIC_SCHEMAS


def decode(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping each message's place in the log."""
    return log.select("topic", "partition", "offset", "timestamp",
                      to_text("key").alias("key_text"), to_text("value").alias("value_text"))


def of_topics(log: DataFrame, *topics: str) -> DataFrame:
    """Messages of the given topics (a filter the Parquet scan applies)."""
    return log.where(F.col("topic").isin(list(topics)))


def parse_messages(log: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one topic's message values, one per message, repeats included.

    Values are decoded as UTF-8 and parsed permissively against the topic's
    fixed schema: exact, case-sensitive field names; unknown fields ignored;
    absent or mistyped fields null; the last of a repeated field wins; a
    value that is not one JSON object gives a row of nulls. ``keep`` names
    log columns to carry along in front.
    """
    return of_topics(log, topic).select(*keep, parsed_fields(to_text("value"), TOPIC_SCHEMAS[topic]))


def record_id(text: str, topic: str) -> Column:
    """The id inside a record's JSON text, the first field of its topic's schema, as text; null if there is none."""
    first = TOPIC_SCHEMAS[topic][0]
    return as_key(parse_json(text, StructType([first]))[first.name])


def backlog_summary(log: DataFrame) -> DataFrame:
    """Per topic and partition: messages, offset and time range, null keys and values."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


def repeated_deliveries(log: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same topic, key bytes and value bytes.

    Grouping treats a null key or value as equal to another null. Partial
    aggregation happens before the shuffle, so a popular (key, value) pair is
    counted on every task and only the partial counts move.
    """
    groups = log.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", to_text("key").alias("key_text"), to_text("value").alias("value_text"),
        "copies", "first_offset", "last_offset")


def bad_messages(log: DataFrame, *topics: str) -> DataFrame:
    """Messages whose value is null, empty, malformed or JSON other than one object."""
    decoded = of_topics(log, *topics).select("topic", "partition", "offset",
                                             to_text("value").alias("value_text"))
    return decoded.where(~is_json_object("value_text"))


def object_messages(log: DataFrame, *topics: str) -> DataFrame:
    """Messages whose value is one JSON object, with the value decoded as text."""
    decoded = of_topics(log, *topics).select("topic", "partition", "offset", "timestamp",
                                             to_text("key").alias("key_text"),
                                             to_text("value").alias("value_text"))
    return decoded.where(is_json_object("value_text"))


def key_payload_mismatches(log: DataFrame, *topics: str) -> DataFrame:
    """Messages whose key text differs from the case_id in the value (null-safe).

    The text 'None' is text, not null; a null on one side only is a mismatch.
    """
    frames = []
    for topic in topics:
        parsed = parse_messages(log, topic, keep=("topic", "partition", "offset", "key"))
        frames.append(parsed.select("topic", "partition", "offset",
                                    to_text("key").alias("key_text"), "case_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(~F.col("key_text").eqNullSafe(F.col("case_id")))
