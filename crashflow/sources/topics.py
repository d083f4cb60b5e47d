"""Readers for keyed message logs: Kafka topics, or Parquet folders with the same columns.

A ``Transport`` names where topics live. In production it is Kafka; a
Parquet transport keeps one folder per topic, holding ``topic, partition,
offset, timestamp, key, value`` like a captured log, so every job runs the
same way on files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.schemas import LOG_SCHEMA

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Upper bounds on one micro-batch, so that replaying a large backlog (a
# backfill with availableNow included) runs as many bounded batches rather
# than one batch holding the whole log.
MAX_BYTES_PER_TRIGGER = 20_000_000_000
MAX_OFFSETS_PER_TRIGGER = 50_000_000


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``format`` is ``kafka`` or ``parquet``.

    For Kafka, ``options`` carries ``kafka.bootstrap.servers`` and any other
    client settings; for Parquet, ``root`` is the folder holding one folder
    per topic.
    """

    format: str = "parquet"
    root: str | None = None
    options: dict = field(default_factory=dict)

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"


def kafka_transport(bootstrap_servers: str, **options) -> Transport:
    return Transport("kafka", None, {"kafka.bootstrap.servers": bootstrap_servers, **options})


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def complete_runs(spark: SparkSession, folder: str) -> list[int]:
    """The numbers by which the completely written subfolders of ``folder`` are named, ascending."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName()) for f in found or [])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A captured log (one Parquet file or folder) as a batch frame."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """A captured log as a stream that replays every message from the start.

    A folder is followed for new files. A single file is read through a
    pattern that matches only it, because the file stream source watches
    folders.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    pattern = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.option("basePath", parent).parquet(pattern)


def read_topics(spark: SparkSession, transport: Transport, topics: list[str]) -> DataFrame:
    """Batch read of whole topics, with the log's columns."""
    if transport.format == "kafka":
        reader = spark.read.format("kafka").option("subscribe", ",".join(topics)) \
            .option("startingOffsets", "earliest")
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*LOG_COLUMNS)
    frames = [spark.read.schema(LOG_SCHEMA).parquet(transport.topic_path(t)) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_topics_stream(spark: SparkSession, transport: Transport, topics: list[str],
                       starting: str = "earliest") -> DataFrame:
    """Stream of the given topics from ``starting`` (the whole backlog by default).

    Parquet topics are opened one stream per folder and combined, since the
    file source follows one folder at a time.
    """
    if transport.format == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(topics)) \
            .option("startingOffsets", starting).option("maxOffsetsPerTrigger", MAX_OFFSETS_PER_TRIGGER)
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*LOG_COLUMNS)
    frames = [spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
              .parquet(transport.topic_path(t)) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_log_columns(records: DataFrame, topic: str) -> DataFrame:
    """Give (key, value) records the log's columns for a Parquet topic.

    Offsets are assigned by the broker in Kafka; a file topic has none, so
    partition and offset stay null and the timestamp is the write time.
    """
    return records.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def records_text(log: DataFrame) -> DataFrame:
    """Key and value of log rows as text columns."""
    return log.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
