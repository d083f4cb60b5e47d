"""The training-corpus pipeline: documents in, stored token ids out.

Each stage takes (spark, docs, folder holding the tables) and works on all
documents that the stage before it kept. All but the last return the columns
of ``documents``. A document without an id passes the stages that look
documents up by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import decontaminate, language, mixing, queries, simhash, tokens
from crashflow.llm.graph import written
from crashflow.session import run_folder
from crashflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which the network reads a language; those without any letter go."""
    net = language.learn_languages(docs.select("text", "lang"))
    return language.identify(docs, net, keep=COLUMNS[1:]).where("lang_pred != 'und'").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group whose SimHash fingerprints differ in at most four bits.

    Texts that share a doc_id are kept or dropped each by itself.
    """
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "text"), shingle=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").distinct()
    members = written(keyed.where("doc_id is not null").select("doc_id", "row").distinct().join(groups, "row"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    later = members.select("row").join(first, "row", "left_anti")
    return keyed.join(later, "row", "left_anti").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or dropped by the rates that bring the mix to its target weights.

    A rate of 1.3 gives one copy, and a second one with a chance of 0.3 that
    a hash of the id decides. Texts that share a doc_id take the least number
    of copies that one of them gets.
    """
    rates = mixing.mix(docs, queries.domain_labels(spark, root), queries.TARGETS)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = rates.groupBy("doc_id").agg(F.min(F.floor(F.col("rate") + chance)).cast("int").alias("copies"))
    taken = docs.join(copies, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def store_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, written as range-coded blocks; returns each document's place in them."""
    path = run_folder(spark, "token-ids")
    tokens.write_tokens(docs, path, queries.TOKENIZER, end=1)
    return tokens.read_tokens(spark, path, tokens.id_checksums, "long").withColumnRenamed("value", "ids_crc32")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = queries.documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return docs
