"""The operators applied to the tables of one folder, with production parameters.

Each function takes (spark, folder holding the tables) and returns what its
operator finds, with texts and ids summed up as checksums.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import (archives, caps, codes, decontaminate, language, lines, mixing, ngrams, passages, search, secrets,
                           simhash, tokens)
from crashflow.llm.graph import written
from crashflow.session import run_folder
from crashflow.sources.tables import table_path

TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def domain_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, poor or good."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that nine tenths of the tokens are good and none toxic."""
    return mixing.mix(documents(spark, root), domain_labels(spark, root), TARGETS)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, be it with other numbers, names or units."""
    return decontaminate.contaminated(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the passwords, keys and tokens in each document."""
    found = secrets.find_secrets(documents(spark, root))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secrets.BASE_RULES]))
    return found.select("doc_id", *[count(r.kind) for r in secrets.BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids, read the files back and sum up each document's ids."""
    path = run_folder(spark, "token-ids")
    tokens.write_tokens(documents(spark, root), path, TOKENIZER, end=1)
    return tokens.read_tokens(spark, path, tokens.id_checksums, "long").withColumnRenamed("value", "ids_crc32")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a network that never saw the held-out fifth."""
    docs = documents(spark, root)
    net = language.learn_languages(docs.where(~held_out()).select("text", "lang"))
    return language.identify(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(documents(spark, root), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors linked at a cosine of 0.9 or more."""
    return caps.near_duplicates(spark.read.parquet(table_path(root, "embeddings")), min_cosine=0.9)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that an earlier document holds."""
    return lines.deduplicate_lines(documents(spark, root), min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 50-byte strings that start in an earlier document."""
    return passages.remove_repeats(documents(spark, root), length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words follow the word pairs of the whole corpus."""
    return ngrams.score_documents(documents(spark, root))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    items = spark.read.parquet(table_path(root, "benchmark")).withColumnRenamed("item_id", "query_id")
    return search.search(search.build_index(documents(spark, root)), items).withColumnRenamed("query_id", "item_id")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's 16-byte code, its error, and the errors summed over its label."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    books = codes.learn_codebooks(vectors, parts=16, entries=64, rounds=2)
    coded = written(codes.encode(vectors, books, keep=("label",)), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("total").cast("long").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, find it again through the capture index and read its record back."""
    pages, path = spark.read.parquet(table_path(root, "pages")), run_folder(spark, "archives")
    index = archives.write_index(archives.write_archives(pages, path), path)
    found = archives.read_records(archives.look_up(index, path, pages.select("url")), path, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
