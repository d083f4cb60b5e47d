import random

from made import documents, sentence

import corpus_pipeline


def test_each_stage_keeps_clean_documents_and_the_last_stores_them(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Made-up texts without a letter, and without an id.
    odd = spark.createDataFrame([(90001, "12 -- 34", None, None, 8), (None, "a text with no id", "en", "x", 17)], docs.schema)
    docs, counts = docs.unionByName(odd), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        counts.append(docs.count())
        assert docs.columns == columns or len(counts) == len(corpus_pipeline.STAGES)
        if len(counts) < len(corpus_pipeline.STAGES):
            assert docs.where("doc_id = 90001").count() == 0
            assert docs.where("doc_id is null").count() == 1
    known, single, clean, mixed, stored = counts
    assert known == 1001 and 800 < single < known and 0.9 * single < clean < single and stored == mixed
    spark.catalog.clearCache()


def test_run_over_the_smallest_tables(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_texts_that_share_an_id_are_kept_each_by_itself(spark):
    rng = random.Random(2)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    docs = documents(spark, [(1, a), (5, a), (5, b), (5, c), (7, c), (None, a)]).selectExpr(
        "doc_id", "text", "lang", "source", "10L n_chars")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, a), (5, b), (5, c), (None, a)} and len(kept) == 4


def test_stages_on_an_empty_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    none = spark.read.parquet(f"{root}/documents.parquet").where("false")
    assert [stage(spark, none, root).count() for _, stage in corpus_pipeline.STAGES] == [0] * len(corpus_pipeline.STAGES)
