"""The digests that the named jobs return for whole tables, against plain Python."""

import hashlib
import os
import zlib

import pytest
from test_archives import expected
from test_codes import plain as plain_codes
from test_lines_simhash import expected_lines
from test_passages import brute as brute_passages
from test_search import plain as plain_ranking
from tokenizers import Tokenizer

from crashflow.llm import queries


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return sorted(map(tuple, queries.documents(spark, root).select("doc_id", "text").collect()))


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_removed_passages(spark, root, texts):
    want = [(d, n, gone, spans, sha(kept)) for d, kept, n, gone, spans in brute_passages(texts, 50)]
    assert rows(queries.removed_passages(spark, root)) == sorted(want, key=repr)


def test_deduplicated_lines(spark, root, texts):
    want = [(d, n, dropped, sha(kept)) for d, kept, n, dropped in expected_lines(texts)]
    assert rows(queries.deduplicated_lines(spark, root)) == sorted(want, key=repr)


def test_stored_token_ids(spark, root, texts):
    tokenizer, start, want = Tokenizer.from_file(os.path.expandvars(queries.TOKENIZER)), 0, []
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert rows(queries.stored_token_ids(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32")) == sorted(want, key=repr)


def test_archived_pages(spark, root):
    pages = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html").collect()]
    want = [(page, size, digest, kind, first) for page, kind, first, digest, size, _ in expected(pages)]
    assert rows(queries.archived_pages(spark, root)) == sorted(want, key=repr)


def test_best_documents(spark, root, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    assert rows(queries.best_documents(spark, root)) == sorted(plain_ranking(texts, items, 10), key=repr)


def test_vector_codes(spark, root):
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    books, codes = plain_codes([(r["vec_id"], r["embedding"]) for r in vectors], 16, 64, 2)
    labels, sums = {r["vec_id"]: r["label"] for r in vectors}, {}
    for vec, (_, error) in codes.items():
        sums[labels[vec]] = sums.get(labels[vec], 0) + error
    digest = sha(",".join(map(str, books.reshape(-1).tolist())))
    want = [(vec, code.hex(), error, sums[labels[vec]], digest) for vec, (code, error) in codes.items()]
    assert rows(queries.vector_codes(spark, root)) == sorted(want, key=repr)


def test_groups_and_languages_name_every_row(spark, root, texts):
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_components(spark, root).collect()}
    assert groups.keys() == {d for d, _ in texts} and all(c <= d and len(f) == 16 for d, (f, c) in groups.items())
    for a, b in zip(texts, texts[1:]):
        near = (int(groups[a[0]][0], 16) ^ int(groups[b[0]][0], 16)).bit_count() <= 4
        assert not near or groups[a[0]][1] == groups[b[0]][1]
    known = {r["doc_id"]: r for r in queries.document_languages(spark, root).collect()}
    assert all(known[d]["held_out"] == (zlib.crc32(str(d).encode()) % 5 == 0) for d, _ in texts)
    linked = queries.embedding_components(spark, root).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in linked)
