import math
import re
from collections import Counter

import made
import pytest

from crashflow.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, queries, limit):
    """Every query's best documents by scoring each document."""
    docs = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for q, text in queries:
        scores = []
        for d, c in docs:
            m = 25 + 75 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            scores.append((-score, d))
        out += [(q, k + 1, d, -s) for k, (s, d) in enumerate(sorted(x for x in scores if x[0])[:limit])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    found = [(3 * k + 1, t) for k, t in enumerate(made.texts(n=150))]
    return found + [(1000 + k, "the same words again") for k in range(30)] + [(5000, "river stone " * 40000 + "harbour7")]


QUERIES = [(1, "the river STONE the river"), (2, "Größe, señal! 漢字"), (3, "same words"), (4, "harbour7 été3"), (5, "nowhere-found"),
           (6, ""), (7, None), (8, ", .")]


def asked(spark, rows=QUERIES):
    return spark.createDataFrame(rows, "query_id long, text string")


@pytest.mark.parametrize("piece", [search.PIECE_TERMS, 40])
def test_ranking_matches_scoring_every_document(spark, rows, piece, monkeypatch):
    monkeypatch.setattr(search, "PIECE_TERMS", piece)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 3)
    queries = QUERIES + [(100 + k, t) for k, (_, t) in enumerate(rows[:40]) if t]
    index = search.build_index(made.documents(spark, rows))
    got = search.search(index, asked(spark, queries), limit=7)
    assert sorted(map(tuple, got.collect())) == plain(rows, queries, 7)


def test_documents_without_an_id_rank_last_among_equals(spark):
    docs = made.documents(spark, [(None, "green light"), (4, "green light"), (4, "green light"), (9, "seven hills of stone")])
    got = search.search(search.build_index(docs), asked(spark, [(1, "light"), (1, "light")]))
    assert [r["doc_id"] for r in got.orderBy("rank").collect()] == [4, 4, None]


def test_empty_tables(spark):
    none = search.build_index(made.documents(spark, []))
    assert search.search(none, asked(spark)).count() == 0
    some = search.build_index(made.documents(spark, [(1, "a b"), (2, None)]))
    assert search.search(some, asked(spark).where("false")).count() == 0
