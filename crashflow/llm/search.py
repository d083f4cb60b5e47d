"""Ranked search by words over a length-stratified index.

A document's score depends on its length only through one integer, its
normaliser. Documents with equal normalisers form a stratum, in which each
posting's impact depends on nothing but how often the term occurs. So the
index keeps the postings of a stratum in runs of equal frequency, and a search
works out an impact once for a whole run. The highest frequency of each term
bounds what a stratum can score; strata are visited from the highest bound
down, and those that can't reach the results found so far are passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.graph import written

# Terms are runs of ASCII letters, digits and all characters from U+0080 on; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
FLAT, SLOPE = 25, 75     # percent of the normaliser that is fixed, and that follows the length
PIECE_TERMS = 1 << 21    # words of the documents in one piece of a stratum, on average
BLOCK_QUERIES = 1024     # queries answered in one pass over the index
NO_ID = (1 << 63) - 1    # stands for a null doc_id, after every other
INDEX = ("m long, docs array<long>, terms array<long>, counts array<int>, sizes array<int>, members array<int>")


def term_list(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(TERM_BYTES).split()


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array([len(term_list(x or b"")) for x in batch["text"].to_pylist()], pa.int64())], ["n"])


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of each document's distinct terms."""
    for batch in batches:
        found = [Counter(term_list(x or b"")) for x in batch["text"].to_pylist()]
        terms = [np.fromiter(map(xxhash.xxh3_64_intdigest, c), np.uint64, len(c)).view(np.int64) for c in found]
        counts = [np.fromiter(c.values(), np.int32, len(c)) for c in found]
        yield pa.record_batch([batch["doc_id"], pa.array([sum(c.values()) for c in found], pa.int64()),
                               _lists(terms, pa.int64()), _lists(counts, pa.int32())], ["doc_id", "n", "terms", "counts"])


def _build_piece(group: pa.Table) -> pa.Table:
    """One index row: the group's postings in runs of equal term and frequency, terms ascending."""
    terms, counts = (group[c].combine_chunks() for c in ("terms", "counts"))
    member = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(terms.offsets.to_numpy()))
    term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    order = np.lexsort((count, term))
    term, count = term[order], count[order]
    starts = np.flatnonzero((np.diff(term, prepend=term[0] - 1) != 0) | (np.diff(count, prepend=0) != 0))
    sizes = np.diff(starts, append=len(term)).astype(np.int32)
    return pa.table({"m": group["m"][:1], "docs": _lists([group["doc_id"].to_numpy()], pa.int64()),
                     "terms": _lists([term[starts]], pa.int64()), "counts": _lists([count[starts]], pa.int32()),
                     "sizes": _lists([sizes], pa.int32()), "members": _lists([member[order]], pa.int32())})


def build_index(docs: DataFrame) -> DataFrame:
    """The index over ``docs`` (``doc_id``, ``text``), written to the shared folder.

    A row is a stratum, or a piece of one with very many words: its normaliser
    ``m``, the ids of its documents, and for each run of postings the term's
    hash, its frequency, the run's size and its members' places among the
    documents. Texts without any term are not indexed.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                      F.col("text").cast("string").cast("binary").alias("text"))
    lengths = written(own.select("text").mapInArrow(_count_terms, "n long").where("n > 0")
                      .groupBy("n").agg(F.count(F.lit(1)).alias("docs")), "text-lengths")
    total = lengths.agg(F.sum("docs"), F.sum(F.expr("cast(n as decimal(38,0)) * docs"))).first()
    n_docs, n_terms = total[0] or 0, int(total[1] or 1)
    m = F.expr(f"{FLAT} + cast(n as decimal(19,0)) * {SLOPE * n_docs}BD div {n_terms}BD").cast("long")
    pieces = lengths.withColumn("m", m)
    pieces = written(pieces.join(pieces.groupBy("m").agg(F.ceil(F.sum(F.col("n") * F.col("docs")) / PIECE_TERMS).alias("pieces")), "m")
                     .select("n", "m", "pieces"), "strata")
    hashed = own.mapInArrow(_hash_terms, "doc_id long, n long, terms array<long>, counts array<int>").where("n > 0")
    dealt = hashed.join(pieces, "n").withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces"))
    return written(dealt.select("m", "piece", "doc_id", "terms", "counts").groupBy("m", "piece")
                   .applyInArrow(_build_piece, INDEX), "search-index")


class Queries:
    """A block of queries as numbered terms with weights."""

    def __init__(self, keys: list[tuple], texts: list[bytes]):
        self.keys = keys
        found = [Counter(xxhash.xxh3_64_intdigest(t) for t in term_list(x)) for x in texts]
        self.terms = np.unique(np.array([t for c in found for t in c], np.uint64).view(np.int64))
        self.own = [np.searchsorted(self.terms, np.array(list(c), np.uint64).view(np.int64)) for c in found]
        self.repeats = [np.array(list(c.values()), np.int64) for c in found]

    def weigh(self, n_docs: int, holding: dict[int, int]) -> None:
        """Set each query's term weights from the number of documents that hold a term."""
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                           for t in self.terms.tolist()], np.int64)
        self.weights = [weight[own] * repeats for own, repeats in zip(self.own, self.repeats)]


def _impacts(counts: np.ndarray, m: int) -> np.ndarray:
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


class Stratum:
    """The postings of an index row that concern a block of queries."""

    def __init__(self, row: dict, queries: Queries):
        ends = np.cumsum(row["sizes"], dtype=np.int64)
        place = np.minimum(np.searchsorted(queries.terms, row["terms"]), len(queries.terms) - 1)
        runs = np.flatnonzero(queries.terms[place] == row["terms"])
        term, sizes = place[runs], row["sizes"][runs].astype(np.int64)
        impact = _impacts(row["counts"][runs], row["m"])
        before = np.cumsum(sizes) - sizes
        at = np.repeat(ends[runs] - sizes - before, sizes) + np.arange(sizes.sum())
        self.docs, self.members, self.impact = row["docs"], row["members"][at], np.repeat(impact, sizes)
        # Runs of a term follow each other with rising frequency, so its last run has the highest impact.
        self.start = np.zeros(len(queries.terms), np.int64)
        self.size, self.top = self.start.copy(), self.start.copy()
        self.top[term] = impact
        np.add.at(self.size, term, sizes)
        self.start[term[::-1]] = before[::-1]
        self.bounds = np.array([int(w @ self.top[own]) for own, w in zip(queries.own, queries.weights)], np.int64)

    def scores(self, own: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every document for the query with these terms."""
        out = np.zeros(len(self.docs), np.int64)
        for term, weight in zip(own.tolist(), weights.tolist()):
            run = slice(self.start[term], self.start[term] + self.size[term])
            out[self.members[run]] += weight * self.impact[run]
        return out


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for k in range(batch.num_rows):
        yield {name: batch[name][k].as_py() if name == "m" else batch[name][k].values.to_numpy() for name in batch.schema.names}


def search(index: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the ``limit`` best documents for each of the ``queries`` (``query_id``, ``text``).

    A score is a sum over the query's terms, repeats included; equal scores
    rank by ascending doc_id, and documents without any of the terms are left
    out. Queries without terms, or whose terms no document holds, get no row.
    Rows that repeat both id and text are one query; those that share only
    the id are answered each by itself. Documents without an id rank last
    among equals. Queries are answered in blocks of fixed size, each in one
    pass over the whole index, so only one block is held at a time.
    """
    session = index.sparkSession
    sizes = index.agg(F.sum(F.size("docs")).alias("n")).first()["n"]
    id_type = queries.schema["query_id"].dataType.simpleString()
    asked = queries.select("query_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    n_blocks = math.ceil(asked.count() / BLOCK_QUERIES) if sizes else 0
    blocks = written(asked.withColumn("block", F.pmod(F.xxhash64("query_id", "text"), F.lit(max(1, n_blocks)))), "queries")
    found = session.createDataFrame([], f"query_id {id_type}, rank int, doc_id long, score long")
    for block in range(n_blocks):
        rows = blocks.where(F.col("block") == block).orderBy("query_id", "text").collect()
        part = Queries([r["query_id"] for r in rows], [r["text"].encode("utf-8", "surrogatepass") for r in rows])
        if len(part.terms):
            found = found.unionByName(_search_block(index, part, sizes, limit, id_type))
    return found


def _search_block(index: DataFrame, queries: Queries, n_docs: int, limit: int, id_type: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for row in _rows(batch):
                place = np.minimum(np.searchsorted(queries.terms, row["terms"]), len(held) - 1)
                mine = queries.terms[place] == row["terms"]
                np.add.at(held, place[mine], row["sizes"][mine])
        yield pa.record_batch([pa.array(queries.terms), pa.array(held)], ["term", "docs"])

    holding = index.select("terms", "sizes").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    queries.weigh(n_docs, dict(map(tuple, holding)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries.keys)
        for batch in batches:
            strata = [Stratum(row, queries) for row in _rows(batch)]
            bounds = np.stack([s.bounds for s in strata])
            for q, order in enumerate(np.argsort(-bounds, axis=0, kind="stable").T):
                scores, docs = best[q]
                for k in order.tolist():
                    least = scores[-1] if len(scores) == limit else 1
                    if bounds[k, q] < least:
                        break
                    got = strata[k].scores(queries.own[q], queries.weights[q])
                    hit = np.flatnonzero(got >= least)
                    scores, docs = np.concatenate([scores, got[hit]]), np.concatenate([docs, strata[k].docs[hit]])
                    top = np.lexsort((docs, -scores))[:limit]
                    scores, docs = scores[top], docs[top]
                best[q] = scores, docs
        number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.record_batch([pa.array(number), pa.array(np.concatenate([none, *(d for _, d in best)])),
                               pa.array(np.concatenate([none, *(s for s, _ in best)]))], ["number", "doc_id", "score"])

    places = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    ranked = index.mapInArrow(visit, "number long, doc_id long, score long").withColumn("rank", places).where(F.col("rank") <= limit)
    names = index.sparkSession.createDataFrame(list(enumerate(queries.keys)), f"number long, query_id {id_type}")
    return ranked.join(F.broadcast(names), "number").select(
        "query_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
