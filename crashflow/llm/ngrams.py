"""Language-model scores by stupid backoff over n-gram count tables.

Counts cover all documents, but a document's own pairs don't vouch for it: a
pair of words counts as often as it stands in other documents. Where no other
document has it, the score backs off to the word's share of the corpus, at a
discount. So texts that resemble nothing else score low, and repeated ones high.

The pairs of all documents are partitioned by hash. Each partition counts its
pairs, joins the counts to the same pairs in every document and returns sums
per document. Two bounded tables go to every task: the counts of the most
frequent words, and those of the pairs of very frequent words. They score the
pairs that would otherwise fill one partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import written
from crashflow.llm.packs import PACKED, deal, digits, pack, unpack

KNOWN_WORDS = 100_000     # most frequent words whose counts go to every task
VERY_FREQUENT = 1000      # a word this frequent stands for a thousandth of the corpus or more
SHARD_WORDS = 1_500_000   # pairs that meet in one task, on average
LEAST_SHARDS = 64         # shards of a small corpus
FAN = 256                 # shards to which the words of a batch are dealt in one step, at most
BATCH_WORDS = 1_000_000   # words that are packed together
WORD_CACHE = 300_000      # hashes of words that a worker remembers
BACKOFF = 0.4             # factor of a score that falls back to the shorter n-gram
NO_WORD = (1 << 62) - 1   # stands before a document's first word
NO_ID = (1 << 63) - 1     # stands for a null doc_id


class Words:
    """Texts as arrays of word keys: the rank of a frequent word, else its hash."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.order = np.argsort(frequent)
        self.sorted = frequent[self.order]
        self.number: dict[bytes, int] = {}
        self.hashes: list[int] = []

    def batches(self, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(document ids, words of each, keys of all words) for about ``BATCH_WORDS`` words at a time."""
        docs, counts, codes = [], [], []

        def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            known = np.array(self.hashes, np.int64)
            if len(self.sorted):
                at = np.minimum(np.searchsorted(self.sorted, known), len(self.sorted) - 1)
                known = np.where(self.sorted[at] == known, self.order[at], known)
            ids = np.array([NO_ID if d is None else d for d in docs], np.int64)
            return ids, np.array(counts, np.int64), known[np.array(codes, np.int64)]

        for batch in rows:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                for w in words:
                    code = self.number.get(w)
                    if code is None:
                        # Hashes lie above all ranks.
                        code = self.number[w] = len(self.hashes)
                        self.hashes.append(xxhash.xxh64_intdigest(w) >> 2 | 1 << 61)
                    codes.append(code)
                docs.append(doc)
                counts.append(len(words))
                if len(codes) >= BATCH_WORDS:
                    yield joined()
                    docs, counts, codes = [], [], []
                    if len(self.hashes) > WORD_CACHE:
                        self.number, self.hashes = {}, []
        if docs:
            yield joined()


def _pairs(counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, predecessor) of every word."""
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.full(len(keys), NO_WORD)
    before[1:] = np.where(owner[1:] == owner[:-1], keys[:-1], NO_WORD)
    return owner, before


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, n_next): how often each hashed word stands in all documents, and how often before another word."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, keys in Words(np.empty(0, np.int64)).batches(rows):
            word, place, n = np.unique(keys, return_inverse=True, return_counts=True)
            ends = np.bincount(place[np.cumsum(counts)[counts > 0] - 1], minlength=len(word))
            yield pa.record_batch([pa.array(x.astype(np.int64)) for x in (word, n, n - ends)], ["word", "n", "n_next"])

    return docs.mapInArrow(run, "word long, n long, n_next long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_next").alias("n_next"))


def frequent_pairs(docs: DataFrame, frequent: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and counts of the pairs among the ``top`` first frequent words; ``top`` squared at most."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, keys in Words(frequent).batches(rows):
            _, before = _pairs(counts, keys)
            some = (before < top) & (keys < top)
            pair, n = np.unique(before[some] * top + keys[some], return_counts=True)
            yield pa.record_batch([pa.array(pair), pa.array(n.astype(np.int64))], ["pair", "n"])

    found = docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("pair")
    return found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, score): the mean natural logarithm of the scores of a document's words.

    Words stand between white space, with A-Z in lower case. After its
    predecessor, a word scores the number of such pairs in other documents by
    that of all pairs with this predecessor. If no other document has the
    pair, it scores ``BACKOFF`` times its share of all words, and a document's
    first word that share alone. A null or empty text has no words and a null
    score. Rows that repeat a doc_id, or have none, are scored together; pairs
    of very frequent words still count for each other between such rows.
    Other columns are not read.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = written(word_counts(own), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    rows = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    frequent, counts, nexts = (np.array([r[c] for r in rows], np.int64) for c in ("word", "n", "n_next"))
    top = int((counts * VERY_FREQUENT >= total).sum())
    pairs, pair_counts = frequent_pairs(own, frequent, top)
    shards = max(LEAST_SHARDS, math.ceil(total / SHARD_WORDS))
    base, n_digits = digits(shards, FAN)
    width = base ** (n_digits - 1)

    def place(keys: list[np.ndarray]) -> np.ndarray:
        """The shard of each pair. All pairs that end in the same rare word meet, so that their shard can count it."""
        before, word = keys
        spot = np.where(word < len(counts), before * np.uint64(1_000_003) + word, word) * np.uint64(0x9E3779B97F4A7C15)
        return ((spot ^ spot >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs to look up; and, in shards below 0, what the tables at hand already tell of each document."""
        for number, (docs, lengths, word) in enumerate(Words(frequent).batches(batches)):
            owner, before = _pairs(lengths, word)
            near, start = (before < top) & (word < top), (before == NO_WORD) & (word < len(counts))
            found, times = np.unique(owner[near] * top * top + before[near] * top + word[near], return_counts=True)
            doc, pair = np.divmod(found, max(1, top * top))
            others = pair_counts[np.searchsorted(pairs, pair)] - times
            score = np.where(others > 0, np.log(np.maximum(others, 1) / nexts[pair // max(1, top)]),
                             np.log(BACKOFF * counts[pair % max(1, top)] / total))
            sums = np.bincount(doc, score * times, len(docs)) + np.bincount(owner[start], np.log(counts[word[start]] / total), len(docs))
            yield pack(np.full(len(docs), -1 - number % LEAST_SHARDS), docs, np.arange(len(docs)), [lengths.view(np.uint64), sums.view(np.uint64)])
            rest = ~(near | start)
            if rest.any():
                keys = [before[rest].view(np.uint64), word[rest].view(np.uint64)]
                yield pack(place(keys) // width, docs, owner[rest], keys)

    def look_up(group: pa.Table) -> pa.Table:
        """Sums of scores for each document; and rare predecessors of found pairs, whose counts are still to be taken off."""
        docs, keys = unpack(group)
        if group["shard"][0].as_py() < 0:
            return pa.table({"doc_id": docs, "n_words": keys[0].view(np.int64), "score": keys[1].view(np.float64),
                             "word": pa.nulls(len(docs), pa.int64())})
        before, word = (k.view(np.int64) for k in keys)
        order = np.lexsort((docs, before, word))
        docs, before, word = docs[order], before[order], word[order]
        new_word = np.diff(word, prepend=-1) != 0
        new_pair = new_word | (np.diff(before, prepend=-1) != 0)
        new_own = new_pair | (np.diff(docs, prepend=docs[0]) != 0)
        n_word, n_pair, n_own = (np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]
                                 for new in (new_word, new_pair, new_own))
        known = word < len(counts)
        n_word[known] = counts[word[known]]
        first = before == NO_WORD
        hit = (n_pair > n_own) & ~first
        score = np.log(np.where(hit, n_pair - n_own, np.where(first, 1, BACKOFF) * n_word / total))
        near = hit & (before < len(counts))
        score[near] -= np.log(nexts[before[near]])
        some, at = np.unique(docs, return_inverse=True)
        open_ = hit & ~near
        return pa.table({"doc_id": np.concatenate([some, docs[open_]]), "n_words": np.zeros(len(some) + open_.sum(), np.int64),
                         "score": np.concatenate([np.bincount(at, score), np.zeros(open_.sum())]),
                         "word": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(before[open_])])})

    dealt = deal(own.mapInArrow(spread, PACKED), base, n_digits, math.ceil(total / BATCH_WORDS), place)
    found = written(dealt.groupBy("shard").applyInArrow(look_up, "doc_id long, n_words long, score double, word long"), "pair-scores")
    rare = found.where("word is not null").select("doc_id", "word").join(words.select("word", "n_next"), "word").select(
        "doc_id", F.lit(0).cast("long").alias("n_words"), (-F.log("n_next")).alias("score"))
    sums = found.where("word is null").drop("word").unionByName(rare).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("score").alias("sum"))
    return sums.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words",
                       F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score"))
