"""SimHash near-duplicates: fingerprints of word shingles, linked by a binary trie self-join.

Two documents link when their 64-bit fingerprints differ in at most
``max_bits`` bits. The join walks a binary trie of the distinct fingerprints:
pairs of nodes go down together, the bits in which their paths differ add up,
and a pair is dropped once they exceed the budget. Of the three thirds of a
fingerprint at least one differs in a third of ``max_bits`` bits at most, so
the walk runs on three tries, each led by another third with that smaller
budget, which prunes near the root and loses no link.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import connected_components, join_forest, pair_blocks, written

SEED = 42
THIRDS = (0, 21, 42)  # first bit of each third, from the top
LEAD = 21             # bits of a leading third in which its own budget holds
LEAF_PAIRS = 64       # node pairs with at most so many leaf pairs are compared directly
CHUNK = 1 << 18       # node pairs that go down at a time


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words, repeats included; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half the hashes; 0 for none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits stand in a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(shingle_hashes(t.as_py(), shingle)) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def _halves(x: np.ndarray, lo: np.ndarray, hi: np.ndarray, level: int) -> np.ndarray:
    """Where each node [lo, hi) of the sorted fingerprints splits at bit ``level``."""
    shift = np.uint64(63 - level)
    first_one = ((x[lo] >> shift) | np.uint64(1)) << shift
    return np.clip(np.searchsorted(x, first_one), lo, hi)


def close_pairs(x: np.ndarray, y: np.ndarray, lead_budget: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted arrays x and y that differ in at most ``budget`` bits,
    and in at most ``lead_budget`` of the leading ones; x with itself gives each pair once."""
    same = x is y
    zero = np.zeros(1, np.int64)
    stack = [(0, zero, zero + len(x), zero, zero + len(y), zero)]
    while stack:
        level, al, ah, bl, bh, d = stack.pop()
        if len(al) > CHUNK:
            half = len(al) // 2
            stack += [(level, *(v[s] for v in (al, ah, bl, bh, d))) for s in (slice(half), slice(half, None))]
            continue
        size = (ah - al) * (bh - bl)
        leaf = (size <= LEAF_PAIRS) | (level == 64)
        if leaf.any():
            n, width = size[leaf], (bh - bl)[leaf]
            node = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(node)) - np.repeat(np.cumsum(n) - n, n)
            i, j = al[leaf][node] + at // width[node], bl[leaf][node] + at % width[node]
            near = np.bitwise_count(x[i] ^ y[j]) <= budget
            if same:
                near &= i < j
            yield i[near], j[near]
        al, ah, bl, bh, d = (v[~leaf] for v in (al, ah, bl, bh, d))
        if not len(al):
            continue
        am, bm = _halves(x, al, ah, level), _halves(y, bl, bh, level)
        twin = same & (al == bl) & (ah == bh)
        steps = [(al, am, bl, bm, d), (am, ah, bm, bh, d), (al, am, bm, bh, d + 1),
                 tuple(v[~twin] for v in (am, ah, bl, bm, d + 1))]
        al, ah, bl, bh, d = (np.concatenate(v) for v in zip(*steps))
        keep = (ah > al) & (bh > bl) & (d <= (lead_budget if level < LEAD else budget))
        stack.append((level + 1, *(v[keep] for v in (al, ah, bl, bh, d))))


def _turned(prints: np.ndarray, third: int) -> np.ndarray:
    """The fingerprints with the bits from ``third`` on in front."""
    return prints if third == 0 else (prints << np.uint64(third)) | (prints >> np.uint64(64 - third))


def fingerprint_links(prints: DataFrame, max_bits: int, cell_rows: int = 4096, limit: int = 65536) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits of each other.

    The upper levels of each trie are walked by Spark: a fingerprint goes to
    the pairs of top nodes that it may meet in, which are groups of about
    ``cell_rows`` rows; larger groups are dealt into blocks. Each group walks
    on below and returns a spanning forest of its links, not every pair.
    """
    lead_budget = max_bits // 3
    rows = prints.count()
    depth = max(lead_budget, min(LEAD, math.ceil(math.log2(max(1, rows / cell_rows)))), 1)
    masks = [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(depth), lead_budget)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for third in THIRDS:
                top = (_turned(own.view(np.uint64), third) >> np.uint64(64 - depth)).astype(np.int64)
                for mask in masks:
                    # Two top nodes within the budget share the cell named by the bits outside a mask.
                    yield pa.record_batch([pa.array(np.full(len(own), third, np.int32)),
                                           pa.array(np.full(len(own), mask, np.int64)), pa.array(top & ~mask), pa.array(own)],
                                          ["third", "mask", "cell", "fingerprint"])

    def walk(group: pa.Table) -> pa.Table:
        third = group["third"][0].as_py()
        own, block = (group[c].to_numpy() for c in ("fingerprint", "block"))
        turned = _turned(own.view(np.uint64), third)
        order = np.argsort(turned)
        turned, own, block = turned[order], own[order], block[order]
        low = block == block.min()
        label = np.arange(len(own))
        if low.all():
            if group["block_a"][0] == group["block_b"][0]:
                for i, j in close_pairs(turned, turned, lead_budget, max_bits):
                    label = join_forest(label, i, j)
        else:
            a, b = np.flatnonzero(low), np.flatnonzero(~low)
            for i, j in close_pairs(turned[a], turned[b], lead_budget, max_bits):
                label = join_forest(label, a[i], b[j])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": own[linked], "b": own[label[linked]]})

    dealt = prints.select("fingerprint").mapInArrow(cells, "third int, mask long, cell long, fingerprint long")
    keys = ["third", "mask", "cell"]
    return pair_blocks(dealt, keys, limit).groupBy(*keys, "block_a", "block_b").applyInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed bigint), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, white space)
    have fingerprint 0 and link like any other. A row whose doc_id is null
    gets the component of its fingerprint but never names one; rows that
    repeat a doc_id each count. Other columns are not read.
    """
    own = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(grouped.select("fingerprint", "component").join(least, "component").drop("component"),
                    "fingerprint").select("doc_id", "fingerprint", "component_id")
