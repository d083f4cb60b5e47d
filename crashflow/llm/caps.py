"""Embedding near-duplicates with spherical-cap filters.

A filter is a cap of the unit sphere: all vectors whose inner product with
its direction exceeds a threshold. Directions come from a product code: the
(randomly turned) space is cut into two halves, each with its own random code
words, and every pair of code words is a direction. Its inner product is a
sum of two terms, so a vector is list-decoded to all filters that it exceeds
from two short score lists. Vectors that share a filter are compared exactly.

Larger tables need narrower caps, and narrower caps need more of them to find
the same pairs. So the threshold is measured, not assumed: pairs at the wanted
cosine are drawn at random, and it is lowered until enough of them meet.
Several codes with turns of their own miss different pairs, so together they
need fewer filters than a single one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import connected_components, join_forest, pair_blocks, written

RECALL = 0.97        # share of pairs at the least cosine that must meet in a filter
CODES = 8            # product codes that share this task
TRIALS = 1000        # pairs drawn to measure that share
CAP_VECTORS = 4096   # vectors in one filter, on average over the sphere
MOST_WORDS = 1 << 13  # code words of a half, so that the codes fit in a task
TILE = 1024          # rows of a block of cosines


@dataclass
class ProductCode:
    """Filter directions as all pairs of code words of two halves of the turned space."""

    turn: np.ndarray
    first: np.ndarray
    second: np.ndarray
    threshold: float

    def scores(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores with the first half's words, the second half's from the highest down, and which words those are."""
        turned = unit @ self.turn
        a, b = turned[:, :self.first.shape[1]] @ self.first.T, turned[:, self.first.shape[1]:] @ self.second.T
        order = np.argsort(-b, axis=1)
        return a, np.take_along_axis(b, order, 1), order

    def decode(self, scores: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter whose threshold a row exceeds."""
        a, ranked, order = scores
        row, word = np.nonzero(a + ranked[:, :1] > self.threshold)
        rows, filters, rank = [row], [word * len(self.second) + order[row, 0]], 1
        while len(row) and rank < len(self.second):
            more = a[row, word] + ranked[row, rank] > self.threshold
            row, word = row[more], word[more]
            rows.append(row)
            filters.append(word * len(self.second) + order[row, rank])
            rank += 1
        return np.concatenate(rows), np.concatenate(filters)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def random_pairs(dim: int, cosine: float, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` pairs of unit vectors at exactly this cosine."""
    x, z = _unit(rng.standard_normal((n, dim))), rng.standard_normal((n, dim))
    if dim == 1:
        return x, x
    z = _unit(z - (z * x).sum(1, keepdims=True) * x)
    return x, cosine * x + np.sqrt(1 - cosine * cosine) * z


def random_codes(dim: int, n: int, words: int, threshold: float, seed: int) -> list[ProductCode]:
    """``n`` product codes with so many words in each half; the same ones for the same arguments."""
    rng, out = np.random.default_rng([seed, dim, words]), []
    for _ in range(n):
        halves = [rng.standard_normal((words, half)) for half in (dim - dim // 2, dim // 2)]
        out.append(ProductCode(np.linalg.qr(rng.standard_normal((dim, dim)))[0],
                               *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves), threshold))
    return out


def calibrate(dim: int, vectors: int, min_cosine: float, seed: int) -> tuple[int, int, float]:
    """(codes, words of a half, threshold) whose filters are small enough and find pairs at ``min_cosine`` with the wanted recall.

    Up to ``CAP_VECTORS`` vectors share a single filter, which finds every pair.
    """
    if vectors <= CAP_VECTORS or dim == 1:
        return 1, 1, -2.0
    pairs = np.concatenate(random_pairs(dim, min_cosine, TRIALS, np.random.default_rng([seed, dim])))
    each, words, threshold, load = 1 - (1 - RECALL) ** (1 / CODES), 1, 1.4, vectors
    while load > CAP_VECTORS and words < MOST_WORDS:
        words *= 2
        code = random_codes(dim, 1, words, threshold + 0.15, seed)[0]
        scores, met = code.scores(pairs), 0.0
        while met < each:
            # Lowering the threshold step by step keeps the lists short.
            code.threshold -= 0.01
            row, cap = code.decode(scores)
            name, left = (row % TRIALS) * words * words + cap, row < TRIALS
            met = len(np.unique(np.intersect1d(name[left], name[~left]) // (words * words))) / TRIALS
        threshold, load = code.threshold, vectors * len(row) / (2 * TRIALS) / (words * words)
    return CODES, words, threshold


def list_decode(unit: np.ndarray, codes: list[ProductCode]) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter of any code that a row of ``unit`` exceeds, by row and filter."""
    found = [code.decode(code.scores(unit)) for code in codes]
    row = np.concatenate([r for r, _ in found])
    cap = np.concatenate([f + k * len(codes[k].first) * len(codes[k].second) for k, (_, f) in enumerate(found)])
    order = np.lexsort((cap, row))
    return row[order], cap[order]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def cap_members(classes: DataFrame, min_cosine: float, seed: int) -> DataFrame:
    """One row for each vector and each filter that it exceeds, with the vector's bytes and the list of all its filters."""
    plans = {r["dim"]: calibrate(r["dim"], r["n"], min_cosine, seed)
             for r in classes.groupBy(F.size("embedding").alias("dim")).agg(F.count(F.lit(1)).alias("n")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {}
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            for dim in np.unique(lengths).tolist():
                if dim not in codes:
                    codes[dim] = random_codes(dim, *plans[dim], seed)
                part = batch.filter(pa.array(lengths == dim))
                values = part["embedding"].flatten().to_numpy().reshape(-1, dim)
                row, cap = list_decode(_unit(values.astype(np.float64)), codes[dim])
                ends = np.cumsum([0, *np.bincount(row, minlength=len(values))]).astype(np.int32)
                out = pa.table({"vec_id": part["vec_id"], "vector": pa.array([v.tobytes() for v in values], pa.binary()),
                                "copies": part["copies"], "caps": pa.ListArray.from_arrays(pa.array(ends), pa.array(cap.astype(np.int32)))})
                for at in range(0, len(row), 4096):
                    some = slice(at, at + 4096)
                    yield from (out.take(pa.array(row[some])).append_column("cap", pa.array(cap[some].astype(np.int32)))
                                .append_column("dim", pa.array(np.full(len(row[some]), dim, np.int32))).combine_chunks().to_batches())

    return classes.mapInArrow(run, "vec_id long, vector binary, copies long, caps array<int>, cap int, dim int")


def _earlier(group: pa.Table, cap: int) -> np.ndarray:
    """0/1 matrix of the filters before ``cap`` that hold each row."""
    lists = group["caps"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    value = lists.flatten().to_numpy()
    row, value = row[value < cap], value[value < cap]
    names, column = np.unique(value, return_inverse=True)
    out = np.zeros((len(lists), max(1, len(names))), np.float32)
    out[row, column] = 1
    return out


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9, limit: int = 16384, seed: int = 7) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors (``vec_id``, ``embedding``) link at a cosine of ``min_cosine`` or
    more in double precision. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id reachable, and ``kept``
    marks the row that has it. Equal vectors are compared once, and each
    linked pair is counted in the first filter that holds both, so links are
    counted without being listed. Tables of up to ``CAP_VECTORS`` distinct
    vectors lose no link; in larger ones the filters find a pair at exactly
    ``min_cosine`` with a chance of ``RECALL``, and closer pairs more often. No
    pair below ``min_cosine`` links.
    Null, empty and zero vectors, and those that hold null or non-finite
    components, link with nothing, nor do vectors of different lengths or
    without a vec_id. Other columns are not read.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = written(own.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"),
                                                                 F.count(F.lit(1)).alias("copies"))
                      .select("vec_id", "embedding", "copies"), "distinct-vectors")

    def compare(group: pa.Table) -> pa.Table:
        cap = group["cap"][0].as_py()
        ids, copies, block = (group[c].to_numpy() for c in ("vec_id", "copies", "block"))
        vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), np.float32).reshape(len(ids), -1)
        unit, earlier = _unit(vectors.astype(np.float64)), _earlier(group, cap)
        label, links = np.argsort(np.argsort(ids, kind="stable"), kind="stable"), np.zeros(len(ids), np.int64)
        ranked = np.argsort(ids, kind="stable")
        root, across = np.arange(len(ids)), group["block_a"][0] != group["block_b"][0]
        for at in range(0, len(ids), TILE):
            for to in range(at, len(ids), TILE):
                a, b = slice(at, at + TILE), slice(to, to + TILE)
                near = unit[a] @ unit[b].T >= min_cosine
                if to == at:
                    near = np.triu(near, 1)
                if across:
                    near &= block[a][:, None] != block[b]
                if not near.any():
                    continue
                i, j = np.nonzero(near)
                root = join_forest(root, label[at + i], label[to + j])
                near &= earlier[a] @ earlier[b].T == 0
                links[a] += near @ copies[b]
                links[b] += copies[a] @ near
        top = ids[ranked][root[label]]
        some = (links > 0) | (top != ids)
        return pa.table({"vec_id": ids[some], "top": top[some], "links": links[some]})

    members = pair_blocks(cap_members(classes, min_cosine, seed), ["dim", "cap"], limit)
    found = written(members.groupBy("dim", "cap", "block_a", "block_b")
                    .applyInArrow(compare, "vec_id long, top long, links long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("vec_id != top").select(F.col("vec_id").alias("a"),
                                                                          F.col("top").alias("b")))
    known = (classes.join(counts, "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = own.where(usable).join(known, "embedding").drop("embedding")
    alone = own.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                                F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"),
                                                                   F.lit(False)))
