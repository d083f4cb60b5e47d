"""Vectors compressed to short codes: one codebook entry for each part of a vector.

The nearest entry of a part is found by slicing and intersecting bit masks.
For every coordinate, the entries are sorted and each place in that order
carries a mask of the entries before it. A radius around a value cuts a range
out of the order, two masks give its entries, and the AND over all coordinates
leaves the entries inside a box. Once the nearest of them lies within the
radius, no entry outside the box can be nearer, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256  # steps of a component's integer form
ALL_ENTRIES = 64  # bits of a mask, so the most entries of a codebook


class PartIndex:
    """Sorted coordinates and entry masks of one part's codebook."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        bits = np.left_shift(np.uint64(1), order.T.astype(np.uint64))
        self.before = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], 1)
        apart = np.sqrt(np.square(entries[:, None].astype(float) - entries[None]).sum(-1))
        apart = apart[apart > 0]
        self.radius = max(1, int(np.quantile(apart, 0.05))) if len(apart) else 1

    def candidates(self, values: np.ndarray, radius: int) -> np.ndarray:
        """Masks of the entries that differ from each row by at most ``radius`` in every coordinate."""
        masks = np.full(len(values), self.before[0, -1])
        for column, order, before in zip(values.T, self.sorted, self.before):
            low = np.searchsorted(order, column - radius, "left")
            masks &= before[np.searchsorted(order, column + radius, "right")] ^ before[low]
        return masks

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) for each row; the lower of equally near entries."""
        entry, error = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
        open_, radius, every = np.arange(len(values)), self.radius, self.before[0, -1]
        while len(open_):
            masks = self.candidates(values[open_], radius)
            row, found = np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                                  bitorder="little"))
            distance = np.square(values[open_[row]] - self.entries[found]).sum(1)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.minimum.reduceat(distance, starts) if len(row) else distance
            hit = np.flatnonzero(distance == np.repeat(least, np.diff(starts, append=len(row))))
            hit = hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]
            done = (distance[hit] <= radius * radius) | (masks[row[hit]] == every)
            hit = hit[done]
            entry[open_[row[hit]]], error[open_[row[hit]]] = found[hit], distance[hit]
            open_, radius = np.delete(open_, row[hit]), radius * 2
        return entry, error


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components."""
    return vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Matrix of floor(256 * x), rows filled up with zeros; values whose squares could overflow are held at the limit."""
    limit = math.isqrt((1 << 62) // width) // 2
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)
    return out


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) of integers for the vectors (``vec_id``, ``embedding``).

    Entries start as the parts of the vectors with the smallest ids; each
    round assigns all parts and moves every entry to the floored mean of its
    parts. An entry without parts stays. Only sums leave the tasks: their
    number depends on the codebooks, not on the vectors. Vectors shorter than
    the longest one, and lengths that ``parts`` doesn't divide, are filled up
    with zeros. Null vectors and those with null or non-finite components
    take no part. Without any vector the codebooks have no entries.
    """
    if not 0 < entries <= ALL_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {ALL_ENTRIES} entries")
    own = _usable(vectors.select("vec_id", F.col("embedding").cast("array<double>")))
    longest = own.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, math.ceil(longest / parts)) * parts
    first = own.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = _integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), width)
    books = start.reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [PartIndex(b) for b in books]
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            values = _integers(batch["embedding"], width).reshape(batch.num_rows, parts, -1)
            for part in range(parts):
                entry, _ = index[part].nearest(values[:, part])
                np.add.at(total[part], entry, values[:, part])
                count[part] += np.bincount(entry, minlength=len(first))
        part, entry, place = (x.reshape(-1) for x in np.indices(books.shape))
        used = count[part, entry] > 0
        part, entry, place = part[used], entry[used], place[used]
        yield pa.record_batch([pa.array(x) for x in (part, entry, place, total[part, entry, place], count[part, entry])],
                              ["part", "entry", "place", "total", "n"])

    for _ in range(rounds if first else 0):
        moved = (own.select("embedding").mapInArrow(sums, "part long, entry long, place long, total long, n long")
                 .groupBy("part", "entry", "place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        for r in moved:
            books[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, code (one byte for each part), error (squared distance to what the code stands for) and the ``keep`` columns.

    Returns a row for each row of ``vectors`` whose vector has only finite components.
    """
    parts, _, size = books.shape
    schema = vectors.select("vec_id", *keep).schema
    names, fields = schema.names, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [PartIndex(b) for b in books]
        for batch in batches:
            values = _integers(batch["__values"], parts * size).reshape(batch.num_rows, parts, size)
            found = [index[p].nearest(values[:, p]) for p in range(parts)]
            code = np.stack([f[0] for f in found], 1).astype(np.uint8)
            yield pa.record_batch([*batch.columns[1:], pa.array([c.tobytes() for c in code], pa.binary()),
                                   pa.array(sum(f[1] for f in found))], [*names, "code", "error"])

    usable = _usable(vectors.select("vec_id", *keep, F.col("embedding").cast("array<double>")))
    return usable.select(F.col("embedding").alias("__values"), "vec_id", *keep).mapInArrow(
        run, f"{fields}, code binary, error long")


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id and the vector that each ``code`` stands for: the middle of its entries' steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            values = (books[np.arange(len(books)), entry].reshape(batch.num_rows, -1) + 0.5) / SCALE
            yield pa.record_batch([batch["vec_id"], pa.array(list(values.astype(np.float32)), pa.list_(pa.float32()))],
                                  ["vec_id", "embedding"])

    return codes.select(F.col("vec_id").cast("long"), "code").mapInArrow(run, "vec_id long, embedding array<float>")
