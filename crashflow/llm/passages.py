"""Removal of repeated passages, by refining buckets as suffix arrays are built.

Two suffixes agree in their first ``length`` bytes when they stay in one
bucket down to that depth. The first buckets hold equal strings of half that
length. Each window of ``length`` bytes only enters the one with the least
identifier among its own, so equal windows meet and few entries are shuffled.
Whole stretches of neighbouring windows are compared there first, by 128 bits of
identifiers: most copies are settled by that, and so is a bucket that one
document fills.

The bytes of the other stretches meet by bucket. There, all their suffixes are
sorted by a few bytes, then by the buckets found at later offsets. The pointers
of the refined buckets serve the next, deeper refinement, until ``length`` bytes
are compared.

Strings that stand in very many documents are looked for on a sample first.
Their buckets are spread over all tasks: stretches by their own identifiers,
then windows by theirs. The sample decides where entries meet, not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import written
from crashflow.llm.packs import PACKED, deal, digits, pack, unpack

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHARD_BYTES = 12_000_000   # text whose entries meet in one task, on average
BATCH_BYTES = 12_000_000   # text whose entries are packed together
SHARD_STRETCHES = 60_000   # stretches refined in one task, on average
SLICE_STRETCHES = 10_000   # stretches refined at once, on average
FAN = 256                  # shards to which a batch is dealt in one step, at most
SAMPLE_BYTES = 16_000_000  # text searched for frequent strings, at least
SAMPLE_SHARE = 1e-4        # share of all text searched for them, at least
FREQUENT = 25              # sampled documents that make a string a frequent one
MOST_FREQUENT = 100_000    # frequent strings that every task knows, at most
NO_ID = (1 << 63) - 1      # stands for a null doc_id, after every other
FOUND = "id long, key long, open boolean"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Identifiers of the strings inside a text."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, text: bytes) -> np.ndarray:
        if len(self.up) <= len(text):
            size = 2 * len(text) + 1
            self.up, self.down = (np.cumprod(np.full(size, b, np.uint64)) * np.uint64(pow(b, -1, 1 << 64))
                                  for b in (BASE, INVERSE))
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[:len(text)], out=out[1:])
        return out

    def strings(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def stretches(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """(bucket, identifier, first window, end of the last window) for each run of windows in one bucket."""
        gram = (length + 2) // 2
        n = len(sums) - gram
        least, width = _mix((sums[gram:] - sums[:n]) * self.down[:n]), 1
        while width < length - gram + 1:
            step = min(width, length - gram + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        end = np.append(start[1:], len(least)) + length - 1
        return least[start], self.strings(sums, start, end), start, end


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _first_holder(doc: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(order by keys and document, smallest document with the same keys for each in that order)."""
    order = np.lexsort((doc, *keys[::-1]))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, doc[order][new][np.cumsum(new) - 1]


def _found(doc: np.ndarray, key: np.ndarray, is_open: np.ndarray) -> pa.Table:
    return pa.table({"id": doc, "key": key.view(np.int64), "open": is_open})


def settle_stretches(doc: np.ndarray, keys: list[np.ndarray], repeats: bool, frequent: np.ndarray) -> pa.Table:
    """Stretches that an earlier document holds whole (all of them, if known as ``repeats``), and open ones:
    those that share a bucket with another document's different stretch, or may do so elsewhere."""
    bucket, name = keys
    if repeats:
        return _found(doc, name, np.zeros(len(doc), bool))
    order, first = _first_holder(doc, [bucket, name])
    doc, bucket, name = doc[order], bucket[order], name[order]
    new = np.diff(bucket, prepend=~bucket[:1]) != 0
    place, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    several = (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)) & \
        (np.minimum.reduceat(name, starts) != np.maximum.reduceat(name, starts)) | np.isin(bucket[starts], frequent)
    later = doc > first
    some = later | several[place]
    return _found(doc[some], name[some], ~later[some])


def repeated_places(text: np.ndarray, left: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Places in ``text`` whose next ``length`` bytes also stand in a smaller document.

    ``left`` says how many bytes follow each place before its string ends, and
    ``doc`` whose string it is. Places are sorted into buckets by their first
    few bytes. A bucket's pointer is the rank of its first member. Each pass
    about doubles the depth: it sorts a bucket by the pointers that hold at the
    offset already compared, and gives its parts pointers of their own. A
    bucket of one document is left as it is, since no other can match in it.
    """
    depths = [length]
    while depths[-1] > 8:
        depths.append((depths[-1] + 1) // 2)
    depth = depths.pop()
    at = np.flatnonzero(left >= depth)
    key = np.zeros(len(at), np.uint64)
    for k in range(depth):
        key = key << np.uint64(8) | text[at + k]
    pointer = np.zeros(len(text), np.int64)
    while len(at):
        order = np.argsort(key)
        at, key = at[order], key[order]
        old, owner = pointer[at], doc[at]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        part = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(at))))
        whole = np.append(True, old[1:] != old[:-1])
        pointer[at] = old + starts[part] - np.flatnonzero(whole)[np.cumsum(whole) - 1]
        least = np.minimum.reduceat(owner, starts)
        if not depths:
            return at[owner > least[part]]
        at = at[(least < np.maximum.reduceat(owner, starts))[part]]
        compared, depth = depth, depths.pop()
        at = at[left[at] >= depth]
        key = pointer[at] * len(text) + pointer[at + depth - compared]
    return at


def settle_windows(doc: np.ndarray, keys: list[np.ndarray], repeats: bool, length: int) -> pa.Table:
    """Windows that also start in an earlier document; all of them, if known as ``repeats``.

    Whole buckets are refined together, about ``SLICE_STRETCHES`` stretches at a time.
    """
    hasher, slices = Hasher(), len(doc) // SLICE_STRETCHES + 1
    part = (keys[0] >> np.uint64(32)) % np.uint64(slices)

    def one(some: np.ndarray) -> pa.Table:
        size, *words = (k[some] for k in keys[1:])
        size, place = size.astype(np.int64), np.arange(8 * len(words))
        inside = place < size[:, None]
        owner, offset = np.nonzero(inside)
        text, left, of = np.stack(words, axis=1).view(np.uint8)[inside], size[owner] - offset, doc[some][owner]
        at = np.flatnonzero(left >= length) if repeats else repeated_places(text, left, of, length)
        return _found(of[at], hasher.strings(hasher.sums(text.tobytes()), at, at + length), np.zeros(len(at), bool))

    return pa.concat_tables([one(part == k) for k in range(slices)])


def _packed(entries: Iterator[tuple[int, int, list[np.ndarray]]],
            place: Callable[[list[np.ndarray]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pack (document, size of its text, keys) for the shards that ``place`` names. Of equal entries only
    those of the smallest document are looked up; the others are known to be repeats and go along in
    shards below 0, so that a passage in very many documents fills no task."""
    docs, parts, size = [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.arange(len(docs)), [len(p[0]) for p in parts])
        keys, ids = [np.concatenate(k) for k in zip(*parts)], np.array(docs, np.int64)
        if not len(owner):
            return
        order, first = _first_holder(ids[owner], keys)
        keys, owner = [k[order] for k in keys], owner[order]
        repeat = ids[owner] > first
        shard = place(keys)
        shard[repeat] = -1 - (int(_mix(ids[:1].view(np.uint64))[0] % np.uint64(FAN)) + np.arange(repeat.sum()) // 100_000) % FAN
        yield pack(shard, ids, owner, keys)

    for doc, length, keys in entries:
        docs.append(doc)
        parts.append(keys)
        size += length
        if size >= BATCH_BYTES:
            yield from flush()
            docs, parts, size = [], [], 0
    if docs:
        yield from flush()


def _texts(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """(document, its bytes, the numbers in each of the columns) for each row."""
    for batch in batches:
        for row in zip(batch["id"], batch["text"], *[batch[c] for c in columns]):
            yield row[0].as_py(), (row[1].as_py() or "").encode("utf-8", "surrogatepass"), *[
                x.values.to_numpy() if x.is_valid else np.empty(0, np.int64) for x in row[2:]]


def frequent_buckets(own: DataFrame, size: int, length: int) -> np.ndarray:
    """Buckets that very many documents enter, found on a sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [np.unique(hasher.stretches(hasher.sums(text), length)[0]) for _, text in _texts([batch]) if len(text) >= length]
            if found:
                bucket, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(bucket.view(np.int64)), pa.array(n.astype(np.int64))], ["bucket", "n"])

    sample = own.sample(min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(1, size))), seed=1)
    rows = sample.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(
        F.col("n") >= FREQUENT).orderBy(F.desc("n"), "bucket").limit(MOST_FREQUENT).collect()
    return np.array([r["bucket"] for r in rows], np.int64).view(np.uint64)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans
    (maximal removed runs) for each row of ``docs``. Texts are read as UTF-8
    bytes, a null one as empty; strings are judged on the texts as they come
    in. A null doc_id counts as larger than any other. Rows that repeat a
    doc_id are one document to the comparison, so they remove nothing from
    each other. Other columns are not read.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = frequent_buckets(own, size, length)
    n_words = (2 * length - (length + 2) // 2 + 7) // 8   # a stretch's bytes, eight to a key

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher = Hasher()
        for doc, text in _texts(batches):
            if len(text) >= length:
                yield doc, len(text), list(hasher.stretches(hasher.sums(text), length)[:2])

    def open_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The open stretches with their bytes; those of frequent buckets window by window."""
        hasher = Hasher()
        for doc, text, open_ in _texts(batches, "open"):
            if not len(open_):
                continue
            sums = hasher.sums(text)
            spot, name, start, end = hasher.stretches(sums, length)
            some = np.isin(name.view(np.int64), open_)
            spot, start, end = spot[some], start[some], end[some]
            # A stretch that repeats itself may be long: it goes in pieces, and equal ones once.
            count = end - start - length + 1
            most = np.where(np.isin(spot, frequent), 1, length - (length + 2) // 2 + 1)
            pieces = -(-count // most)
            most, stop = np.repeat(most, pieces), np.repeat(end, pieces)
            start = np.repeat(start, pieces) + most * _spread(np.zeros_like(pieces), pieces)
            end = np.minimum(start + most + length - 1, stop)
            name, once = np.unique(hasher.strings(sums, start, end), return_index=True)
            start, end = start[once], end[once]
            spot = np.where(most[once] == 1, name, np.repeat(spot, pieces)[once])
            place = np.arange(8 * n_words)
            part = np.frombuffer(text + bytes(8 * n_words), np.uint8)[start[:, None] + place]
            part[place >= (end - start)[:, None]] = 0
            yield doc, len(text), [spot, (end - start).astype(np.uint64), *part.view(np.uint64).T]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows = []
            for doc, text, whole, open_, single in _texts([batch], "whole", "open", "single"):
                edges = np.zeros(len(text) + 1, np.int64)
                if len(whole) or len(single):
                    sums = hasher.sums(text)
                    _, name, start, end = hasher.stretches(sums, length)
                    some = np.isin(name.view(np.int64), whole)
                    np.add.at(edges, start[some], 1)
                    np.add.at(edges, end[some], -1)
                    some = np.isin(name.view(np.int64), open_)
                    at = _spread(start[some], (end - start)[some] - length + 1)
                    at = at[np.isin(hasher.strings(sums, at, at + length).view(np.int64), single)]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                rows.append((None if doc == NO_ID else doc, kept, len(text), len(text) - len(kept),
                             int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))] if rows else
                [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    def settled(rows: DataFrame, entries: Callable, shards: int, spot: Callable, settle: Callable) -> DataFrame:
        """What ``settle`` finds among the entries that meet in one of ``shards``, and the repeats known before."""
        base, n_digits = digits(shards, FAN)

        def place(keys: list[np.ndarray]) -> np.ndarray:
            return (spot(keys) % np.uint64(shards)).astype(np.int64)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _packed(entries(batches), lambda keys: place(keys) // base ** (n_digits - 1))

        def one(group: pa.Table) -> pa.Table:
            return settle(*unpack(group), group["shard"][0].as_py() < 0)

        return deal(rows.mapInArrow(send, PACKED), base, n_digits, math.ceil(size / BATCH_BYTES) or 1, place) \
            .groupBy("shard").applyInArrow(one, FOUND)

    known = written(settled(
        own, stretches, math.ceil(size / SHARD_BYTES) or 1, lambda keys: np.where(np.isin(keys[0], frequent), keys[1], keys[0]),
        lambda *group: settle_stretches(*group, frequent)).groupBy("id").agg(
            F.collect_set(F.when(~F.col("open"), F.col("key"))).alias("whole"),
            F.collect_set(F.when(F.col("open"), F.col("key"))).alias("open")), "stretches")
    n_open = known.agg(F.sum(F.size("open"))).first()[0] or 0
    joined = own.join(known.hint("shuffle_hash"), "id", "left")
    single = settled(
        joined.where(F.size("open") > 0).select("id", "text", "open"), open_stretches,
        math.ceil(n_open / SHARD_STRETCHES) or 1, lambda keys: keys[0], lambda *group: settle_windows(*group, length)) \
        .groupBy("id").agg(F.collect_set("key").alias("single"))
    return joined.join(single.hint("shuffle_hash"), "id", "left").select("id", "text", "whole", "open", "single").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
