"""Line deduplication over a sharded minimal perfect hash of the repeated lines.

The distinct lines that stand in several documents are hashed to 128 bits and
split into shards. Each shard is one row of compact arrays: the bit levels of
a minimal perfect hash, and at the slot it gives a line, the line's
fingerprint, its count and the smallest document that holds it. Documents
send the hashes of their lines to the shards and probe the arrays; the
fingerprint turns away lines that are not indexed. Lines themselves are never
shuffled or joined.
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

BLANK = " \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 18   # indexed lines of a shard, on average
GROUP_PROBES = 1 << 20  # probes that one task takes of a shard, on average
LEVELS = 40             # bit levels before the rest is kept as a list
NO_ID = (1 << 63) - 1   # stands for a null doc_id, after every other


def line_hash(line: str, min_chars: int) -> bytes | None:
    """16 bytes for the line without outer white space and with A-Z in lower case; None for a short line."""
    key = line.strip(BLANK)
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= min_chars else None


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Pseudo-random places below ``size`` for the keys at one level."""
    x = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & NO_ID)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit levels and left-over keys of a minimal perfect hash over the uint64 keys.

    A key owns its place at the first level where no other remaining key
    falls on it; its slot is the number of owned places before that one.
    """
    levels, rest = [], keys
    while len(rest) and len(levels) < LEVELS:
        at = _slots(rest, len(levels), size := max(64, len(rest)))
        hits = np.bincount(at, minlength=size)
        levels.append(hits == 1)
        rest = rest[hits[at] != 1]
    return levels, np.sort(rest)


def find_slots(levels: list[np.ndarray], rest: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slot of every key; a key outside the indexed set gets some slot or -1."""
    slot, open_, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _slots(keys[open_], level, len(bits))
        own, rank = bits[at], np.cumsum(bits)
        slot[open_[own]] = before + rank[at[own]] - 1
        open_, before = open_[~own], before + int(rank[-1])
    if len(rest) and len(open_):
        at = np.minimum(np.searchsorted(rest, keys[open_]), len(rest) - 1)
        own = rest[at] == keys[open_]
        slot[open_[own]] = before + at[own]
    return slot


def _build_shard(group: pa.Table) -> pa.Table:
    """One row of arrays for the indexed lines of a shard. Lines that share the
    left 64 bits of their hash keep one slot each, in the left-over list."""
    key = group["key"].to_numpy().view(np.uint64)
    levels, rest = build_hash(key)
    slot = find_slots(levels, rest, key)
    tied = np.argsort(slot, kind="stable")
    place = np.empty(len(key), np.int64)
    place[tied] = np.arange(len(key))
    columns = {name: np.empty(len(key), np.int64) for name in ("print", "count", "first")}
    for name, values in columns.items():
        values[place] = group[name].to_numpy()
    return pa.table({"shard": group["shard"][:1],
                     "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                     "bits": pa.array([b"".join(np.packbits(x).tobytes() for x in levels)]),
                     "rest": pa.array([rest.tobytes()]),
                     **{name: pa.array([v.tobytes()]) for name, v in columns.items()}})


def _probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
    """The probes whose line first stands in another document."""
    if not lines.num_rows or not shard.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "print": pa.array([], pa.int64())})
    row = shard.slice(0, 1).to_pylist()[0]
    levels, at, packed = [], 0, np.frombuffer(row["bits"], np.uint8)
    for size in row["sizes"]:
        levels.append(np.unpackbits(packed[at:at + (size + 7) // 8], count=size).astype(bool))
        at += (size + 7) // 8
    rest, prints, first = (np.frombuffer(row[c], t) for c, t in (("rest", np.uint64), ("print", np.int64),
                                                                 ("first", np.int64)))
    probe, own = lines["print"].to_numpy(), lines["id"].to_numpy()
    slot = find_slots(levels, rest, lines["key"].to_numpy().view(np.uint64))
    # Keys with equal left halves follow each other in the left-over list.
    last, drop = len(prints) - 1, np.zeros(len(probe), bool)
    for step in range(1 + (int(np.unique(rest, return_counts=True)[1].max()) - 1 if len(rest) else 0)):
        there = np.minimum(slot + step, last)
        drop |= (slot >= 0) & (prints[there] == probe) & (first[there] != own)
    return pa.table({"id": own[drop], "print": probe[drop]})


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row of arrays per shard over the lines (id, key, print) that several documents hold."""
    repeated = lines.groupBy("key", "print").agg(F.count(F.lit(1)).alias("count"), F.min("id").alias("first"),
                                                 F.max("id").alias("last")).where("first != last").drop("last")
    return repeated.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        _build_shard, "shard int, sizes array<long>, bits binary, rest binary, print binary, count binary, first binary")


def deduplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop every line that also stands in a document with a smaller doc_id.

    Returns doc_id, text (the lines that stay), n_lines (before dropping) and
    n_dropped for each row of ``docs``. Lines are compared without outer
    white space and without regard to the case of A-Z; lines shorter than
    ``min_chars`` stay. A null or empty text is one empty line. A null doc_id
    counts as larger than any other. Rows that repeat a doc_id are one
    document to the comparison, so they keep each other's lines. Other
    columns are not read.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = {line_hash(x, min_chars) for x in (text.as_py() or "").split("\n")} - {None}
                out += found
                ids += [NO_ID if doc is None else doc] * len(found)
            halves = np.frombuffer(b"".join(out), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(halves[:, 0].copy()),
                                   pa.array(halves[:, 1].copy())], ["id", "key", "print"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drops in zip(batch["text"], batch["drops"]):
                lines, gone = (text.as_py() or "").split("\n"), set(drops.as_py() or ())
                stay = [x for x in lines if (h := line_hash(x, min_chars)) is None
                        or int.from_bytes(h[8:], "little", signed=True) not in gone] if gone else lines
                texts.append("\n".join(stay))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                   pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    lines = written(own.mapInArrow(hashed, "id long, key long, print long"), "line-hashes")
    shards = math.ceil(lines.count() / SHARD_LINES) or 1
    index = written(line_index(lines, shards), "line-index")
    # A shard's probes are dealt to several tasks when one line stands in very many documents.
    probes = lines.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    parts = written(probes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / GROUP_PROBES).cast("int").alias("parts")),
                    "shard-parts")
    probes = probes.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    copies = parts.select(F.col("shard").alias("of"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    arrays = index.join(copies, F.col("shard") == F.col("of")).drop("of")
    drops = (probes.groupBy("shard", "part").cogroup(arrays.groupBy("shard", "part"))
             .applyInArrow(_probe_shard, "id long, print long")
             .groupBy("id").agg(F.collect_set("print").alias("drops")))
    joined = own.withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))).join(drops, "id", "left")
    return joined.select("doc_id", "text", "drops").mapInArrow(
        kept, "doc_id long, text string, n_lines long, n_dropped long")
