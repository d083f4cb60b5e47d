"""Many small numeric entries of documents as few compact rows.

Operators that look up every few bytes of a corpus would shuffle billions of
tiny rows. Here the entries of some thousand documents are dealt to shards by
a key and packed, one row for each shard: sorted, and with the bytes of equal
rank side by side, so that Spark's shuffle compression removes what they share.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "shard int, docs array<long>, owner binary, keys array<binary>"


def _split_bytes(x: np.ndarray) -> bytes:
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _join_bytes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def pack(shard: np.ndarray, docs: np.ndarray, owner: np.ndarray, keys: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of the schema ``PACKED``: entry k belongs to document ``docs[owner[k]]`` and goes to ``shard[k]``.

    Entries keep the order of the first key within a shard.
    """
    order = np.lexsort((keys[0], shard))
    shard, owner, keys = shard[order], owner[order].astype(np.uint32), [k[order] for k in keys]
    starts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1))
    rows = []
    for a, b in zip(starts, [*starts[1:], len(shard)]):
        own, place = np.unique(owner[a:b], return_inverse=True)
        rows.append((shard[a], docs[own], _split_bytes(place.astype(np.uint32)), [_split_bytes(k[a:b]) for k in keys]))
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                            pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.list_(pa.binary()))],
                           ["shard", "docs", "owner", "keys"])


def unpack(group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """(document of every entry, its keys) of all rows."""
    docs, keys = [], []
    for k in range(group.num_rows):
        docs.append(group["docs"][k].values.to_numpy()[_join_bytes(group["owner"][k].as_py(), np.uint32)])
        keys.append([_join_bytes(x, np.uint64) for x in group["keys"][k].as_py()])
    return np.concatenate(docs), [np.concatenate(k) for k in zip(*keys)]


def digits(shards: int, most: int) -> tuple[int, int]:
    """(base, number of digits) of shard numbers, so that no base exceeds ``most``."""
    n = max(1, math.ceil(round(math.log(shards, most), 9)))
    return math.ceil(round(shards ** (1 / n), 9)), n


def deal(rows: DataFrame, base: int, n: int, batches: int, place: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Packed rows with their final ``shard``, the number that ``place`` gives from an entry's keys.

    A batch that sent a row to every shard would send ever smaller rows as
    both grow in number. So batches are packed by the first of the ``n`` digits
    of the shard's number (``place // base ** (n - 1)``). The rows that meet
    there are merged, ``base`` batches at a time, and dealt on by the next
    digit. Rows of shards below 0 stay as they are.
    """
    def onward(width: int) -> Callable[[pa.Table], pa.Table]:
        def run(group: pa.Table) -> pa.Table:
            if group["shard"][0].as_py() < 0:
                return group.select(["shard", "docs", "owner", "keys"])
            entry, keys = unpack(group)
            docs, owner = np.unique(entry, return_inverse=True)
            return pa.Table.from_batches([pack(place(keys) // width, docs, owner, keys)])
        return run

    part = F.pmod(F.xxhash64("docs"), F.lit(math.ceil(batches / base)))
    for digit in range(2, n + 1):
        rows = rows.withColumn("part", part).groupBy("shard", "part").applyInArrow(onward(base ** (n - digit)), PACKED)
    return rows
