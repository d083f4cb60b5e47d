"""Benchmark decontamination that sees through changed numbers, names and units.

Texts become templates: numbers, units of measure and names turn into typed
placeholders, other words into lower case. Windows of template words are
hash-joined to those of the benchmark. Windows that keep their distance from
those of an item are one aligned copy. It counts if it holds most of the item
and its slots are consistent: equal values in the item stand for equal values
in the copy, and different ones for different ones. A copy with words added or
left out is put together from several aligned stretches.

A capitalised word at the start of a sentence may be a name or a plain word, so
it is read both ways, and an item matches wherever in a sentence it stands.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.graph import written

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|\d+(?:[.,:/]\d+)*|[.!?\n]+|%|[$€£]")
# Units of measure, money and time that may follow or precede a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr ms hz khz mhz ghz w kw mw v kv
    a ma j kj cal kcal pa kpa bar psi k c f usd eur gbp cents dollars euros pounds percent seconds minutes hours days
    weeks months years metres meters kilometres kilometers miles feet inches grams kilograms litres liters % $ € £""".split())
MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) | 1 for k in range(1, 65)], np.uint64)
BROADCAST_WINDOWS = 1_000_000  # benchmark windows that are sent to every task; beyond, both sides are shuffled
COMMON = 8   # items that may share a window before it is looked up only for the candidates
TEXTS = 500  # texts parsed together
PLAIN, NUMBER, UNIT, NAME, OPENING = range(5)  # kinds of words; an opening word is capitalised and starts a sentence
SLOTS = np.array([0, *[xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "unit", "name", "name")]], np.uint64)


class Words:
    """Texts as 64-bit codes and kinds of their words; the codes of words are remembered."""

    def __init__(self, remembered: int = 1_000_000) -> None:
        self.remembered = remembered
        self.codes: dict[str, int] = {}

    def code(self, word: str) -> int:
        if len(self.codes) >= self.remembered:
            self.codes.clear()
        found = self.codes[word] = xxhash.xxh64_intdigest(word.lower().encode("utf-8", "surrogatepass"))
        return found

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(codes of all words, their kinds, number of words in each text)."""
        codes, kinds, ends = [], [], [0]
        known = self.codes
        for text in texts:
            first, after_number = True, False
            for word in WORD.findall(text):
                start = word[0]
                if start in ".!?\n":
                    first, after_number = True, False
                    continue
                kind = PLAIN
                if start.isdigit():
                    kind = NUMBER
                elif start in "%$€£" or after_number and word.lower() in UNITS:
                    kind = UNIT
                elif start.isupper() and word[1:].islower():
                    kind = OPENING if first else NAME
                codes.append(known.get(word) or self.code(word))
                kinds.append(kind)
                first, after_number = False, kind == NUMBER
            ends.append(len(codes))
        return np.array(codes, np.uint64), np.array(kinds, np.uint8), np.diff(ends)


def window_codes(codes: np.ndarray, window: int) -> np.ndarray:
    """One code for each run of ``window`` words."""
    n = max(0, len(codes) - window + 1)
    out = np.zeros(n, np.uint64)
    for k in range(window if n else 0):
        out += codes[k:k + n] * MULTIPLIERS[k]
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def template_codes(codes: np.ndarray, kinds: np.ndarray, window: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all windows, with opening words read as plain words and as names.

    Unless the window is a ``whole`` one, windows of nothing but slots keep
    the values in them: a short item like "Paris" isn't any name.
    """
    readings = []
    for last in (NAME, OPENING):
        slot = (kinds != PLAIN) & (kinds <= last)
        found = window_codes(np.where(slot, SLOTS[kinds], codes), window)
        if not whole and len(found):
            bare = np.lib.stride_tricks.sliding_window_view(slot, window).all(1)
            found = np.where(bare, window_codes(codes, window), found)
        readings.append(found)
    return readings[0], readings[1]


def marked(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Word codes whose two lowest bits tell plain words (0), slots (1) and opening words (2)."""
    return (codes >> np.uint64(2) << np.uint64(2) | np.array([0, 1, 1, 1, 2], np.uint64)[kinds]).view(np.int64)


def benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, size, plain, named, words) of every item with words: the length of its windows, their codes in both
    readings, and its marked words. Items shorter than ``window`` are one window of their own length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Words()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                codes, kinds, _ = parser.parse([text])
                if len(codes):
                    size = min(window, len(codes))
                    rows.append((item, size, *template_codes(codes, kinds, size, size == window), marked(codes, kinds)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, [pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3])], ["item_id", "size", "plain", "named", "words"])

    return benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")) \
        .where("item_id is not null and text is not null").distinct() \
        .mapInArrow(run, "item_id long, size int, plain array<long>, named array<long>, words array<long>")


def document_windows(docs: DataFrame, window: int, sizes: list[int], among: np.ndarray | None) -> DataFrame:
    """(doc_id, version, at, w, held): code, place and marked words of the documents' windows of all ``sizes``.

    ``version`` tells texts with the same id apart. Only windows with a code in the sorted array ``among`` are
    returned, if it is given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Words()
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS):
                part = batch.slice(k, TEXTS)
                codes, kinds, lengths = parser.parse(part["text"].to_pylist())
                owner, words = np.repeat(np.arange(len(lengths)), lengths), marked(codes, kinds)
                starts = np.cumsum(lengths) - lengths
                for size in sizes:
                    plain, named = template_codes(codes, kinds, size, size == window)
                    inside = owner[:len(plain)] == owner[size - 1:]
                    for found, use in ((plain, inside), (named, inside & (plain != named))):
                        if among is not None:
                            use = use & (among[np.minimum(np.searchsorted(among, found), len(among) - 1)] == found)
                        at = np.flatnonzero(use)
                        if len(at):
                            held = words[at[:, None] + np.arange(size)].reshape(-1)
                            yield pa.record_batch(
                                [part["doc_id"].take(pa.array(owner[at])), part["version"].take(pa.array(owner[at])),
                                 pa.array((at - starts[owner[at]]).astype(np.int32)), pa.array(found[at]),
                                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(held) + 1, size, np.int32)), held)],
                                ["doc_id", "version", "at", "w", "held"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .where("doc_id is not null and text is not null").withColumn("version", F.xxhash64("text")) \
        .mapInArrow(run, "doc_id long, version long, at int, w long, held array<long>")


def one_to_one(pairs: set[tuple[int, int]]) -> bool:
    return len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def copied_share(size: int, readings: list[list[int]], item: list[int], hits: list[dict], min_share: float) -> float:
    """The largest part of an item's windows that a consistent copy holds; 0 if no copy holds ``min_share``.

    All words added to a copy, or all those left out, are no more than the
    item has words: stretches further apart belong to different copies.
    """
    n, places, there = len(readings[0]), defaultdict(set), {}
    for reading in readings:
        for i, w in enumerate(reading):
            places[w].add(i)
    if len(set().union(*[places[h["w"]] for h in hits])) < min_share * n:
        return 0.0
    shifts = defaultdict(set)
    for h in hits:
        there.update(enumerate(h["held"], h["at"]))
        for i in places[h["w"]]:
            shifts[h["at"] - i].add(i)

    def slots(shift: int, windows: set[int]) -> tuple[set[tuple[int, int]], set[int]]:
        """Pairs of values in the slots of these windows; and the windows without an opening word that differs."""
        pairs, doubtful = set(), []
        for p in {i + k for i in windows for k in range(size)}:
            a, b = item[p], there[p + shift]
            if a & b & 1:
                pairs.add((a >> 2, b >> 2))
            elif a >> 2 != b >> 2:
                doubtful.append((p, (a >> 2, b >> 2)))
        # An opening word may differ if it is a name that the copy changes elsewhere, too.
        differ = {p - k for p, pair in doubtful if pair not in pairs for k in range(size)}
        return pairs, windows - differ

    stretches = {}
    for shift, windows in shifts.items():
        kept = slots(shift, windows)[1]
        if kept:
            stretches[shift] = kept
    best = 0
    for shift, windows in stretches.items():
        if len(windows) > best and len(windows) >= min_share * n and one_to_one(slots(shift, windows)[0]):
            best = len(windows)
    if best:
        return best / n
    # Words were added or left out: join the longest stretches, near ones first, that go with each other.
    ordered = sorted(stretches)
    for anchor, windows in stretches.items():
        near = ordered[bisect_left(ordered, anchor - len(item)):bisect_right(ordered, anchor + len(item))]
        if sum(len(stretches[s]) for s in near) < min_share * n:
            continue
        held, pairs = set(windows), slots(anchor, windows)[0]
        if not one_to_one(pairs):
            continue
        for shift in sorted(near, key=lambda s: (-len(stretches[s]), abs(s - anchor))):
            more = stretches[shift] - held
            if more and one_to_one(joined := pairs | slots(shift, more)[0]):
                held, pairs = held | more, joined
        if len(held) >= min_share * n:
            return len(held) / n
    return 0.0


def item_windows(items: DataFrame, min_share: float) -> DataFrame:
    """(item, w, items, rare): the codes of each item's windows, how many windows of all items have them, and whether
    they are among the item's rarest.

    A copy lacks at most ``1 - min_share`` of the windows, so it holds one of any larger part: the rarest ones.
    """
    places = items.select("item", (F.floor(F.size("plain") * (1 - min_share) + 1e-9) + 1).alias("needed"),
                          F.posexplode(F.arrays_zip("plain", "named")).alias("place", "codes"))
    codes = places.select("item", "needed", "place", F.explode(F.array_distinct(F.array("codes.plain", "codes.named"))).alias("w"))
    codes = codes.join(codes.groupBy("w").agg(F.count(F.lit(1)).alias("items")), "w")
    codes = codes.withColumn("most", F.max("items").over(Window.partitionBy("item", "place")))
    rank = F.dense_rank().over(Window.partitionBy("item").orderBy("most", "place"))
    return codes.withColumn("rare", rank <= F.col("needed")).groupBy("item", "w").agg(F.max("items").alias("items"), F.max("rare").alias("rare"))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): documents that hold a benchmark item, or one that differs in its slots only.

    ``share`` is the part of the item's windows that stand in the document's
    copy of it, ``min_share`` or more. Rows with a null id or text on either
    side match nothing; texts with an equal id are compared each by itself and
    give one row. Items of fewer than ``window`` words are looked up as a
    whole. Other columns are not read.
    """
    items = written(benchmark_items(benchmark, window).withColumn("item", F.xxhash64("item_id", "words")), "benchmark-items")
    codes = written(item_windows(items, min_share), "benchmark-windows")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    among = None
    if codes.count() <= BROADCAST_WINDOWS:
        among = np.unique(codes.select("w").toPandas()["w"].to_numpy(np.int64))
        codes, items = F.broadcast(codes), F.broadcast(items)
    hits = written(document_windows(docs, window, sizes, among), "document-windows")
    # Only documents with one of an item's rarest windows can hold it; windows that many items share meet no others.
    copy = ["doc_id", "version", "item"]
    found = hits.join(codes.where("rare"), "w").select(copy).distinct()
    seldom = hits.join(codes.where(F.col("items") <= COMMON).select("item", "w"), "w").join(found, copy, "left_semi")
    often = codes.where(F.col("items") > COMMON).select("item", "w")
    common = (hits.join(often.select("w").distinct(), "w", "left_semi").join(found, ["doc_id", "version"])
              .join(often, ["item", "w"], "left_semi"))
    hits = seldom.unionByName(common).groupBy(copy).agg(F.collect_set(F.struct("at", "w", "held")).alias("hits"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [copied_share(r["size"], [r["plain"], r["named"]], r["words"], r["hits"], min_share)
                      for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["item_id"], pa.array(shares, pa.float64())],
                                  ["doc_id", "item_id", "share"])

    return hits.join(items, "item").select("doc_id", "item_id", "size", "plain", "named", "words", "hits") \
        .mapInArrow(judge, "doc_id long, item_id long, share double").where("share > 0") \
        .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
