"""Token-ID output: texts encoded with a given tokenizer and stored as range-coded blocks.

Documents are sorted by id into parts. A stored row is a segment: some whole
documents of one part, with their ids and lengths, the blocks that hold their
token ids and how frequent each id is among them (see ``idcoder``). Spark writes and commits the rows as
Parquet files, so the output can lie in any store and a lost executor leaves
no half-written file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashflow.llm.idcoder import BLOCK, decode_blocks, encode_blocks

SEGMENT_IDS = 4096 * BLOCK  # ids after which a segment ends; its blocks are coded side by side
WORDS = 400_000            # encoded words that a worker remembers
CLOSING = ".,;:!?#$%&*"     # marks that end a word
ENDS = "0-9A-Za-zÀ-ÖØ-öø-ÿ"  # what such marks follow
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
STORED = ("part int, before long, n_ids long, doc_ids array<long>, n_tokens array<long>, frequencies binary, "
          "blocks array<binary>")


class WordEncoder:
    """Ids of texts whose tokenizer treats words between white space on their own.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each distinct word is encoded once. If it also ignores case and sets
    closing marks apart, as trials at the start show, words that differ only in
    these share their ids.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        stone = self.whole(["stoné"])[0]
        self.folds = self.whole(["STONÉ"])[0] == stone
        tried = ["?!", *CLOSING]
        self.parts = self.whole(["7.", *("stoné" + m for m in tried)]) == \
            [self.whole(["7"])[0] + self.whole(["."])[0], *(stone + m for m in self.whole(tried))]
        self.symbols = self.letter_symbols() if self.folds and self.parts else {}
        self.spelt = re.compile(f"[{''.join(map(chr, self.symbols))}]+" if self.symbols else "(?!)").fullmatch
        self.reset()

    def whole(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def letter_symbols(self) -> dict[int, str]:
        """How the model spells each letter, of those that nothing but the model changes."""
        spelt = {c: "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in LETTERS}
        return {ord(c): s for (c, s), ids in zip(spelt.items(), self.whole(list(spelt))) if self.model_ids(s) == ids}

    def model_ids(self, symbols: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(symbols)]

    def reset(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)

    def forget(self) -> None:
        """Keep only the words met more than once since the last time, at most half of the table."""
        kept = np.flatnonzero(self.uses > 1)
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:WORDS // 2]])
        names = list(self.number)
        ids, lengths = self.gather(kept), self.lengths[kept]
        self.reset()
        self.add([names[k] for k in kept.tolist()], ids, lengths)

    def gather(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one after another."""
        lengths = self.lengths[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[at] - before, lengths) + np.arange(lengths.sum())]

    def add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def learn(self, words: list[str]) -> None:
        """Encode new words and add them to the table, in their order."""
        small = [w.lower() for w in words]
        letters = [self.spelt(w) is not None for w in small]
        others = iter(self.whole([w for w, spelt in zip(words, letters) if not spelt]))
        ids, lengths, pieces = array("i"), array("q"), self.tokenizer.model.tokenize
        for word, spelt in zip(small, letters):
            found = [t.id for t in pieces(word if word.isascii() else word.translate(self.symbols))] if spelt else next(others)
            ids.fromlist(found)
            lengths.append(len(found))
        self.add(words, np.array(ids, np.int32), np.array(lengths, np.int64))

    def look_up(self, words: pa.StringArray) -> np.ndarray:
        """The number of each word in the table."""
        flat = words.dictionary_encode()
        distinct = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        at[new] = len(self.number) + np.arange(len(new))
        self.learn([distinct[k] for k in new.tolist()])
        return at[flat.indices.to_numpy()]

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """The words of each text, without capitals from A to Z where these change nothing.

        A capital may matter before a combining accent and in the name of a special id.
        """
        texts = pc.fill_null(texts, "")
        if self.folds:
            texts = pc.if_else(pc.match_substring_regex(texts, "[<\u0300-\u037f]"), texts, pc.ascii_lower(texts))
        return pc.ascii_split_whitespace(texts)

    def encode(self, texts: pa.StringArray | list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, each followed by ``end``; how many each text has)."""
        if len(self.number) > WORDS:
            self.forget()
        words = self.split(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        flat = words.flatten().dictionary_encode()
        stems, marks = flat.dictionary, pa.repeat("", len(flat.dictionary))
        if self.parts:
            closed = pc.match_substring_regex(stems, f"[{ENDS}][{CLOSING}]+$")
            marks = pc.if_else(closed, pc.replace_substring_regex(stems, f"^.*[{ENDS}]", ""), "")
            stems = pc.if_else(closed, pc.utf8_rtrim(stems, CLOSING), stems)
        at = np.stack([self.look_up(stems), self.look_up(marks)], 1)[flat.indices.to_numpy()].reshape(-1)
        self.uses += np.bincount(at, minlength=len(self.uses))
        word_ends = 2 * np.cumsum(words.value_lengths().to_numpy())
        text_ends = np.concatenate([[0], np.cumsum(self.lengths[at])])[word_ends]
        return np.insert(self.gather(at), text_ends, end), np.diff(text_ends, prepend=0) + 1


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _segments(docs: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Documents with their ids gathered into (doc ids, lengths, blocks)."""
    names, parts, size = [], [], 0
    for name, ids in docs:
        names.append(name)
        parts.append(ids)
        size += len(ids)
        if size >= SEGMENT_IDS:
            joined = np.concatenate(parts)
            yield names, [len(p) for p in parts], [joined[k:k + BLOCK] for k in range(0, size, BLOCK)]
            names, parts, size = [], [], 0
    if names:
        joined = np.concatenate(parts)
        yield names, [len(p) for p in parts], [joined[k:k + BLOCK] for k in range(0, size, BLOCK)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode every text and write the ids to the new folder ``path``, in ascending order of doc_id.

    ``tokenizer`` is a tokenizer file whose words between white space are
    encoded on their own; environment variables in it are read on each
    executor. Every document ends with the id ``end``, so a null or empty text
    is that id alone. A null doc_id comes first; rows that repeat a doc_id are
    stored each by itself, in the order of a hash of their texts. Other
    columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(tokenizer), TaskContext.get().partitionId(), 0

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 2000):
                    rows = batch.slice(at, 2000)
                    ids, lengths = encoder.encode(rows["text"], end)
                    yield from zip(rows["doc_id"].to_pylist(), np.split(ids, np.cumsum(lengths)[:-1]))

        for names, lengths, blocks in _segments(encoded()):
            table, coded = encode_blocks(blocks)
            yield pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([written]), pa.array([sum(lengths)]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([table]), pa.array([coded], pa.list_(pa.binary()))],
                ["part", "before", "n_ids", "doc_ids", "n_tokens", "frequencies", "blocks"])
            written += sum(lengths)

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    ordered = own.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(run, STORED).write.parquet(path)


def id_lists(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    """The ids of each document as a list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                                    pa.array(ids.astype(np.int32)))


def id_checksums(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    data, stops = memoryview(ids.astype("<u4").tobytes()), (4 * np.cumsum(lengths)).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *stops], stops)], pa.int64())


def read_tokens(spark: SparkSession, path: str, values: Callable[[np.ndarray, np.ndarray], pa.Array] = id_lists,
                kind: str = "array<int>") -> DataFrame:
    """(doc_id, start, n_tokens, value) of every stored document.

    ``start`` counts the ids of all documents before it. ``value`` is what
    ``values`` makes of the documents' lengths and joined ids, by default the
    list of ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.concatenate(decode_blocks(row["frequencies"], row["blocks"]))
                lengths = np.array(row["n_tokens"], np.int64)
                yield pa.record_batch([pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                                       pa.array(row["before"] + np.cumsum(lengths) - lengths), pa.array(lengths),
                                       values(lengths, ids)], ["part", "doc_id", "inside", "n_tokens", "value"])

    stored = spark.read.schema(STORED).parquet(path)
    # One row per part, of which there are as many as partitions were written.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    docs = stored.mapInArrow(run, f"part int, doc_id long, inside long, n_tokens long, value {kind}")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens", "value")
