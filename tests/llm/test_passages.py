import random

import numpy as np
import pytest
from made import documents, sentence, texts
from pyspark.sql import functions as F

from crashflow.llm import passages
from crashflow.llm.passages import remove_repeats, repeated_places


def brute(rows, length):
    first = {}
    data = [(float("inf") if d is None else d, (t or "").encode()) for d, t in rows]
    for doc, text in data:
        for k in range(len(text) - length + 1):
            part = text[k:k + length]
            first[part] = min(first.get(part, doc), doc)
    out = []
    for (doc, text), (name, _) in zip(data, rows):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < doc:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((name, bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans))
    return out


@pytest.mark.parametrize("length", [50, 21])
def test_repeated_strings_go(spark, length):
    rows = [(3 * k + 1, t) for k, t in enumerate(texts(n=80))]
    line = rows[0][1].split("\n")[0]
    rows += [(500 + k, "z" * (40 + k) + line[k:60 + 2 * k] + "é" * k) for k in range(12)]
    rows += [(None, rows[4][1]), (4, rows[1][1]), (4, "more " + rows[2][1]), (900, "ab" * 200), (901, "b" + "ab" * 90)]
    got = [(r[0], bytes(r[1]), *tuple(r)[2:]) for r in remove_repeats(documents(spark, rows), length).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    want = brute(rows, length)
    assert sorted(got, key=order) == sorted(want, key=order)
    assert sum(r[3] for r in want) > 3000


def test_nothing_in_an_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    got = remove_repeats(documents(spark, [(1, None), (2, "short")])).collect()
    assert sorted(tuple(r)[2:] for r in got) == [(0, 0, 0), (5, 0, 0)]


@pytest.mark.parametrize("length", [3, 8, 9, 21, 50])
def test_refined_buckets_find_the_repeated_places(length):
    rng = np.random.default_rng(length)
    for letters in (1, 2, 4):
        parts = [rng.integers(0, letters, rng.integers(0, 90)).astype(np.uint8) for _ in range(60)]
        parts += [np.concatenate([parts[k], parts[k + 1]]) for k in range(0, 40, 3)]
        doc = rng.integers(0, 30, len(parts))
        got = repeated_places(np.concatenate(parts), np.concatenate([np.arange(len(p), 0, -1) for p in parts]),
                              np.repeat(doc, [len(p) for p in parts]), length)
        strings, first = [], {}
        for d, p in zip(doc, parts):
            for k in range(len(p)):
                part = p[k:k + length].tobytes() if k + length <= len(p) else None
                strings.append((d, part))
                first[part] = min(first.get(part, d), d)
        assert sorted(got) == [k for k, (d, part) in enumerate(strings) if part is not None and d > first[part]]


def test_a_string_in_most_documents_is_spread_over_the_tasks(spark, monkeypatch):
    for name, value in {"FREQUENT": 5, "SHARD_BYTES": 2000, "SHARD_STRETCHES": 40, "SLICE_STRETCHES": 15, "BATCH_BYTES": 3000, "FAN": 3}.items():
        monkeypatch.setattr(passages, name, value)
    line = "this line of more than fifty characters stands in every document of the table"
    rows = [(k, f"{sentence(random.Random(k), 4)} {line[k % 9:]} {sentence(random.Random(k % 31), 5)}") for k in range(90)]
    rows.append((200, "long " + " ".join(t for _, t in rows[::-1]) * 20))
    docs = documents(spark, rows)
    size = sum(len(t.encode()) for _, t in rows)
    assert len(passages.frequent_buckets(docs.select(F.col("doc_id").alias("id"), "text"), size, 50))
    got = [(r[0], bytes(r[1]), *tuple(r)[2:]) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(brute(rows, 50))
