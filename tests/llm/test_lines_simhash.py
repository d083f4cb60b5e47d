import re

import numpy as np
import pytest
import xxhash
from made import documents, texts

from crashflow.llm import graph, simhash
from crashflow.llm.lines import build_hash, deduplicate_lines, find_slots

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected_lines(rows):
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(lower(line.strip(BLANK)), set()).add(float("inf") if doc is None else doc)
    out = []
    for doc, text in rows:
        own, lines = float("inf") if doc is None else doc, (text or "").split("\n")
        stay = [x for x in lines if len(k := lower(x.strip(BLANK))) < 10 or min(first[k]) == own]
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


def key(row):
    return tuple((x is None, x) for x in row)


@pytest.mark.parametrize("odd", [False, True])
def test_lines_stay_only_in_the_first_document(spark, odd):
    rows = [(3 * k + 1, t) for k, t in enumerate(texts())]
    if odd:  # a null id, a repeated id with its text and with another
        rows += [(None, rows[1][1]), (4, rows[1][1]), (4, rows[2][1] + "\n  RIVER lights Again  \n"),
                 (900, "river lights again\t")]
    got = [tuple(r) for r in deduplicate_lines(documents(spark, rows)).collect()]
    assert sorted(got, key=key) == sorted(expected_lines(rows), key=key)


def test_no_lines_in_an_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_minimal_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(find_slots(*build_hash(keys), keys)) == list(range(len(keys)))


def brute_fingerprint(text, n):
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower(text or "")) if w]
    runs = [" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_simhash_groups_equal_brute_force(spark):
    rows = [(3 * k + 1, t) for k, t in enumerate(texts(n=90))]
    prints = {d: brute_fingerprint(t, 4) for d, t in rows}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r[0]: (r[1] & (1 << 64) - 1, r[2]) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    assert got == {d: (prints[d], want[d]) for d in prints}
    assert len(set(want.values())) < len(want)


def test_simhash_takes_null_and_repeated_ids(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (None, "quite another text here"), (2, None), (1, "")]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 5), (1, 1), (2, 1), (5, 5), (5, 5)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [0, 2, 4, 7])
def test_trie_walk_finds_every_close_pair(spark, bits):
    rng = np.random.default_rng(bits)
    base = rng.integers(0, 1 << 63, 150).astype(np.uint64)
    flips = np.zeros(450, np.uint64)
    for _ in range(5):
        flips ^= np.uint64(1) << rng.integers(0, 64, 450).astype(np.uint64)
    prints = np.unique(np.concatenate([base, np.repeat(base, 3) ^ flips]))
    want = components(prints.tolist(), lambda a, b: (a ^ b).bit_count() <= bits)
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    for cell_rows, limit in ((4096, 65536), (30, 20)):  # one cell; many cells and blocks
        links = simhash.fingerprint_links(rows, bits, cell_rows, limit)
        found = {r[0] & (1 << 64) - 1: r[1] for r in graph.connected_components(links).collect()}
        groups = {}
        for x in prints.tolist():
            groups.setdefault(found.get(x, x), set()).add(x)
        wanted = {}
        for x, root in want.items():
            wanted.setdefault(root, set()).add(x)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))
