import math

import numpy as np
import pytest

from crashflow.llm import codes


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 3, "x") for i, v in rows], "vec_id long, embedding array<float>, error int, part string")


def plain(rows, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    whole = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def nearest():
        far = np.square(whole[:, :, None] - books[None]).sum(-1)
        return far.argmin(-1), far.min(-1)

    for _ in range(rounds):
        entry, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (mine := whole[entry[:, p] == e, p]).size:
                    books[p, e] = mine.sum(0) // len(mine)
    entry, error = nearest()
    return books, {r[0]: (bytes(e.tolist()), int(x)) for r, e, x in zip(rows, entry, error.sum(1))}


def test_codes_match_comparing_every_entry(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (5, 12))
    rows = [(k, (centres[k % 5] + rng.normal(0, 0.03, 12)).tolist()) for k in range(300)]
    rows += [(400 + k, [0.25] * 12) for k in range(40)] + [(500, [0.0] * 12), (501, [900.0, -900.0] * 6)]
    rows += [(600, None), (601, [None] + [0.1] * 11), (602, [math.nan] * 12), (603, [math.inf] + [0.0] * 11)]
    table = vectors(spark, rows).repartition(5)
    books, want = plain(rows, 4, 64, 2)
    learned = codes.learn_codebooks(table, parts=4, entries=64, rounds=2)
    assert np.array_equal(learned, books)
    coded = codes.encode(table, learned, keep=("part",))
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == want
    assert coded.columns == ["vec_id", "part", "code", "error"]


def test_decoded_vectors_are_near(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(0, 0.1, 8).tolist()) for k in range(60)]
    table = vectors(spark, rows)
    books = codes.learn_codebooks(table, parts=4, rounds=0)
    back = {r["vec_id"]: r["embedding"] for r in codes.decode(codes.encode(table, books), books).collect()}
    assert all(np.allclose(back[k], v, atol=1 / 256) for k, v in rows)


def test_few_empty_and_uneven_vectors(spark):
    empty = vectors(spark, [(1, None)])
    assert codes.encode(empty, codes.learn_codebooks(empty)).count() == 0
    table = vectors(spark, [(1, [0.5, 0.5, 0.5]), (None, [0.5, 0.5, 0.5]), (2, []), (3, [1e30, 0.0])])
    books = codes.learn_codebooks(table, parts=2, entries=8, rounds=1)
    assert books.shape == (2, 4, 2)
    coded = {r["vec_id"]: r["error"] for r in codes.encode(table, books).collect()}
    assert coded == {1: 0, None: 0, 2: 0, 3: 0}
    with pytest.raises(ValueError):
        codes.learn_codebooks(table, entries=65)


def test_ties_take_the_lower_entry():
    index = codes.PartIndex(np.array([[4, 0], [0, 0], [0, 0], [8, 0]]))
    entry, error = index.nearest(np.array([[2, 0], [0, 0], [6, 0], [1000, -1000]]))
    assert entry.tolist() == [0, 1, 0, 3] and error.tolist() == [4, 0, 4, 992 ** 2 + 1000 ** 2]
