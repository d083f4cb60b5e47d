import numpy as np
import pytest
from made import documents
from test_lines_simhash import components

from crashflow.llm import caps, graph, mixing


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 1, "x") for k, v in rows], "vec_id long, embedding array<float>, label int, cap string")


def brute(rows, least):
    good = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {k: v / np.linalg.norm(v) for k, v in good.items()}

    def linked(a, b):
        return a in unit and b in unit and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= least
    ids = [k for k, _ in rows]
    root = components(sorted(ids), linked)
    return {k: (sum(linked(min(k, j), max(k, j)) for j in ids if j != k), root[k], root[k] == k) for k in ids}


@pytest.mark.parametrize("limit", [16384, 25])
def test_linked_vectors_equal_brute_force(spark, limit):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 32))
    near = np.repeat(centres[:20], 5, 0) + 0.12 * rng.standard_normal((100, 32))
    rows = [(7 * k + 2, [float(np.float32(x)) for x in v]) for k, v in enumerate(np.vstack([centres, near, centres[:9]]))]
    # Made-up faulty vectors: they link with nothing.
    rows += [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None] + [1.0] * 31), (5004, [float("nan")] * 32),
             (5005, [float("inf")] * 32), (5006, [1.0] * 32), (5007, [1.0] * 8)]
    got = {r[0]: tuple(r)[1:] for r in caps.near_duplicates(vectors(spark, rows), 0.9, limit).collect()}
    want = brute(rows, 0.9)
    found, there = (sum(v[0] for v in x.values()) for x in (got, want))
    assert all(got[k][0] <= want[k][0] for k in want)  # no pair below the threshold
    assert found >= 0.97 * there > 0
    assert sum(got[k][1:] == want[k][1:] for k in want) >= 0.97 * len(want)
    assert all(got[k] == (0, k, True) for k in range(5000, 5008))


@pytest.mark.parametrize("dim", [64, 384])
@pytest.mark.parametrize("vectors_in_table", [2_000, 100_000, 10_000_000, 1_000_000_000])
def test_filters_keep_their_recall_at_every_size(dim, vectors_in_table):
    plan = caps.calibrate(dim, vectors_in_table, 0.9, seed=7)
    codes = caps.random_codes(dim, *plan, seed=7)
    one, other = (set(zip(*(x.tolist() for x in caps.list_decode(part, codes))))
                  for part in caps.random_pairs(dim, 0.9, 500, np.random.default_rng(99)))
    assert len({row for row, _ in one & other}) >= 0.95 * 500
    load = len(one) / 500 / (plan[0] * plan[1] ** 2)
    assert load * vectors_in_table <= 2 * caps.CAP_VECTORS


def test_links_are_found_through_many_filters(spark, monkeypatch):
    monkeypatch.setattr(caps, "CAP_VECTORS", 40)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((300, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([centres, centres[:200] + 0.3 * rng.standard_normal((200, 24))]))]
    got = {r[0]: r[1] for r in caps.near_duplicates(vectors(spark, rows), 0.9).collect()}
    want = {k: v[0] for k, v in brute(rows, 0.9).items()}
    assert all(got[k] <= want[k] for k in want) and sum(got.values()) >= 0.95 * sum(want.values()) > 100


def test_components_of_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "HOT_LINKS", 20)
    rng = np.random.default_rng(2)
    links = [(500, k) for k in range(501, 900)] + [(k, 2000) for k in range(1000, 1400)] + [(1399, 500), (7, 7)]
    links += [(5000 + k, 5001 + k) for k in range(60)] + [tuple(x) for x in rng.integers(6000, 6400, (300, 2)).tolist()]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = {frozenset(x) for x in links}
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    assert got == components(nodes, lambda a, b: frozenset((a, b)) in linked)


def test_vectors_without_id_and_empty_tables(spark):
    got = caps.near_duplicates(vectors(spark, [(None, [1.0, 2.0]), (4, [1.0, 2.0]), (9, [2.0, 4.0])])).collect()
    assert sorted(tuple(r)[1:] for r in got if r[0]) == [(1, 4, False), (1, 4, True)]
    assert [tuple(r) for r in got if r[0] is None] == [(None, 0, None, False)]
    assert caps.near_duplicates(vectors(spark, [])).count() == 0


def domain_texts(n=240):
    rng = np.random.default_rng(2)
    words = {"good": "calm river stone light", "poor": "buy now !! cheap", "toxic": "awful rude nasty words"}
    for k in range(n):
        domain = ("good", "good", "poor", "toxic")[k % 4]
        own = rng.choice(words[domain].split(), rng.integers(5, 30))
        yield k, domain, " ".join([*own, *rng.choice("the of and a".split(), 10)])


def test_rates_bring_the_domains_to_their_targets(spark):
    rows = list(domain_texts())
    labels = spark.createDataFrame([(k, d) for k, d, _ in rows if k % 3 == 0] + [(None, "good"), (3, None)],
                                   "doc_id long, domain string")
    docs = documents(spark, [(k, t) for k, _, t in rows] + [(None, None), (900, ""), (0, rows[0][2])])
    targets = {"good": 0.6, "poor": 0.4, "toxic": 0.0}
    got = mixing.mix(docs, labels, targets).collect()
    assert len(got) == len(rows) + 3 and min(r["rate"] for r in got) >= 0
    totals = np.sum([r["rate"] * r["n_tokens"] * np.array(r["posteriors"]) for r in got], 0)
    assert np.allclose(totals / sum(r["n_tokens"] for r in got), [0.6, 0.4, 0.0], atol=2e-3)
    names = list(targets)
    right = [names[int(np.argmax(r["posteriors"]))] == rows[r["doc_id"]][1] for r in got if (r["doc_id"] or 900) < 900]
    assert np.mean(right) > 0.97


def test_mixing_empty_and_unlabelled_tables(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert mixing.mix(documents(spark, []), none, {"a": 1.0}).count() == 0
    got = mixing.mix(documents(spark, [(1, "some words here")]), none, {"a": 1.0, "b": 1.0}).collect()
    assert np.allclose(got[0]["posteriors"], [0.5, 0.5])
    with pytest.raises(ValueError):
        mixing.mix(documents(spark, []), none, {"a": 0.0})
