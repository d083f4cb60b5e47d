import math
from collections import Counter

import pytest
from made import documents, texts

from crashflow.llm import ngrams


def brute(rows):
    docs = {}
    for doc, text in rows:
        docs.setdefault(doc, []).append((text or "").encode().lower().split())
    texts = [t for own in docs.values() for t in own]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    nexts, total = Counter(), words.total()
    for (a, _), n in pairs.items():
        nexts[a] += n
    out = {}
    for doc, own in docs.items():
        scores = [math.log(words[t[0]] / total) for t in own if t]
        mine = Counter(p for t in own for p in zip(t, t[1:]))
        for pair, n in mine.items():
            others = pairs[pair] - n
            scores += [math.log(others / nexts[pair[0]] if others else 0.4 * words[pair[1]] / total)] * n
        out[doc] = (len(scores), sum(scores) / len(scores) if scores else None)
    return out


@pytest.mark.parametrize("known,very,shard,fan", [(100_000, 1000, 1_500_000, 64), (60, 50, 300, 3), (1, 2, 100, 4)])
def test_scores_equal_brute_force(spark, monkeypatch, known, very, shard, fan):
    monkeypatch.setattr(ngrams, "KNOWN_WORDS", known)
    monkeypatch.setattr(ngrams, "VERY_FREQUENT", very)
    monkeypatch.setattr(ngrams, "SHARD_WORDS", shard)
    monkeypatch.setattr(ngrams, "BATCH_WORDS", 700)
    monkeypatch.setattr(ngrams, "FAN", fan)
    monkeypatch.setattr(ngrams, "LEAST_SHARDS", 5)
    rows = [(3 * k + 1, t) for k, t in enumerate(texts())] + [(None, "the river"), (4, "unheard word4"), (-5, "of old")]
    rows += [(1000 + k, "the river of light and the river of " + "the " * k) for k in range(30)]
    got = {r[0]: (r[1], r[2]) for r in ngrams.score_documents(documents(spark, rows)).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    for doc, (n, score) in want.items():
        assert got[doc] == (n, score and pytest.approx(score, rel=1e-9)), doc


def test_no_documents_no_scores(spark):
    assert ngrams.score_documents(documents(spark, [])).count() == 0
    assert [tuple(r) for r in ngrams.score_documents(documents(spark, [(1, None)])).collect()] == [(1, 0, None)]


def test_unseen_pairs_back_off_and_copies_score_higher(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "d c b a")]
    got = {r[0]: r[2] for r in ngrams.score_documents(documents(spark, rows)).collect()}
    share = math.log(3 / 12)
    assert got[3] == pytest.approx((share + 3 * (math.log(0.4) + share)) / 4)
    assert got[1] == got[2] == pytest.approx((share + math.log(1 / 2) + math.log(1 / 3) + math.log(1 / 3)) / 4)
