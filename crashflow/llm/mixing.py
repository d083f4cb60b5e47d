"""Mixing documents to target domain weights.

A document belongs to every domain in part: a classifier learnt from a table
of labelled documents gives its posterior over the domains. Documents then
get nonnegative rates (how often each should be seen), such that the tokens
expected of every domain match the target weights. The rates are fitted by
projected-gradient least squares; each step is one distributed sum over the
documents, and only as many numbers as there are domains reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import written

TOKENS = r"[^\s\p{Punct}]+|\p{Punct}+"  # words, and runs of punctuation


def _buckets(text: Column, buckets: int) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKENS), F.lit(0))
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int"))


def _constants(values: np.ndarray) -> Column:
    """The numbers as one constant array, folded before the query runs."""
    return F.split(F.lit(",".join(f"{x:.4f}" for x in values)), ",").cast("array<double>")


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], buckets: int = 8192,
                  max_labelled: int = 20_000) -> np.ndarray:
    """Log probabilities [domain, bucket] of hashed tokens, with the log prior in a last column.

    Learnt from at most ``max_labelled`` labelled documents (the first by a
    hash of their id), so the labels can be sent to every task.
    """
    sample = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "domain")), "doc_id")
    # Bucket -1 counts the documents themselves.
    tokens = rows.select("domain", F.explode(F.concat(F.array(F.lit(-1)), _buckets(F.col("text"), buckets))).alias("b"))
    counts = np.zeros((len(domains), buckets + 1))
    for r in tokens.groupBy("domain", "b").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[domains.index(r["domain"]), r["b"]] = r["n"]
    counts += 0.5
    words, prior = counts[:, :-1], counts[:, -1:]
    return np.log(np.hstack([words / words.sum(1, keepdims=True), prior / prior.sum()]))


def domain_posteriors(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, n_tokens, posteriors) of every row."""
    buckets, count = model.shape[1] - 1, len(model)
    # Only differences to the last domain matter.
    gains = [_constants(row[:-1] - model[-1, :-1]) for row in model[:-1]]
    base = [F.lit(float(row[-1] - model[-1, -1])) for row in model[:-1]]
    names = [f"s{k}" for k in range(count - 1)]
    zero = F.struct(*[b.alias(n) for b, n in zip(base, names)]) if names else F.struct(F.lit(0.0).alias("s"))

    def add(done: Column, b: Column) -> Column:
        return F.struct(*[(done[n] + F.get(g, b)).alias(n) for g, n in zip(gains, names)]) if names else done

    hashed = docs.select("doc_id", F.coalesce(_buckets(F.col("text"), buckets), F.array().cast("array<int>")).alias("b"))
    scored = hashed.select("doc_id", F.size("b").cast("long").alias("n_tokens"), F.aggregate("b", zero, add).alias("s"))
    scores = [F.col("s")[n] for n in names] + [F.lit(0.0)]
    top = F.greatest(*scores) if count > 1 else scores[0]
    odds = F.array(*[F.exp(s - top) for s in scores])
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return scored.withColumn("odds", odds).select(
        "doc_id", "n_tokens", F.transform("odds", lambda x: x / total).alias("posteriors"))


def fit_rates(members: DataFrame, targets: list[float], steps: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """``members`` (n_tokens, posteriors) with a ``rate`` of 0 or more for each row.

    Minimises the squared distance, in the metric of the domains' token
    covariance, between expected and wanted domain totals; the wanted totals
    share out the tokens there are by ``targets``. In that metric a step of
    length one never overshoots. Ends when every domain is within
    ``tolerance`` of all tokens, or a step no longer brings them closer.
    """
    count = len(targets)
    p = [F.element_at("posteriors", k + 1) for k in range(count)]
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    sums = members.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * p[a] * p[b]) for a, b in pairs]).first()
    spread = np.zeros((count, count))
    for (a, b), value in zip(pairs, sums[1:]):
        spread[a, b] = spread[b, a] = value or 0.0
    total = float(sums[0] or 0)
    wanted, inverse = np.array(targets) / sum(targets) * total, np.linalg.pinv(spread)
    rate, before = F.lit(1.0), np.inf
    for _ in range(steps if total else 0):
        now = np.array(members.agg(*[F.sum(F.col("n_tokens") * x * rate) for x in p]).first(), float)
        if (gap := np.abs(now - wanted).max()) <= tolerance * total or before - gap < tolerance * total / 100:
            break
        before = gap
        step = inverse @ (wanted - now)
        rate = F.greatest(F.lit(0.0), rate + sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)))
    return members.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], max_labelled: int = 20_000) -> DataFrame:
    """doc_id, n_tokens, posteriors and rate of every row of ``docs``.

    ``labelled`` has doc_id and domain; ``targets`` gives each domain's weight
    in the mix (not negative, not all zero). Posteriors follow the order of
    ``targets``. Rows without tokens (null or empty texts) get the prior as
    posteriors and add nothing to a total. Rows that repeat a doc_id are rated
    each by itself. Domains without a labelled document keep a small prior.
    Other columns are not read.
    """
    if not targets or min(targets.values()) < 0 or not math.fsum(targets.values()) > 0:
        raise ValueError("targets need weights of 0 or more, and one above 0")
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = learn_domains(own, labelled, list(targets), max_labelled=max_labelled)
    return fit_rates(written(domain_posteriors(own, model), "domain-posteriors"), list(targets.values()))
