"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the work. ``hot_keys`` finds
such keys on a sample, and ``salted_join`` spreads each hot key's rows over
``buckets`` tasks while copying only that key's (few, bounded) partner rows
to each of them. Cold keys join exactly as before: one scan, one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"

# 64-bit words in which ``may_be_among`` marks keys: one megabyte, however many keys there are.
WORDS = 1 << 17

# Hot keys already found in this process, by (plan hash, key, share, fraction).
# A stale entry can only make a join less balanced, never change its rows.
_FOUND: dict[tuple, list] = {}


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01,
             sample_fraction: float = 0.02, seed: int = 17, min_sampled: int = 5) -> list:
    """Keys that hold at least ``min_share`` of ``df``'s rows, judged on a sample.

    At most ``ceil(1 / min_share)`` keys can qualify, so the list brought to
    the driver has a fixed bound whatever the data size. A key must also be
    seen ``min_sampled`` times in the sample, so small tables do not call a
    key hot on one sighting. A sample decides only how the work is split,
    never which rows are returned.
    """
    keys = df.select(key)
    # The optimised plan's hash: projections collapse, so any selection of
    # the same table's key column shares one sample.
    plan_hash = keys._jdf.queryExecution().optimizedPlan().semanticHash()
    memo = (df.sparkSession.sparkContext.applicationId, plan_hash, min_share, sample_fraction, min_sampled)
    if memo in _FOUND:
        return _FOUND[memo]
    limit = math.ceil(1 / min_share) + 1
    sampled = keys.where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    # rollup adds a grand-total row (grouping id 1), which always sorts first.
    rows = (sampled.rollup(key).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
            .orderBy(F.desc("n"), F.desc("g")).limit(limit).collect())
    total = next((r["n"] for r in rows if r["g"] == 1), 0)
    threshold = max(min_share * total, min_sampled)
    found = [r[key] for r in rows if r["g"] == 0 and r["n"] >= threshold] if total else []
    _FOUND[memo] = found
    return found


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that is always shuffled, for rows that grow with the tables.

    Spark judges a few columns of a wide, compressed table far smaller than
    they are, and would collect them on the driver to copy them to every task.
    """
    return rows.hint("merge")


def may_be_among(key: str, keys: DataFrame) -> Column:
    """Whether a row's ``key`` may be in the column of that name in ``keys``: true for all that are, and for few others.

    As a filter before a shuffled join that keeps few of its rows, it spares
    most others the shuffle. Each task gets a bitmap of a fixed size, in which
    the hashes of the keys are marked, never the keys. With a million keys
    about one in ten other rows passes, with tens of millions nearly all do.
    """
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    marks = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    empty = keys.sparkSession.range(WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = marks.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).scalar()
    return F.getbit(F.get(bitmap, word), bit) == 1


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                hot: list | None = None, buckets: int = 32, keep_salt: bool = False) -> DataFrame:
    """Equi-join on ``key`` with the rows of hot keys spread over ``buckets`` tasks.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``. Each left row of a hot key gets a
    salt from a hash of its whole row; the right rows of hot keys are copied
    once per salt value. ``right`` must hold few rows per hot key (for a semi
    or anti join, pass distinct keys), which bounds the copies at
    ``len(hot) * buckets * rows per key``. Null keys never match, as in a
    plain equi-join; an anti join keeps their rows without shuffling them.
    ``keep_salt`` joins on the salt even if no key is hot, so that the stored
    state of a stream join always has the same key.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if how == "left_anti":
        # Null keys never match, so those rows skip the shuffle instead of all
        # landing in one task.
        unmatched = left.where(F.col(key).isNull())
        rest = _salted(left.where(F.col(key).isNotNull()), right, key, how, hot, buckets, keep_salt)
        return rest.unionByName(unmatched)
    return _salted(left, right, key, how, hot, buckets, keep_salt)


def _salted(left: DataFrame, right: DataFrame, key: str, how: str, hot: list | None,
            buckets: int, keep_salt: bool) -> DataFrame:
    if not hot and not keep_salt:
        return left.join(shuffled(right), key, how)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    salted_left = left.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(*left.columns), F.lit(buckets))).otherwise(F.lit(0)))
    salted_right = right.withColumn(
        SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .otherwise(F.array(F.lit(0)))))
    joined = salted_left.join(shuffled(salted_right), [key, SALT], how).drop(SALT)
    if how == "inner":
        out = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
        return joined.select(*out)
    return joined
