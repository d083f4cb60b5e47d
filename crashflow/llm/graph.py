"""Linking helpers: written intermediate tables, pair blocks, connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.operators.skew import salted_join
from crashflow.session import run_folder

HOT_LINKS = 10_000  # links of a node that one task may take
MOST_HOT = 500      # nodes with a larger share of all links than one part in so many are always split


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage like a checkpoint: a lost executor costs no more than
    the stage that reads the files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pair_blocks(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Rows of each group dealt into blocks so that no task holds a whole hot group.

    Adds ``block``, ``block_a`` and ``block_b``. Grouped by the keys and
    (``block_a``, ``block_b``), every two rows of a group meet exactly once:
    inside a block where ``block_a = block_b``, else across the two blocks.
    Groups of up to ``limit`` rows stay whole.
    """
    hot = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > limit)
           .withColumn("__blocks", F.ceil(F.col("__n") / limit).cast("int")).drop("__n"))
    dealt = rows.join(hot, keys, "left").withColumn("__blocks", F.coalesce("__blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.col("__blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    return (dealt.withColumn("__other", other)
            .withColumn("block_a", F.least("block", "__other")).withColumn("block_b", F.greatest("block", "__other"))
            .drop("__other", "__blocks"))


def join_forest(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the trees of ``label`` (each node's root, a smaller index) along the links i-j."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := label[label], label):
            label = above
    return label


def _hot_nodes(both: DataFrame, links: int) -> tuple[tuple, list[int]]:
    """(count and checksum of the links, nodes with so many of them that a task shouldn't take them alone)."""
    limit = max(HOT_LINKS, links // MOST_HOT)
    nodes = both.groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum"))
    n, total, hot = nodes.agg(F.sum("n"), F.sum("sum"), F.collect_list(F.when(F.col("n") > limit, F.col("u")))).first()
    return (n, total), hot


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps: each links a node's
    neighbours to the smallest node it knows, until every component is a star.
    The smallest neighbour comes from partial minima, and the links of a node
    that has very many are dealt to several tasks for the join with it. There
    are at most ``2 * MOST_HOT`` such nodes, however many links there are.
    """
    def ordered(a, b):
        return F.greatest(a, b).alias("u"), F.least(a, b).alias("v")

    edges = written(links.select(*ordered("a", "b")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        seen, hot = _hot_nodes(both, edges.count())
        if seen == state:
            break
        state = seen
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = salted_join(both.where("v > u"), least, "u", hot=hot).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = salted_join(large, least, "u", hot=hot).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
