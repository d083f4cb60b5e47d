"""Report operators behind the dashboard: make counts, rankings, bars and map points."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_present(df: DataFrame, column: str = "vehicle_make") -> DataFrame:
    """Rows whose ``column`` is not null; empty text is a value and stays."""
    return df.where(F.col(column).isNotNull())


def count_by(df: DataFrame, column: str = "vehicle_make", name: str = "count") -> DataFrame:
    """Rows per exact value of ``column`` (case, white space and Unicode form matter).

    Planned as a partial aggregate on each task before the shuffle, so a
    value held by a large share of the rows never lands in one task whole.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Highest count first; ties broken by ``key`` ascending in code point order."""
    return counts.orderBy(F.desc(count), F.asc(key))


def top_k(counts: DataFrame, key: str, k: int = 10, count: str = "count") -> DataFrame:
    """The ``k`` highest counts, ties broken by key; plans as a distributed top-k."""
    return sort_by_count(counts, key, count).limit(k)


def rank_by_count(counts: DataFrame, key: str, count: str = "count",
                  name: str = "position") -> DataFrame:
    """Position 1, 2, ... by count descending then key ascending, no gaps or ties.

    Rows are numbered within groups of equal count and equal first two
    letters of the key, so that a long tail of keys counted once is ordered
    by many tasks. Each group starts after all rows of the groups before it;
    only the sizes of the groups are summed up in one task.
    """
    counts = counts.select(key, count).withColumn("__start", F.coalesce(F.substring(key, 1, 2), F.lit("")))
    sizes = counts.groupBy(count, "__start").agg(F.count(F.lit(1)).alias("__size"))
    above = Window.orderBy(F.desc(count), "__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(count, "__start", F.coalesce(F.sum("__size").over(above), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(count, "__start").orderBy(F.asc(key))
    return (counts.join(offsets, [count, "__start"])
            .select(key, count, (F.col("__offset") + F.row_number().over(within)).cast("int").alias(name)))


def scale_to_max(df: DataFrame, column: str = "count", extent: float = 800.0,
                 name: str = "bar_length") -> DataFrame:
    """Map ``column`` linearly from [0, max] onto [0, extent].

    The maximum is a scalar subquery, computed once and handed to every task.
    """
    top = df.agg(F.max(column)).scalar()
    return df.withColumn(name, F.try_divide(F.col(column).cast("double"), top) * F.lit(float(extent)))


def distinct_per(df: DataFrame, group: str, item: str, name: str) -> DataFrame:
    """Distinct ``item`` values per ``group``: the pairs are deduplicated first,
    then counted, both steps with partial aggregates."""
    return df.groupBy(group).agg(F.count_distinct(item).alias(name))


def approx_distinct_per(df: DataFrame, group: str, item: str, name: str,
                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``item`` values per ``group`` (HyperLogLog++).

    Each group keeps a fixed-size sketch whatever its number of rows; a
    relative standard deviation of 1% keeps estimates well within 5%.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(item, rsd).cast("double").alias(name))


def _frequent_items_summary(capacity: int):
    """A per-task frequent-items summary (Misra-Gries) of at most ``capacity`` counters.

    Every counter is a lower bound on its item's count in the task and falls
    short by at most the task's rows / (capacity + 1).
    """

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch.iloc[:, 0].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"item": counters.index.astype(object), "n": counters.values.astype("int64")})

    return summarise


def approx_top_k(df: DataFrame, column: str, k: int = 10, epsilon: float = 0.001,
                 name: str = "count_estimate") -> DataFrame:
    """Approximate ``k`` most frequent values of ``column`` in bounded memory.

    Each task reduces its rows to a Misra-Gries summary of
    ``ceil(1 / epsilon)`` counters, whose size does not grow with the input.
    Summaries add up: the summed counter of an item is at most its exact
    count and short of it by less than ``epsilon`` times all rows. The
    ``k`` largest summed counters are returned, ties by value.
    """
    capacity = math.ceil(1 / epsilon)
    summaries = (df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
                 .mapInPandas(_frequent_items_summary(capacity), "item string, n bigint"))
    merged = summaries.groupBy("item").agg(F.sum("n").alias(name))
    return top_k(merged.withColumnRenamed("item", column), column, k, name)


def cap_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows, the first ``n`` in ``order_by`` order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
