"""Vehicle-make reports over the parties of recent collisions (the bar chart)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.operators.extract import recent_children
from crashflow.operators.reports import (approx_distinct_per, approx_top_k, count_by, distinct_per,
                                         filter_present, rank_by_count, scale_to_max, top_k)
from crashflow.operators.spellings import unify_spellings
from crashflow.plans.common import recent, table

# Parties of collisions processed on or after 2019-01-01 whose make is present.
COUNTED_PARTIES_SQL = """
SELECT p.* FROM parties p
WHERE p.case_id IN (SELECT case_id FROM collisions WHERE process_date >= '2019-01-01')
  AND p.vehicle_make IS NOT NULL
"""

VEHICLE_MAKE_COUNTS_SQL = f"""
SELECT vehicle_make, count(*) AS count FROM ({COUNTED_PARTIES_SQL}) c GROUP BY vehicle_make
"""

TOP_VEHICLE_MAKES_SQL = f"""
SELECT vehicle_make, count FROM ({VEHICLE_MAKE_COUNTS_SQL}) m
ORDER BY count DESC, vehicle_make ASC LIMIT 10
"""

MAKE_RANKING_SQL = f"""
SELECT vehicle_make, count,
       CAST(row_number() OVER (ORDER BY count DESC, vehicle_make ASC) AS INTEGER) AS position
FROM ({VEHICLE_MAKE_COUNTS_SQL}) m
"""

MAKE_BAR_LENGTHS_SQL = f"""
SELECT vehicle_make, count, CAST(count AS DOUBLE) / max(count) OVER () * 800.0 AS bar_length
FROM ({TOP_VEHICLE_MAKES_SQL}) t
"""

DISTINCT_COLLISIONS_PER_MAKE_SQL = f"""
SELECT vehicle_make, count(DISTINCT case_id) AS collisions FROM ({COUNTED_PARTIES_SQL}) c
GROUP BY vehicle_make
"""

RECENT_PARTIES_SQL = """
SELECT * FROM parties
WHERE case_id IN (SELECT case_id FROM collisions WHERE process_date >= '2019-01-01')
"""

RECENT_VICTIMS_SQL = """
SELECT * FROM victims
WHERE case_id IN (SELECT case_id FROM collisions WHERE process_date >= '2019-01-01')
"""

RECENT_COLLISIONS_SQL = "SELECT * FROM collisions WHERE process_date >= '2019-01-01'"


def recent_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Collision reports processed on or after 2019-01-01, all 73 columns."""
    return recent(spark, root)


def recent_parties(spark: SparkSession, root: str) -> DataFrame:
    """Parties of collisions processed on or after 2019-01-01, each once, columns as stored."""
    return recent_children(table(spark, root, "parties"), table(spark, root, "collisions"))


def recent_victims(spark: SparkSession, root: str) -> DataFrame:
    """Victims of collisions processed on or after 2019-01-01, each once, columns as stored."""
    return recent_children(table(spark, root, "victims"), table(spark, root, "collisions"))


def counted_parties(spark: SparkSession, root: str) -> DataFrame:
    """Recent parties with a vehicle make (empty text is a make), only the columns reports use."""
    parties = table(spark, root, "parties").select("id", "case_id", "vehicle_make")
    return filter_present(recent_children(parties, table(spark, root, "collisions")), "vehicle_make")


def vehicle_make_counts(spark: SparkSession, root: str) -> DataFrame:
    """Party rows per exact vehicle_make text among recent parties."""
    return count_by(counted_parties(spark, root), "vehicle_make")


def vehicle_make_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The make that each vehicle_make text among recent parties stands for, with its party rows."""
    return unify_spellings(vehicle_make_counts(spark, root), "vehicle_make", "make")


def top_vehicle_makes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent makes among recent parties, ties broken by make."""
    return top_k(vehicle_make_counts(spark, root), "vehicle_make", 10)


def make_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every make of recent parties with its count and position (1 = most frequent)."""
    return rank_by_count(vehicle_make_counts(spark, root), "vehicle_make")


def make_bar_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten counts scaled so that the largest is 800 long."""
    return scale_to_max(top_vehicle_makes(spark, root), "count", 800.0)


def distinct_collisions_per_make(spark: SparkSession, root: str) -> DataFrame:
    """Distinct collisions each make was involved in, among recent parties."""
    return distinct_per(counted_parties(spark, root), "vehicle_make", "case_id", "collisions")


def approx_distinct_collisions_per_make(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct collisions per make, with fixed memory per make."""
    return approx_distinct_per(counted_parties(spark, root), "vehicle_make", "case_id",
                               "collisions_estimate")


def approx_top_makes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ten most frequent makes, in memory independent of the number of parties."""
    return approx_top_k(counted_parties(spark, root), "vehicle_make", 10, 0.001, "count_estimate") \
        .select("vehicle_make", F.col("count_estimate").cast("bigint"))
