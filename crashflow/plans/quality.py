"""Data-quality reports over the collision tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashflow.operators import quality
from crashflow.plans.common import table

ORPHAN_CHILD_ROWS_SQL = """
SELECT 'parties' AS source, id, case_id FROM parties
WHERE case_id IS NULL OR case_id NOT IN (SELECT case_id FROM collisions)
UNION ALL
SELECT 'victims' AS source, id, case_id FROM victims
WHERE case_id IS NULL OR case_id NOT IN (SELECT case_id FROM collisions)
"""

REPEATED_CASE_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM collisions GROUP BY ALL)
SELECT case_id, sum(n) AS reports, count(*) AS distinct_reports,
       count(DISTINCT process_date) AS process_dates,
       min(process_date) AS first_process_date, max(process_date) AS last_process_date
FROM d GROUP BY case_id HAVING sum(n) >= 2
"""

PARTY_COUNT_MISMATCHES_SQL = """
WITH counted AS (SELECT case_id, count(*) AS parties FROM parties WHERE case_id IS NOT NULL GROUP BY case_id),
ids AS (SELECT DISTINCT case_id FROM collisions),
declared AS (SELECT DISTINCT case_id, party_count AS declared FROM collisions WHERE party_count IS NOT NULL),
all_null AS (SELECT case_id, CAST(NULL AS INTEGER) AS declared FROM ids
             WHERE case_id NOT IN (SELECT case_id FROM declared)),
pairs AS (SELECT * FROM declared UNION ALL SELECT * FROM all_null)
SELECT p.case_id, p.declared, coalesce(c.parties, 0) AS parties
FROM pairs p LEFT JOIN counted c USING (case_id)
WHERE p.declared IS NULL OR p.declared <> coalesce(c.parties, 0)
"""


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parties and victims whose case_id is null or matches no collision report."""
    return quality.orphan_child_rows(table(spark, root, "parties"), table(spark, root, "victims"),
                                     table(spark, root, "collisions"))


def repeated_case_ids(spark: SparkSession, root: str) -> DataFrame:
    """Case ids with two or more collision reports, and how the copies differ."""
    return quality.repeated_case_ids(table(spark, root, "collisions"))


def party_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Collision reports whose declared party_count differs from their party rows."""
    return quality.party_count_mismatches(table(spark, root, "collisions").select("case_id", "party_count"),
                                          table(spark, root, "parties").select("case_id"))


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """What revised collision reports changed, field by field."""
    return quality.version_changes(table(spark, root, "collisions"), "case_id", "process_date")
