"""Reports on the victims of recent collisions, and on when those collisions happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.operators.extract import recent_children
from crashflow.plans.common import recent, table

# A date written YYYY-MM-DD with a possible month and day.
DATE = r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"

VICTIM_INJURY_SUMMARY_SQL = """
SELECT victim_degree_of_injury, victim_role, count(*) AS victims FROM victims
WHERE case_id IN (SELECT case_id FROM collisions WHERE process_date >= '2019-01-01')
GROUP BY ALL
"""

COLLISIONS_PER_MONTH_SQL = f"""
SELECT CASE WHEN regexp_full_match(collision_date, '{DATE}') THEN collision_date[:7] END AS month,
       collision_severity, count(*) AS reports, count(DISTINCT case_id) AS collisions
FROM collisions WHERE process_date >= '2019-01-01' GROUP BY ALL
"""


def victim_injury_summary(spark: SparkSession, root: str) -> DataFrame:
    """Victims of recent collisions per degree of injury and role, both as written; null is a value of its own."""
    victims = table(spark, root, "victims").select("case_id", "victim_degree_of_injury", "victim_role")
    return recent_children(victims, table(spark, root, "collisions")) \
        .groupBy("victim_degree_of_injury", "victim_role").agg(F.count(F.lit(1)).alias("victims"))


def collisions_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Recent reports and distinct collisions per month of the collision and severity.

    Recent means recently processed, so older months occur. A collision date
    that is no date gives a null month.
    """
    month = F.when(F.col("collision_date").rlike(rf"\A{DATE}\z"), F.substring("collision_date", 1, 7))
    return recent(spark, root).groupBy(month.alias("month"), "collision_severity").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("case_id").alias("collisions"))
