"""Where and when collisions are worse than usual: dense road miles, map hotspots, conditions of severe collisions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashflow.functions.geo import grid_cell
from crashflow.plans.common import points, recent
from crashflow.plans.locations import COLLISION_POINTS_SQL, COUNTY_EXTENT_SQL, county_extent

ROAD = ["caltrans_county", "state_route", "route_suffix", "postmile_prefix"]
CONDITIONS = ["weather_1", "road_surface", "lighting", "type_of_collision", "pcf_violation_category", "hit_and_run",
              "intersection", "alcohol_involved"]

HIGHWAY_MILE_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT {', '.join(ROAD)}, case_id, postmile, CAST(CAST(postmile AS VARCHAR) AS DECIMAL(38, 18)) AS place
           FROM collisions WHERE process_date >= '2019-01-01' AND state_route IS NOT NULL AND isfinite(postmile)),
     p AS (SELECT DISTINCT {', '.join(ROAD)}, postmile, place FROM r)
SELECT {', '.join('p.' + c for c in ROAD)}, p.postmile, count(DISTINCT r.case_id) AS collisions
FROM p JOIN r ON {' AND '.join(f'p.{c} IS NOT DISTINCT FROM r.{c}' for c in ROAD)} AND r.place >= p.place AND r.place < p.place + 1
GROUP BY ALL
"""


def _cell(value: str) -> str:
    return f"CAST(floor(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS BIGINT)"


COLLISION_HOTSPOTS_SQL = f"""
WITH e AS (SELECT {', '.join(f'{_cell(side)} AS {side}' for side in ('west', 'east', 'south', 'north'))} FROM ({COUNTY_EXTENT_SQL})),
     found AS (SELECT {_cell('longitude')} AS x, {_cell('latitude')} AS y, count(DISTINCT case_id) AS c
               FROM ({COLLISION_POINTS_SQL}) GROUP BY ALL),
     area AS (SELECT x, y, coalesce(c, 0) AS c
              FROM (SELECT unnest(range(west, east + 1)) AS x FROM e) CROSS JOIN (SELECT unnest(range(south, north + 1)) AS y FROM e)
              LEFT JOIN found USING (x, y)),
     t AS (SELECT count(*) AS n, avg(c) AS m, sqrt(avg(c * c) - avg(c) ** 2) AS s FROM area),
     blocks AS (SELECT a.x, a.y, a.c, count(*) AS w, sum(b.c) AS b FROM area a JOIN area b
                ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 WHERE a.c > 0 GROUP BY ALL)
SELECT x AS cell_x, y AS cell_y, c AS collisions,
       CASE WHEN s > 0 THEN (b - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score FROM blocks, t
"""

SEVERITY_PATTERNS_SQL = f"""
WITH r AS (SELECT {', '.join(CONDITIONS)}, collision_severity FROM collisions
           WHERE process_date >= '2019-01-01' AND collision_severity IS NOT NULL),
     g AS (SELECT {', '.join(CONDITIONS)}, collision_severity, count(*) AS severity_reports,
                  GROUPING({', '.join(CONDITIONS)}) AS left_out FROM r GROUP BY collision_severity, CUBE ({', '.join(CONDITIONS)})
           HAVING left_out < 255 AND {' AND '.join(f'(GROUPING({c}) = 1 OR {c} IS NOT NULL)' for c in CONDITIONS)}),
     p AS (SELECT *, sum(severity_reports) OVER (PARTITION BY left_out, {', '.join(CONDITIONS)}) AS reports FROM g),
     s AS (SELECT collision_severity, count(*) AS n FROM r GROUP BY ALL)
SELECT {', '.join(CONDITIONS)}, collision_severity, CAST(reports AS BIGINT) AS reports, severity_reports,
       severity_reports / reports / (n / (SELECT count(*) FROM r)) AS lift
FROM p JOIN s USING (collision_severity) WHERE reports * 20 >= (SELECT count(*) FROM r)
"""


def highway_mile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recent collisions within the mile that starts at each reported postmile of each state highway.

    A collision reported at q is seen from every postmile in (q - 1, q]. The
    stretches from which a case is seen are merged, so that it counts once,
    and turned into steps up and down; their running sum along the road gives
    all counts without comparing postmiles in pairs. Steps are summed up for
    each place first, so a road takes as many rows as it has places.
    """
    place = F.col("postmile").cast("string").cast("decimal(38,18)")
    finite = F.abs("postmile") < float("inf")
    reports = recent(spark, root).where(F.col("state_route").isNotNull() & finite).select(
        *ROAD, "case_id", "postmile", place.alias("place")).dropDuplicates([*ROAD, "case_id", "place"])
    along = Window.partitionBy(*ROAD, "case_id").orderBy("place")
    near = F.lag("place").over(along) > F.col("place") - 1
    # A stretch starts a mile before a report, or where the stretch of the case's report before it ends.
    steps = reports.select(*ROAD, "postmile", "place", F.when(near, F.lag("place").over(along)).otherwise(F.col("place") - 1).alias("from"))
    both = F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("step"), F.lit(None).cast("double").alias("postmile")),
                             F.struct(F.col("place").alias("at"), F.lit(-1).alias("step"), F.col("postmile"))))
    places = steps.select(*ROAD, both.alias("s")).groupBy(*ROAD, F.col("s.at").alias("at")).agg(
        F.sum("s.step").alias("step"), F.max("s.postmile").alias("postmile"))
    before = Window.partitionBy(*ROAD).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return places.withColumn("collisions", F.sum("step").over(before)).where(F.col("postmile").isNotNull()) \
        .select(*ROAD, "postmile", "collisions")


def collision_hotspots(spark: SparkSession, root: str, cells_per_degree: int = 10) -> DataFrame:
    """Map cells with collisions, each scored with its neighbours against the whole area (the Getis-Ord Gi* statistic).

    A high score means more collisions around a cell than chance explains.
    Cells outside the extent of all counties are left out; empty cells inside
    count for the averages.
    """
    sides = county_extent(spark, root).select(*[grid_cell(s, cells_per_degree).alias(s) for s in ("west", "east", "south", "north")])
    cells = points(spark, root).select("case_id", grid_cell("longitude", cells_per_degree).alias("cell_x"),
                                       grid_cell("latitude", cells_per_degree).alias("cell_y"))
    counts = cells.groupBy("cell_x", "cell_y").agg(F.count_distinct("case_id").alias("c")).crossJoin(F.broadcast(sides)) \
        .where("cell_x BETWEEN west AND east AND cell_y BETWEEN south AND north")
    n = (F.col("east") - F.col("west") + 1) * (F.col("north") - F.col("south") + 1)
    totals = counts.groupBy(n.alias("n")).agg((F.sum("c") / F.col("n")).alias("m"), (F.sum(F.col("c") * F.col("c")) / F.col("n")).alias("squares"))
    step = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    around = counts.select("*", step.alias("dx")).select("*", step.alias("dy")).groupBy(
        (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y")).agg(F.sum("c").alias("b"))

    def width(at: str, low: str, high: str):
        return F.least(F.col(at) + 1, F.col(high)) - F.greatest(F.col(at) - 1, F.col(low)) + 1

    w = width("cell_x", "west", "east") * width("cell_y", "south", "north")
    spread = F.sqrt(F.greatest(F.col("squares") - F.col("m") * F.col("m"), F.lit(0.0)))
    weight = F.sqrt(F.try_divide(F.col("n") * F.col("w") - F.col("w") * F.col("w"), F.col("n") - 1))
    return counts.withColumn("w", w).join(around, ["cell_x", "cell_y"]).crossJoin(F.broadcast(totals)).select(
        "cell_x", "cell_y", F.col("c").alias("collisions"),
        F.try_divide(F.col("b") - F.col("m") * F.col("w"), spread * weight).alias("score"))


def severity_patterns(spark: SparkSession, root: str, least_share: int = 20) -> DataFrame:
    """Frequent combinations of conditions, with how much likelier each severity is under them than overall.

    A pattern sets one or more of the conditions; it is frequent if at least
    one in ``least_share`` recent reports has it. Reports are counted by all
    conditions at once first, so only distinct combinations are spread over
    the patterns that they belong to.
    """
    reports = recent(spark, root).where(F.col("collision_severity").isNotNull()).groupBy(*CONDITIONS, "collision_severity") \
        .agg(F.count(F.lit(1)).alias("n"))
    chosen = {c: F.col("pattern").bitwiseAND(1 << k) != 0 for k, c in enumerate(CONDITIONS)}
    spread = reports.withColumn("pattern", F.explode(F.sequence(F.lit(1), F.lit((1 << len(CONDITIONS)) - 1)))) \
        .where(reduce(and_, [~use | F.col(c).isNotNull() for c, use in chosen.items()]))
    counts = spread.groupBy("pattern", *[F.when(use, F.col(c)).alias(c) for c, use in chosen.items()], "collision_severity") \
        .agg(F.sum("n").alias("severity_reports"))
    counts = counts.withColumn("reports", F.sum("severity_reports").over(Window.partitionBy("pattern", *CONDITIONS)))
    overall = reports.groupBy("collision_severity").agg(F.sum("n").alias("with_severity")).crossJoin(
        F.broadcast(reports.agg(F.sum("n").alias("total"))))
    return counts.join(overall, "collision_severity").where(F.col("reports") * least_share >= F.col("total")).select(
        *CONDITIONS, "collision_severity", "reports", "severity_reports",
        (F.col("severity_reports") / F.col("reports") / (F.col("with_severity") / F.col("total"))).alias("lift"))
