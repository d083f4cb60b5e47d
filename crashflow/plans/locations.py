"""Where collisions happen: coordinates, combined rows, map points and counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.geo import grid_cell, project
from crashflow.functions.records import to_records
from crashflow.operators.enrich import coordinate_rejects as rejects_of
from crashflow.operators.enrich import with_both_coordinates
from crashflow.operators.geo import county_boxes as boxes_of
from crashflow.operators.geo import county_extent as extent_of
from crashflow.operators.geo import counts_per_county, locate_points
from crashflow.operators.quality import orphan_coordinates as orphans_of
from crashflow.operators.reports import cap_rows, count_by
from crashflow.operators.skew import hot_keys, salted_join, shuffled
from crashflow.plans.common import (cleaned_coordinates, combined_batch, located, points, polygons, recent,
                                    table)
from crashflow.plans.makes import COUNTED_PARTIES_SQL, counted_parties

# Coordinates text parsed as a finite decimal number, or null.
_DECIMAL = r"'^[ \t\n\x0B\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$'"


def _parse_sql(column: str) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({column}, {_DECIMAL}, 1), '') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


CLEAN_COORDINATES_SQL = f"""
SELECT case_id, {_parse_sql('latitude')} AS latitude, {_parse_sql('longitude')} AS longitude
FROM coordinates_csv
"""

COORDINATE_REJECTS_SQL = f"""
SELECT row_index, case_id, latitude AS latitude_text, longitude AS longitude_text
FROM coordinates_csv
WHERE ({_parse_sql('latitude')}) IS NULL OR ({_parse_sql('longitude')}) IS NULL
"""

COMBINE_BATCH_SQL = f"""
SELECT c.case_id, c.latitude, c.longitude, r.* EXCLUDE (case_id)
FROM ({CLEAN_COORDINATES_SQL}) c
JOIN (SELECT * FROM collisions WHERE process_date >= '2019-01-01') r ON c.case_id = r.case_id
"""

COLLISION_POINTS_SQL = f"""
SELECT case_id, longitude, latitude FROM ({COMBINE_BATCH_SQL}) b
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

MAP_POINTS_SQL = f"""
SELECT longitude, latitude FROM ({COLLISION_POINTS_SQL}) p
ORDER BY case_id, longitude, latitude LIMIT 10000
"""

COLLISION_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS BIGINT) AS cell_x,
       CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS BIGINT) AS cell_y,
       count(*) AS collisions
FROM ({COLLISION_POINTS_SQL}) p GROUP BY ALL
"""

JOIN_FANOUT_KEYS_SQL = f"""
WITH m AS (SELECT case_id, count(*) AS coordinate_rows FROM ({CLEAN_COORDINATES_SQL}) c
           WHERE case_id IS NOT NULL GROUP BY case_id),
     n AS (SELECT case_id, count(*) AS collision_rows FROM collisions
           WHERE process_date >= '2019-01-01' GROUP BY case_id)
SELECT case_id, coordinate_rows, collision_rows, coordinate_rows * collision_rows AS combined_rows
FROM m JOIN n USING (case_id) WHERE coordinate_rows * collision_rows >= 2
"""

COLLISIONS_WITHOUT_COORDINATES_SQL = f"""
SELECT case_id, count(*) AS reports FROM collisions
WHERE process_date >= '2019-01-01'
  AND case_id NOT IN (SELECT case_id FROM ({CLEAN_COORDINATES_SQL}) c
                      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND case_id IS NOT NULL)
GROUP BY case_id
"""

ORPHAN_COORDINATES_SQL = """
SELECT row_index, case_id,
       coalesce(case_id IN (SELECT ltrim(case_id, '0') FROM collisions) AND NOT starts_with(case_id, '0'),
                false) AS recoverable
FROM coordinates_csv
WHERE case_id IS NULL OR case_id NOT IN (SELECT case_id FROM collisions)
"""

_COUNTY_BOXES_CTE = """
WITH poly AS (
  SELECT county_name, geometry_type,
         CAST(CASE WHEN geometry_type = 'Polygon' THEN '[' || coordinates_json || ']'
                   ELSE coordinates_json END AS DOUBLE[][][][]) AS polygons
  FROM county_features),
verts AS (SELECT county_name, unnest(flatten(flatten(polygons))) AS v FROM poly)
"""

COUNTY_BOUNDING_BOXES_SQL = _COUNTY_BOXES_CTE + """
SELECT county_name, min(v[1]) AS west, max(v[1]) AS east, min(v[2]) AS south, max(v[2]) AS north
FROM verts GROUP BY county_name
"""

COUNTY_EXTENT_SQL = _COUNTY_BOXES_CTE + """
SELECT min(v[1]) AS west, max(v[1]) AS east, min(v[2]) AS south, max(v[2]) AS north FROM verts
"""

COORDINATES_OUTSIDE_EXTENT_SQL = f"""
WITH e AS ({COUNTY_EXTENT_SQL})
SELECT c.case_id, c.latitude, c.longitude FROM ({CLEAN_COORDINATES_SQL}) c, e
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  AND (c.longitude < e.west OR c.longitude > e.east OR c.latitude < e.south OR c.latitude > e.north)
"""

# The even-odd test over every ring edge of every county, for one set of points
# ``pts(rid, longitude, latitude)``: a point is in the county whose edges its
# eastward ray crosses an odd number of times.
_EDGES_CTE = """
poly AS (
  SELECT county_name,
         CAST(CASE WHEN geometry_type = 'Polygon' THEN '[' || coordinates_json || ']'
                   ELSE coordinates_json END AS DOUBLE[][][][]) AS polygons
  FROM county_features),
rings AS (SELECT county_name, unnest(flatten(polygons)) AS ring FROM poly),
idx AS (SELECT county_name, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings),
edges AS (SELECT county_name, ring[i][1] AS x1, ring[i][2] AS y1,
                 ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][1] AS x2,
                 ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][2] AS y2 FROM idx),
hits AS (
  SELECT p.rid, e.county_name FROM pts p JOIN edges e
    ON (e.y1 > p.latitude) <> (e.y2 > p.latitude)
   AND CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
            THEN e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) END > p.longitude
  GROUP BY p.rid, e.county_name HAVING count(*) % 2 = 1),
placed AS (SELECT p.*, h.county_name FROM pts p LEFT JOIN hits h USING (rid))
"""

LOCATE_COLLISION_COUNTY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS rid, * FROM ({COLLISION_POINTS_SQL}) c),
{_EDGES_CTE}
SELECT case_id, longitude, latitude, county_name FROM placed
"""

COLLISIONS_PER_COUNTY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS rid, * FROM ({COLLISION_POINTS_SQL}) c),
{_EDGES_CTE},
per AS (SELECT county_name, count(*) AS collisions FROM placed GROUP BY county_name)
SELECT f.county_name, coalesce(per.collisions, 0) AS collisions
FROM (SELECT DISTINCT county_name FROM county_features) f LEFT JOIN per USING (county_name)
UNION ALL
SELECT county_name, collisions FROM per WHERE county_name IS NULL
"""

COUNTY_SEVERITY_COUNTS_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS rid, longitude, latitude, collision_severity
             FROM ({COMBINE_BATCH_SQL}) b WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
{_EDGES_CTE}
SELECT county_name, collision_severity, count(*) AS collisions FROM placed
GROUP BY county_name, collision_severity
"""

REPORTED_VS_LOCATED_COUNTY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS rid, longitude, latitude, county_location
             FROM ({COMBINE_BATCH_SQL}) b WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
{_EDGES_CTE}
SELECT county_location AS reported, county_name AS located,
       coalesce(lower(regexp_replace(county_location, '^\\s+|\\s+$', '', 'g'))
                = lower(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g')), false) AS matches,
       count(*) AS rows
FROM placed GROUP BY county_location, county_name
"""

MAKES_BY_COUNTY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS rid, * FROM ({COLLISION_POINTS_SQL}) c),
{_EDGES_CTE},
places AS (SELECT DISTINCT case_id, county_name FROM placed)
SELECT pl.county_name, p.vehicle_make, count(*) AS parties
FROM ({COUNTED_PARTIES_SQL}) p JOIN places pl ON p.case_id = pl.case_id
GROUP BY pl.county_name, p.vehicle_make
"""


COUNTY_POLYGONS_SQL = """
SELECT county_name, geometry_type,
       CAST(CASE WHEN geometry_type = 'Polygon' THEN '[' || coordinates_json || ']'
                 ELSE coordinates_json END AS DOUBLE[][][][]) AS polygons
FROM county_features
"""

# The position a map click names when none is given: the middle of the state.
DEFAULT_POINT = (-119.4179, 36.7783)

COUNTY_AT_POINT_SQL = f"""
WITH pts AS (SELECT 1 AS rid, CAST({DEFAULT_POINT[0]} AS DOUBLE) AS longitude,
                    CAST({DEFAULT_POINT[1]} AS DOUBLE) AS latitude),
{_EDGES_CTE}
SELECT longitude, latitude, county_name FROM placed
"""


PROJECTED_MAP_POINTS_SQL = f"""
WITH e AS ({COUNTY_EXTENT_SQL}),
     k AS (SELECT *, least(900.0 / (east - west), 900.0 / (north - south)) AS k FROM e)
SELECT p.longitude, p.latitude,
       450.0 + k.k * (p.longitude - (k.west + k.east) / 2) AS x,
       450.0 - k.k * (p.latitude - (k.south + k.north) / 2) AS y
FROM ({MAP_POINTS_SQL}) p, k
"""


def clean_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The coordinates file parsed: case_id as text, unusable numbers as null."""
    return cleaned_coordinates(spark, root)


def coordinate_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates rows whose latitude or longitude text cleaning turns into null."""
    return rejects_of(table(spark, root, "coordinates_csv"))


def combine_batch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned coordinates joined to recent collisions: 75 columns, case_id once."""
    return combined_batch(spark, root)


def combined_records(spark: SparkSession, root: str) -> DataFrame:
    """The combined rows as keyed JSON records, as the enrichment job publishes them."""
    return to_records(combined_batch(spark, root), "case_id")


def collision_points(spark: SparkSession, root: str) -> DataFrame:
    """Every combined row with both coordinates, uncapped: case_id, longitude, latitude."""
    return points(spark, root)


def map_points(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` collision points by case_id, longitude, latitude (a distributed top-n)."""
    return cap_rows(points(spark, root), n, ["case_id", "longitude", "latitude"]).select("longitude", "latitude")


def county_polygons(spark: SparkSession, root: str) -> DataFrame:
    """County shapes as four-level coordinate arrays, Polygons and MultiPolygons alike."""
    return polygons(spark, root)


def county_extent(spark: SparkSession, root: str) -> DataFrame:
    """One row: the extent of all county shapes."""
    return extent_of(polygons(spark, root))


def county_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each county shape."""
    return boxes_of(polygons(spark, root))


def _extent_fields(spark: SparkSession, root: str) -> dict:
    """west, east, south and north of the county extent as columns of one scalar
    subquery, computed once and handed to every task."""
    extent = extent_of(polygons(spark, root))
    box = extent.select(F.struct("west", "east", "south", "north")).scalar()
    return {k: box[k] for k in ("west", "east", "south", "north")}


def projected_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Map points projected onto a 900 x 900 canvas fitted to the county extent."""
    e = _extent_fields(spark, root)
    xy = project("longitude", "latitude", e["west"], e["east"], e["south"], e["north"], 900.0, 900.0)
    return map_points(spark, root).select("longitude", "latitude", xy["x"].alias("x"), xy["y"].alias("y"))


def collision_density_grid(spark: SparkSession, root: str, cells_per_degree: int = 10) -> DataFrame:
    """Collision points per 0.1-degree cell, every point counted."""
    cells = points(spark, root).select(grid_cell("longitude", cells_per_degree).alias("cell_x"),
                                       grid_cell("latitude", cells_per_degree).alias("cell_y"))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("collisions"))


def coordinates_outside_extent(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned coordinates outside the county extent (boundary counts as inside)."""
    e = _extent_fields(spark, root)
    c = with_both_coordinates(cleaned_coordinates(spark, root))
    return c.where((F.col("longitude") < e["west"]) | (F.col("longitude") > e["east"])
                   | (F.col("latitude") < e["south"]) | (F.col("latitude") > e["north"])) \
        .select("case_id", "latitude", "longitude")


def locate_collision_county(spark: SparkSession, root: str) -> DataFrame:
    """Each collision point with the county shape containing it (null when none)."""
    return located(spark, root)


def county_at_point(spark: SparkSession, root: str, longitude: float = DEFAULT_POINT[0],
                    latitude: float = DEFAULT_POINT[1]) -> DataFrame:
    """The county containing one position, as the map names a clicked county."""
    point = spark.range(1).select(F.lit(float(longitude)).alias("longitude"),
                                  F.lit(float(latitude)).alias("latitude"))
    return locate_points(point, polygons(spark, root))


def collisions_per_county(spark: SparkSession, root: str) -> DataFrame:
    """Located collision points per county; empty counties show 0, points in
    no county get a row with a null name."""
    return counts_per_county(located(spark, root), table(spark, root, "county_features"))


def county_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located collision points per county and collision severity."""
    rows = located(spark, root, extra=("collision_severity",))
    return rows.groupBy("county_name", "collision_severity").agg(F.count(F.lit(1)).alias("collisions"))


def reported_vs_located_county(spark: SparkSession, root: str) -> DataFrame:
    """Reported county_location against the county the point falls in."""
    rows = located(spark, root, extra=("county_location",))
    pairs = rows.groupBy(F.col("county_location").alias("reported"), F.col("county_name").alias("located")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    def norm(c):
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    same = norm("reported") == norm("located")
    return pairs.select("reported", "located", F.coalesce(same, F.lit(False)).alias("matches"), "rows")


def makes_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Recent parties counted per county of their collision's located points and make.

    The (case_id, county) pairs are made distinct first, so a party counts
    once per county; the party side is joined with its hot case ids salted.
    """
    places = located(spark, root).select("case_id", "county_name").distinct()
    parties = counted_parties(spark, root).select("id", "case_id", "vehicle_make")
    hot = hot_keys(table(spark, root, "parties"), "case_id")
    joined = salted_join(parties, places, "case_id", "inner", hot)
    return joined.groupBy("county_name", "vehicle_make").agg(F.count(F.lit(1)).alias("parties"))


def collisions_without_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Recent collisions that no cleaned coordinates row with both values locates."""
    usable = with_both_coordinates(cleaned_coordinates(spark, root)).select("case_id").distinct()
    missing = recent(spark, root).select("case_id").join(shuffled(usable), "case_id", "left_anti")
    return count_by(missing, "case_id", "reports")


def join_fanout_keys(spark: SparkSession, root: str) -> DataFrame:
    """Case ids whose repeats multiply the combine join, with both sides' row counts."""
    m = count_by(cleaned_coordinates(spark, root).where(F.col("case_id").isNotNull()), "case_id",
                 "coordinate_rows")
    n = count_by(recent(spark, root).select("case_id"), "case_id", "collision_rows")
    return (m.join(shuffled(n), "case_id")
            .withColumn("combined_rows", F.col("coordinate_rows") * F.col("collision_rows"))
            .where(F.col("combined_rows") >= 2))


def orphan_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates rows matching no collision, flagging ids that lost leading zeros."""
    return orphans_of(table(spark, root, "coordinates_csv"), table(spark, root, "collisions"))
