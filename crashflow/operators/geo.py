"""County shapes: polygons, extents, boxes, and placing collision points in counties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions import geo

# Largest number of ring edges, summed over all (county, grid cell) rows, that
# may be shipped whole to every task (about 40 bytes each). Beyond it the
# point-in-county join shuffles both sides on the cell instead.
MAX_BROADCAST_EDGES = 2_000_000

# Edge totals of county-cell tables already measured in this process, by plan hash.
_EDGE_TOTALS: dict[tuple, int] = {}


def _edge_total(cells: DataFrame) -> int:
    memo = (cells.sparkSession.sparkContext.applicationId,
            cells._jdf.queryExecution().optimizedPlan().semanticHash())
    if memo not in _EDGE_TOTALS:
        total = cells.agg(F.sum(F.size("edges") + F.lit(1)).alias("n")).first()["n"]
        _EDGE_TOTALS[memo] = int(total or 0)
    return _EDGE_TOTALS[memo]


def county_polygons(features: DataFrame) -> DataFrame:
    """One row per county feature with its shape as a list of polygons of rings."""
    return features.select(
        "county_name", "geometry_type",
        geo.polygons_from_geojson("coordinates_json", "geometry_type").alias("polygons"))


def county_boxes(polygons: DataFrame) -> DataFrame:
    """Bounding box of each county shape."""
    b = geo.bounds("polygons")
    return polygons.select("county_name", *[b[k].alias(k) for k in ("west", "east", "south", "north")])


def county_extent(polygons: DataFrame) -> DataFrame:
    """One row: the bounding extent of all county shapes, islands and holes included."""
    boxes = county_boxes(polygons)
    return boxes.agg(F.min("west").alias("west"), F.max("east").alias("east"),
                     F.min("south").alias("south"), F.max("north").alias("north"))


def county_cells(polygons: DataFrame, cell_size: float = 0.5) -> DataFrame:
    """Each county's edges for every grid cell its bounding box touches.

    Joining points to this table on their cell leaves only the few counties
    whose box covers the point as candidates for the exact crossing test.
    Each row keeps only the edges whose latitude range overlaps the cell's
    latitude band: any edge that the eastward ray from a point in the band
    crosses is among them, so the test's answer is unchanged.
    """
    b = geo.bounds("polygons")
    shapes = polygons.select("county_name", geo.edges("polygons").alias("all_edges"),
                             *[b[k].alias(k) for k in ("west", "east", "south", "north")])
    inv = 1.0 / cell_size
    cells = (shapes
             .withColumn("cell_x", F.explode(F.sequence(F.floor(F.col("west") * inv), F.floor(F.col("east") * inv))))
             .withColumn("cell_y", F.explode(F.sequence(F.floor(F.col("south") * inv), F.floor(F.col("north") * inv)))))
    band_low = F.col("cell_y") * F.lit(cell_size)
    band_high = (F.col("cell_y") + 1) * F.lit(cell_size)
    in_band = F.filter("all_edges", lambda e: (F.least(e["y1"], e["y2"]) <= band_high)
                       & (F.greatest(e["y1"], e["y2"]) >= band_low))
    return cells.withColumn("edges", in_band).drop("all_edges")


def locate_points(points: DataFrame, polygons: DataFrame, lon: str = "longitude", lat: str = "latitude",
                  cell_size: float = 0.5, max_broadcast_edges: int = MAX_BROADCAST_EDGES) -> DataFrame:
    """Add ``county_name``: the county shape containing each point, null when none.

    Every input row comes out once, repeats kept. Points are matched to
    counties by grid cell, then by bounding box and the even-odd crossing
    test. The county table is broadcast only after its total edge count is
    checked against ``max_broadcast_edges``; a larger one is joined by
    shuffling both sides on the cell.
    """
    cells = county_cells(polygons, cell_size)
    n_edges = _edge_total(cells)
    inv = 1.0 / cell_size
    px = F.floor(F.col(lon) * inv)
    py = F.floor(F.col(lat) * inv)
    keyed = points.withColumn("__cx", px).withColumn("__cy", py)
    right = cells.select(F.col("cell_x").alias("__cx"), F.col("cell_y").alias("__cy"),
                         F.col("county_name").alias("__county"), F.col("edges").alias("__edges"),
                         F.col("west").alias("__w"), F.col("east").alias("__e"),
                         F.col("south").alias("__s"), F.col("north").alias("__n"))
    if n_edges <= max_broadcast_edges:
        right = F.broadcast(right)
    cond = ((keyed["__cx"] == right["__cx"]) & (keyed["__cy"] == right["__cy"])
            & (F.col(lon) >= F.col("__w")) & (F.col(lon) <= F.col("__e"))
            & (F.col(lat) >= F.col("__s")) & (F.col(lat) <= F.col("__n"))
            & geo.inside("__edges", F.col(lon), F.col(lat)))
    joined = keyed.join(right, cond, "left")
    return joined.select(*[keyed[c] for c in points.columns], F.col("__county").alias("county_name"))


def counts_per_county(located: DataFrame, counties: DataFrame) -> DataFrame:
    """Located rows per county: every county listed (0 when empty), plus one
    row with a null name for rows in no county, if there are any.

    One full outer join of the per-county counts with the county names: the
    null-name group matches no county and comes through on its own.
    """
    per = located.groupBy("county_name").agg(F.count(F.lit(1)).alias("collisions"))
    names = counties.select("county_name").distinct()
    return names.join(per, "county_name", "full_outer").select(
        "county_name", F.coalesce(F.col("collisions"), F.lit(0)).cast("bigint").alias("collisions"))
