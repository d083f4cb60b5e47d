"""Column expressions for county shapes: parsing, edges, point-in-shape, projection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"
EDGE_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def polygons_from_geojson(coordinates_json, geometry_type) -> Column:
    """A GeoJSON coordinate array as a list of polygons of rings of [lon, lat] pairs.

    A MultiPolygon's coordinates are taken as given; a Polygon's are wrapped
    in one more list, so both come out four levels deep.
    """
    text = F.when(_col(geometry_type) == "Polygon",
                  F.concat(F.lit("["), _col(coordinates_json), F.lit("]"))) \
        .otherwise(_col(coordinates_json))
    return F.from_json(text, POLYGONS_TYPE)


def vertices(polygons) -> Column:
    """Every vertex of every ring of every polygon, as [lon, lat] pairs."""
    return F.flatten(F.flatten(_col(polygons)))


def bounds(polygons) -> dict[str, Column]:
    """west, east, south and north over all vertices (edges taken as straight)."""
    v = vertices(polygons)
    lon = F.transform(v, lambda p: p[0])
    lat = F.transform(v, lambda p: p[1])
    return {"west": F.array_min(lon), "east": F.array_max(lon),
            "south": F.array_min(lat), "north": F.array_max(lat)}


def edges(polygons) -> Column:
    """All ring edges of a shape as (x1, y1, x2, y2) structs.

    Each ring contributes the edge from every vertex to the next and from the
    last back to the first; for a ring that is already closed that last edge
    has zero length and never counts in a crossing test.
    """
    def ring_edges(ring):
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                               ring[F.pmod(i + 1, n)][0].alias("x2"),
                               ring[F.pmod(i + 1, n)][1].alias("y2")))

    return F.flatten(F.transform(
        _col(polygons),
        lambda polygon: F.flatten(F.transform(
            F.filter(polygon, lambda ring: F.size(ring) > 0), ring_edges))))


def inside(edges_col, x, y) -> Column:
    """Even-odd test: does a ray going east from (x, y) cross an odd number of edges?

    An edge counts when exactly one end lies strictly north of the point (an
    end at the point's latitude counts as south) and it meets the ray
    strictly east of the point. Holes are therefore outside, a west edge is
    inside and an east edge outside. The division only runs for edges that
    straddle the point's latitude, so it never divides by zero.
    """
    x, y = _col(x), _col(y)

    def crosses(e):
        straddles = (e["y1"] > y) != (e["y2"] > y)
        meet_x = F.when(straddles, e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]))
        return straddles & (meet_x > x)

    return F.pmod(F.size(F.filter(_col(edges_col), crosses)), F.lit(2)) == 1


def project(lon, lat, west, east, south, north, width: float = 900.0, height: float = 900.0) -> dict[str, Column]:
    """Equirectangular projection fitted to an extent, centred on the canvas.

    k = min(width / (east - west), height / (north - south));
    x = width / 2 + k (lon - (west + east) / 2); y = height / 2 - k (lat - (south + north) / 2).
    Points outside the extent are not clipped.
    """
    k = F.least(F.lit(width) / (_col(east) - _col(west)), F.lit(height) / (_col(north) - _col(south)))
    x = F.lit(width / 2) + k * (_col(lon) - (_col(west) + _col(east)) / 2)
    y = F.lit(height / 2) - k * (_col(lat) - (_col(south) + _col(north)) / 2)
    return {"x": x, "y": y}


def grid_cell(value, cells_per_degree: int = 10) -> Column:
    """Index of the grid cell holding ``value``: floor(value x cells_per_degree).

    The value is taken as the decimal number its shortest text shows (so
    34.2 lies in cell 342 and -118.25 in cell -1183), which avoids binary
    rounding right at a cell boundary.
    """
    # Wide enough for the product to keep every digit. The cells next to zero
    # have no boundary that binary rounding could cross.
    exact = _col(value).try_cast("decimal(28,20)")
    binary = F.floor(_col(value) * F.lit(cells_per_degree))
    return F.when(F.abs(_col(value)) < 0.5 / cells_per_degree, binary).otherwise(
        F.coalesce(F.floor(exact * F.lit(cells_per_degree)), binary)).cast("bigint")
