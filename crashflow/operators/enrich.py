"""Clean the coordinates file and join collisions to their coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions.records import parse_decimal
from crashflow.operators.skew import salted_join
from crashflow.schemas import COLLISION_SCHEMA


def clean_coordinates(raw: DataFrame) -> DataFrame:
    """The coordinates file as typed rows: ``case_id string, latitude double, longitude double``.

    The first column (an exporter's row number) is dropped by position;
    ``case_id`` stays exactly as read, leading zeros included; a latitude or
    longitude that is not a finite decimal number becomes null on its own,
    keeping the row. There is no range check. One row per input row.
    """
    rest = raw.drop(raw.columns[0])
    return rest.select(F.col("case_id").cast("string").alias("case_id"),
                       parse_decimal("latitude").alias("latitude"),
                       parse_decimal("longitude").alias("longitude"))


def coordinate_rejects(raw: DataFrame) -> DataFrame:
    """Coordinates rows with a latitude or longitude that cleaning turns into null."""
    return raw.where(parse_decimal("latitude").isNull() | parse_decimal("longitude").isNull()) \
        .select("row_index", "case_id", F.col("latitude").alias("latitude_text"),
                F.col("longitude").alias("longitude_text"))


def combined_columns() -> list[str]:
    """case_id, latitude, longitude, then the other 72 collision fields in schema order."""
    return ["case_id", "latitude", "longitude"] + [f for f in COLLISION_SCHEMA.fieldNames() if f != "case_id"]


def combine(coordinates: DataFrame, collisions: DataFrame, on: str = "case_id",
            hot: list | None = None, buckets: int = 32, keep_salt: bool = False) -> DataFrame:
    """Inner equi-join of coordinates to collisions on the exact ``case_id`` text.

    A case id with m coordinate rows and n collision rows gives m x n rows;
    rows with null latitude or longitude survive; null ids never match. The
    result has 75 columns with ``case_id`` once. The same code serves batch
    frames and two streams (a symmetric hash join with unbounded state).
    Coordinates of ``hot`` case ids are spread over ``buckets`` tasks, with
    those ids' collision rows copied to each.
    """
    joined = salted_join(coordinates, collisions, on, "inner", hot, buckets, keep_salt)
    return joined.select(*combined_columns())


def with_both_coordinates(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose longitude and latitude are both not null (NaN and (0, 0) pass)."""
    return df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())


def register_views(**frames: DataFrame) -> None:
    """Name frames (batch or streaming) as temporary views so SQL can query them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


# The enrichment join in SQL over the views ``coordinates`` and ``collisions``,
# with case_id once and the collision fields after the coordinates.
COMBINE_VIEWS_SQL = """
SELECT coordinates.case_id, coordinates.latitude, coordinates.longitude, collisions.* EXCEPT (case_id)
FROM coordinates JOIN collisions ON coordinates.case_id = collisions.case_id
"""


def combine_sql(coordinates: DataFrame, collisions: DataFrame) -> DataFrame:
    """The same join as ``combine``, written as SQL over registered views."""
    register_views(coordinates=coordinates, collisions=collisions)
    return coordinates.sparkSession.sql(COMBINE_VIEWS_SQL)
