"""Shared inputs of the named jobs: each reads the tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashflow.operators.enrich import clean_coordinates, combine, with_both_coordinates
from crashflow.operators.extract import recent_collisions
from crashflow.operators.geo import county_polygons, locate_points
from crashflow.operators.skew import hot_keys
from crashflow.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def cleaned_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return clean_coordinates(table(spark, root, "coordinates_csv"))


def recent(spark: SparkSession, root: str) -> DataFrame:
    return recent_collisions(table(spark, root, "collisions"))


def combined_batch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned coordinates joined to recent collisions: 75 columns, case_id once."""
    hot = hot_keys(table(spark, root, "coordinates_csv"), "case_id")
    return combine(cleaned_coordinates(spark, root), recent(spark, root), hot=hot)


def points(spark: SparkSession, root: str) -> DataFrame:
    """Every combined row with both coordinates: case_id, longitude, latitude."""
    return with_both_coordinates(combined_batch(spark, root)).select("case_id", "longitude", "latitude")


def polygons(spark: SparkSession, root: str) -> DataFrame:
    return county_polygons(table(spark, root, "county_features"))


def located(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Collision points with the county that contains them (null when none)."""
    base = with_both_coordinates(combined_batch(spark, root)).select(
        "case_id", "longitude", "latitude", *extra)
    return locate_points(base, polygons(spark, root))
