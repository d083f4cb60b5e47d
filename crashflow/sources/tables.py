"""Relational inputs: the collision tables, the coordinates file and county shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named Parquet tables under ``root`` with its declared schema.

    The declared schema pins the column types (a file whose types disagree
    fails the read instead of silently changing the output); Parquet column
    pruning and filter pushdown still apply.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ``partitions`` range reads.

    For a large table give a numeric ``partition_column`` with its bounds so
    that every executor reads its own slice; filters applied to the result
    are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited file with a header, every field as text.

    No type inference: identifiers such as ``case_id`` keep their leading
    zeros and values too large for a bigint stay intact. Columns bind by
    header name; a blank header name reads as ``_c0``.
    """
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("mode", "PERMISSIVE").csv(path))


def scan_geojson(spark: SparkSession, path: str, name_property: str = "CountyName") -> DataFrame:
    """Read a GeoJSON FeatureCollection file into the county-shape columns.

    One row per feature: ``county_name`` from ``properties.<name_property>``,
    ``geometry_type`` and the coordinate array kept as JSON text (the
    coordinates are read as a string so Polygons and MultiPolygons, which
    nest to different depths, share one column).
    """
    schema = (f"features array<struct<properties: struct<`{name_property}`: string>, "
              "geometry: struct<type: string, coordinates: string>>>")
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    features = doc.select(F.explode("features").alias("f"))
    return features.select(
        F.monotonically_increasing_id().alias("objectid"),
        F.col(f"f.properties.`{name_property}`").alias("county_name"),
        F.lit(None).cast("string").alias("county_code"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates_json"))
