"""Data-quality reports over the relational tables and the coordinates file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.records import plain_decimal
from crashflow.operators.extract import orphans
from crashflow.operators.skew import may_be_among, shuffled


def orphan_child_rows(parties: DataFrame, victims: DataFrame, collisions: DataFrame) -> DataFrame:
    """Parties and victims whose case_id is null or matches no collision report."""
    p = orphans(parties.select("id", "case_id"), collisions).select(
        F.lit("parties").alias("source"), "id", "case_id")
    v = orphans(victims.select("id", "case_id"), collisions).select(
        F.lit("victims").alias("source"), "id", "case_id")
    return p.unionByName(v)


def repeated_case_ids(collisions: DataFrame) -> DataFrame:
    """Case ids held by two or more collision reports, and how the copies differ.

    Repeated ids are found on the case_id column alone; only their rows (a
    small share) go through the wide all-column grouping that counts
    distinct reports, comparing every column with null equal to null.
    """
    repeated = (collisions.groupBy("case_id").agg(F.count(F.lit(1)).alias("reports"))
                .where(F.col("reports") >= 2))
    copies = collisions.join(shuffled(repeated.select("case_id")), "case_id", "left_semi")
    per_row = copies.groupBy(*collisions.columns).agg(F.count(F.lit(1)).alias("__n"))
    differ = per_row.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("distinct_reports"),
        F.count_distinct("process_date").alias("process_dates"),
        F.min("process_date").alias("first_process_date"),
        F.max("process_date").alias("last_process_date"))
    return repeated.join(shuffled(differ), "case_id").select(
        "case_id", "reports", "distinct_reports", "process_dates", "first_process_date", "last_process_date")


def party_count_mismatches(collisions: DataFrame, parties: DataFrame) -> DataFrame:
    """Collision reports whose declared party_count differs from their party rows.

    Party rows are counted per case_id with a partial aggregate first, so a
    placeholder case_id held by many parties never reaches one task whole;
    the per-case counts then join the declared values.
    """
    declared = collisions.groupBy("case_id").agg(
        F.collect_set("party_count").alias("__declared"))
    counted = parties.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("parties"))
    joined = declared.join(shuffled(counted), "case_id", "left").withColumn(
        "parties", F.coalesce(F.col("parties"), F.lit(0)).cast("bigint"))
    values = F.when(F.size("__declared") == 0, F.array(F.lit(None).cast("int"))).otherwise(F.col("__declared"))
    exploded = joined.select("case_id", "parties", F.explode(values).alias("declared"))
    return exploded.where(F.col("declared").isNull() | (F.col("declared") != F.col("parties"))) \
        .select("case_id", "declared", "parties")


def orphan_coordinates(raw: DataFrame, collisions: DataFrame) -> DataFrame:
    """Coordinates rows whose case_id matches no collision, flagging ids that only
    lost their leading zeros (recoverable)."""
    ids = collisions.select("case_id").distinct()
    rows = raw.select("row_index", "case_id")
    # Null ids are orphans that can never be recovered; they skip both joins
    # so that many of them never crowd one task.
    null_ids = rows.where(F.col("case_id").isNull()).withColumn("recoverable", F.lit(False))
    unmatched = rows.where(F.col("case_id").isNotNull()).join(shuffled(ids), "case_id", "left_anti") \
        .select("row_index", "case_id")
    stripped = ids.select(F.regexp_replace("case_id", "^0+", "").alias("__stripped")).distinct()
    flagged = unmatched.join(
        shuffled(stripped.withColumn("__hit", F.lit(True))),
        unmatched["case_id"] == stripped["__stripped"], "left")
    return flagged.select(
        "row_index", "case_id",
        F.coalesce(F.col("__hit") & ~F.col("case_id").startswith("0"), F.lit(False))
        .alias("recoverable")).unionByName(null_ids)


def version_changes(reports: DataFrame, key: str, date: str) -> DataFrame:
    """What later versions of a row changed: one row per later version of a ``key`` and changed column.

    Versions are the distinct rows of a key, in the order of their ``date``,
    then of their other columns. Of keys with a single version, by far the most,
    nearly all are left out before whole rows are shuffled. Returns the key, version,
    previous and own date, column_name, old_value and new_value as text.
    """
    order = [date, *[c for c in reports.columns if c not in (key, date)]]
    # The hash passes over nulls, so it also takes which columns are null.
    row = F.xxhash64(*order, *[F.col(c).isNull() for c in order])
    keyed = reports.where(F.col(key).isNotNull())
    revised = keyed.select(key, row.alias("row")).groupBy(key).agg(
        F.min("row").alias("low"), F.max("row").alias("high")).where("low != high").select(key)
    # After a plain equality Spark would filter the other side too, and read the reports a third time for it.
    versions = keyed.where(may_be_among(key, revised)).join(
        shuffled(revised.select(F.col(key).alias("__revised"))), F.col(key).eqNullSafe(F.col("__revised")), "left_semi").distinct()
    along = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    pairs = versions.select(key, F.row_number().over(along).alias("version"), F.struct(*order).alias("new"),
                            F.lag(F.struct(*order)).over(along).alias("old")).where("version > 1")

    def text(row: str, field) -> Column:
        value = F.col(row)[field.name]
        return plain_decimal(value) if field.dataType.typeName() == "double" else value.cast("string")

    changes = F.filter(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), text("old", f).alias("old_value"), text("new", f).alias("new_value"),
                 (~F.col("old")[f.name].eqNullSafe(F.col("new")[f.name])).alias("changed"))
        for f in reports.schema if f.name in order[1:]]), lambda x: x["changed"])
    return pairs.select(key, "version", F.col("old")[date].alias(f"previous_{date}"), F.col("new")[date].alias(date),
                        F.explode(changes).alias("c")).select(key, "version", f"previous_{date}", date,
                                                              "c.column_name", "c.old_value", "c.new_value")
