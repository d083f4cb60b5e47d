"""Victim and month reports over a few rows made up for the tests."""

from crashflow.plans import casualties
from crashflow.schemas import COLLISION_SCHEMA, VICTIM_SCHEMA


def save(spark, root, name, schema, rows):
    full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")


def test_reports(spark, scratch):
    def report(case, processed, happened, severity="fatal"):
        return {"case_id": case, "process_date": processed, "collision_date": happened, "collision_severity": severity}

    save(spark, scratch, "collisions", COLLISION_SCHEMA, [
        report("A", "2019-01-01", "2018-12-31"), report("A", "2019-06-01", "2018-12-30"), report("B", "2018-12-31", "2018-12-01"),
        report("C", "2019-02-02", "2018-13-01"), report("D", "2019-02-02", None), report("E", None, "2019-01-01"),
        report("F", "2020-01-01", "2019-01-09", None)])
    save(spark, scratch, "victims", VICTIM_SCHEMA, [
        {"id": k, "case_id": case, "victim_degree_of_injury": injury, "victim_role": role} for k, (case, injury, role) in
        enumerate([("A", "minor", "driver"), ("A", "minor", "driver"), ("A", "minor", None), ("C", "", None), ("B", "x", "y"),
                   (None, "x", "y"), ("Z", "x", "y")])])
    months = {tuple(r) for r in casualties.collisions_per_month(spark, scratch).collect()}
    assert months == {("2018-12", "fatal", 2, 1), (None, "fatal", 2, 2), ("2019-01", None, 1, 1)}
    injuries = {tuple(r) for r in casualties.victim_injury_summary(spark, scratch).collect()}
    assert injuries == {("minor", "driver", 2), ("minor", None, 1), ("", None, 1)}
