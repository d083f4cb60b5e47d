"""Joins on case ids at size: the ids must not pass through the driver."""

import pytest

from crashflow.plans import locations, makes, quality


@pytest.mark.parametrize("job", [
    quality.orphan_child_rows, makes.recent_victims, locations.orphan_coordinates, locations.join_fanout_keys,
    locations.collisions_without_coordinates, quality.repeated_case_ids, quality.party_count_mismatches, quality.report_changes])
def test_case_ids_are_shuffled_not_broadcast(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
