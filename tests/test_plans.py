"""Plan shapes: pushed filters, pruned columns, distributed top-k, no Python in hot paths."""

from crashflow.plans import locations, makes


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_makes_pushes_filters_and_prunes(spark, data_dir):
    df = makes.top_vehicle_makes(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(process_date,2019-01-01)" in text
    assert "ReadSchema: struct<case_id:string,process_date:string>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_map_points_is_a_distributed_top_n(spark, data_dir):
    text = plan_text(locations.map_points(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text and "Python" not in text


def test_locating_points_broadcasts_the_checked_county_table(spark, data_dir):
    text = plan_text(locations.locate_collision_county(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastExchange" in text and "Python" not in text


def test_command_line_finds_jobs_by_name():
    import pytest

    from crashflow.__main__ import find_job
    assert find_job("top_vehicle_makes") is makes.top_vehicle_makes
    assert find_job("collisions_per_county") is locations.collisions_per_county
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_hot_party_ids_are_salted(spark, data_dir):
    text = plan_text(makes.recent_parties(spark, f"{data_dir}/sf0.01"))
    assert "xxhash64" in text and "Generate explode" in text and "0000000000" in text


def test_enrichment_and_county_jobs_stay_on_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (locations.combine_batch(spark, root), locations.collisions_per_county(spark, root),
               locations.makes_by_county(spark, root), makes.make_ranking(spark, root)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text
