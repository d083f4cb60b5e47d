"""Each job against SQL that states its result, run by DuckDB over the same tables."""

import pytest

from compare import diff
from crashflow.plans import casualties, locations, log, makes, quality, safety

CASES = [
    (makes.recent_collisions, makes.RECENT_COLLISIONS_SQL),
    (makes.recent_parties, makes.RECENT_PARTIES_SQL),
    (makes.recent_victims, makes.RECENT_VICTIMS_SQL),
    (makes.vehicle_make_counts, makes.VEHICLE_MAKE_COUNTS_SQL),
    (makes.top_vehicle_makes, makes.TOP_VEHICLE_MAKES_SQL),
    (makes.make_ranking, makes.MAKE_RANKING_SQL),
    (makes.make_bar_lengths, makes.MAKE_BAR_LENGTHS_SQL),
    (makes.distinct_collisions_per_make, makes.DISTINCT_COLLISIONS_PER_MAKE_SQL),
    (casualties.victim_injury_summary, casualties.VICTIM_INJURY_SUMMARY_SQL),
    (casualties.collisions_per_month, casualties.COLLISIONS_PER_MONTH_SQL),
    (locations.clean_coordinates, locations.CLEAN_COORDINATES_SQL),
    (locations.coordinate_rejects, locations.COORDINATE_REJECTS_SQL),
    (locations.combine_batch, locations.COMBINE_BATCH_SQL),
    (locations.collision_points, locations.COLLISION_POINTS_SQL),
    (locations.map_points, locations.MAP_POINTS_SQL),
    (locations.projected_map_points, locations.PROJECTED_MAP_POINTS_SQL),
    (locations.collision_density_grid, locations.COLLISION_DENSITY_GRID_SQL),
    (locations.county_polygons, locations.COUNTY_POLYGONS_SQL),
    (locations.county_at_point, locations.COUNTY_AT_POINT_SQL),
    (locations.county_extent, locations.COUNTY_EXTENT_SQL),
    (locations.county_bounding_boxes, locations.COUNTY_BOUNDING_BOXES_SQL),
    (locations.coordinates_outside_extent, locations.COORDINATES_OUTSIDE_EXTENT_SQL),
    (locations.locate_collision_county, locations.LOCATE_COLLISION_COUNTY_SQL),
    (locations.collisions_per_county, locations.COLLISIONS_PER_COUNTY_SQL),
    (locations.county_severity_counts, locations.COUNTY_SEVERITY_COUNTS_SQL),
    (locations.reported_vs_located_county, locations.REPORTED_VS_LOCATED_COUNTY_SQL),
    (locations.makes_by_county, locations.MAKES_BY_COUNTY_SQL),
    (locations.collisions_without_coordinates, locations.COLLISIONS_WITHOUT_COORDINATES_SQL),
    (locations.join_fanout_keys, locations.JOIN_FANOUT_KEYS_SQL),
    (locations.orphan_coordinates, locations.ORPHAN_COORDINATES_SQL),
    (quality.orphan_child_rows, quality.ORPHAN_CHILD_ROWS_SQL),
    (quality.repeated_case_ids, quality.REPEATED_CASE_IDS_SQL),
    (quality.party_count_mismatches, quality.PARTY_COUNT_MISMATCHES_SQL),
    (safety.highway_mile_counts, safety.HIGHWAY_MILE_COUNTS_SQL),
    (safety.collision_hotspots, safety.COLLISION_HOTSPOTS_SQL),
    (safety.severity_patterns, safety.SEVERITY_PATTERNS_SQL),
    (log.log_backlog_summary, log.LOG_BACKLOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert diff(job(spark, root), root, sql) is None
