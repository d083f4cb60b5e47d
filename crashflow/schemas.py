"""Declared schemas of every data set the pipeline reads, parses or publishes.

Every field is nullable: the sources are dirty and the JSON messages may omit
any field. Schemas are written as DDL strings so that they read like a table
definition and can be handed straight to ``spark.read.schema`` or
``from_json``.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
          "timestamp": TimestampType(), "binary": BinaryType()}

# The 73 fields of a collision report, in the order the source table and
# the collision messages use.
COLLISION_DDL = (
    "case_id string, jurisdiction string, officer_id string, reporting_district string, "
    "chp_shift string, population string, county_city_location string, county_location string, "
    "special_condition string, beat_type string, chp_beat_type string, city_division_lapd string, "
    "chp_beat_class string, beat_number string, primary_road string, secondary_road string, "
    "distance int, direction string, intersection int, weather_1 string, weather_2 string, "
    "state_highway_indicator int, caltrans_county string, caltrans_district int, state_route int, "
    "route_suffix string, postmile_prefix string, postmile double, location_type string, "
    "ramp_intersection string, side_of_highway string, tow_away int, collision_severity string, "
    "killed_victims int, injured_victims int, party_count int, primary_collision_factor string, "
    "pcf_violation_code string, pcf_violation_category string, pcf_violation int, "
    "pcf_violation_subsection string, hit_and_run string, type_of_collision string, "
    "motor_vehicle_involved_with string, pedestrian_action string, road_surface string, "
    "road_condition_1 string, road_condition_2 string, lighting string, control_device string, "
    "chp_road_type string, pedestrian_collision int, bicycle_collision int, "
    "motorcycle_collision int, truck_collision int, not_private_property int, "
    "alcohol_involved int, statewide_vehicle_type_at_fault string, "
    "chp_vehicle_type_at_fault string, severe_injury_count int, other_visible_injury_count int, "
    "complaint_of_pain_injury_count int, pedestrian_killed_count int, "
    "pedestrian_injured_count int, bicyclist_killed_count int, bicyclist_injured_count int, "
    "motorcyclist_killed_count int, motorcyclist_injured_count int, primary_ramp string, "
    "secondary_ramp string, collision_date string, collision_time string, process_date string"
)

# One row per party to a collision (driver, pedestrian, parked vehicle ...).
PARTY_DDL = (
    "id bigint, case_id string, party_number int, party_type string, at_fault int, "
    "party_sex string, party_age int, party_sobriety string, party_drug_physical string, "
    "direction_of_travel string, party_safety_equipment_1 string, cellphone_in_use int, "
    "movement_preceding_collision string, vehicle_year int, vehicle_make string, "
    "statewide_vehicle_type string, party_race string"
)

# One row per injured or uninjured person.
VICTIM_DDL = (
    "id bigint, case_id string, party_number int, victim_role string, victim_sex string, "
    "victim_age int, victim_degree_of_injury string, victim_seating_position string, "
    "victim_safety_equipment_1 string, victim_safety_equipment_2 string, victim_ejected string"
)

# The coordinates file as exported: every field kept as its text.
COORDINATES_CSV_DDL = "row_index string, case_id string, latitude string, longitude string"

# A cleaned coordinates row, and the payload of a coordinates message.
COORDINATE_DDL = "case_id string, latitude double, longitude double"

# County shapes: GeoJSON coordinate arrays kept as text.
COUNTY_FEATURES_DDL = (
    "objectid bigint, county_name string, county_code string, geometry_type string, "
    "coordinates_json string"
)

# A message of the keyed log, as a log reader returns it.
LOG_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
)

# Topic names of the keyed log.
COLLISIONS_TOPIC = "COLLISIONS"
COORDINATES_TOPIC = "COORDINATES"
PARTIES_TOPIC = "PARTIES"
VICTIMS_TOPIC = "VICTIMS"
COMBINED_TOPIC = "COMBINED"

# Date from which a collision counts as recent: processing date, inclusive.
RECENT_SINCE = "2019-01-01"


def struct(ddl: str) -> StructType:
    """Turn a flat ``name type, name type`` field list into a StructType of nullable fields."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


COLLISION_SCHEMA = struct(COLLISION_DDL)
PARTY_SCHEMA = struct(PARTY_DDL)
VICTIM_SCHEMA = struct(VICTIM_DDL)
COORDINATES_CSV_SCHEMA = struct(COORDINATES_CSV_DDL)
COORDINATE_SCHEMA = struct(COORDINATE_DDL)
COUNTY_FEATURES_SCHEMA = struct(COUNTY_FEATURES_DDL)
LOG_SCHEMA = struct(LOG_DDL)

# A combined record: the coordinate fields, then the other 72 collision
# fields in schema order, with case_id once.
COMBINED_DDL = COORDINATE_DDL + ", " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in COLLISION_SCHEMA.fields if f.name != "case_id"
)
COMBINED_SCHEMA = struct(COMBINED_DDL)

# Declared schema of each named input table.
TABLE_SCHEMAS = {
    "collisions": COLLISION_SCHEMA,
    "parties": PARTY_SCHEMA,
    "victims": VICTIM_SCHEMA,
    "coordinates_csv": COORDINATES_CSV_SCHEMA,
    "county_features": COUNTY_FEATURES_SCHEMA,
    "topic_log": LOG_SCHEMA,
}

# Payload schema of each topic's messages.
TOPIC_SCHEMAS = {
    COLLISIONS_TOPIC: COLLISION_SCHEMA,
    COORDINATES_TOPIC: COORDINATE_SCHEMA,
    PARTIES_TOPIC: PARTY_SCHEMA,
    VICTIMS_TOPIC: VICTIM_SCHEMA,
    COMBINED_TOPIC: COMBINED_SCHEMA,
}
