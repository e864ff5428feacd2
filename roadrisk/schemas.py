"""Shared column names and schema definitions for the standard tables."""

from collections.abc import Mapping

SEVERITY_NAMES = {1: "Minor", 2: "Moderate", 3: "Significant", 4: "Severe"}
SEVERITY_LEVELS = tuple(SEVERITY_NAMES)

COORDINATE_COLUMNS = ("latitude", "longitude")
WEATHER_READING_COLUMNS = (
    "temperature",
    "humidity",
    "pressure",
    "visibility",
    "wind_speed",
)
ROAD_FLAG_COLUMNS = ("crossing", "junction", "traffic_signal")

CASUALTY_COUNT_COLUMNS = tuple(
    f"number_of_{person_type}_{outcome}"
    for person_type in ("persons", "pedestrians", "cyclist", "motorist")
    for outcome in ("injured", "killed")
)
FACTOR_COLUMNS = tuple(
    f"contributing_factor_vehicle_{vehicle_number}" for vehicle_number in range(1, 6)
)
VEHICLE_TYPE_COLUMNS = tuple(
    f"vehicle_type_code{vehicle_number}" for vehicle_number in range(1, 6)
)

ACCIDENT_FIELDS = {
    "severity": "int",
    "start_time": "timestamp_ntz",
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    **dict.fromkeys(("state", "city", "county"), "string"),
    **dict.fromkeys(WEATHER_READING_COLUMNS, "double"),
    **dict.fromkeys(("weather_condition", "sunrise_sunset"), "string"),
    **dict.fromkeys(ROAD_FLAG_COLUMNS, "boolean"),
}

COLLISION_FIELDS = {
    "collision_id": "bigint",
    **dict.fromkeys(("crash_date", "crash_time", "borough"), "string"),
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    **dict.fromkeys(CASUALTY_COUNT_COLUMNS, "int"),
    **dict.fromkeys(FACTOR_COLUMNS + VEHICLE_TYPE_COLUMNS, "string"),
}

TABLE_SCHEMAS = {
    "accidents": {"accident_id": "bigint", **ACCIDENT_FIELDS, "description": "string"},
    "accident_csv_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "class_scores": {
        "accident_id": "bigint",
        "class_index": "int",
        "probability": "array<double>",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "collisions": COLLISION_FIELDS,
    "collision_pages": {
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "incident_reports": {
        "report_id": "bigint",
        "event_id": "string",
        "event_time": "timestamp_ntz",
        **dict.fromkeys(("state", "city", "neighborhood", "street"), "string"),
        **dict.fromkeys(COORDINATE_COLUMNS, "double"),
        **dict.fromkeys(ROAD_FLAG_COLUMNS, "boolean"),
    },
    "weather_observations": {
        "observation_id": "bigint",
        "observed_at": "timestamp_ntz",
        **dict.fromkeys(COORDINATE_COLUMNS, "double"),
        "payload": "string",
    },
    "topic_messages": {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "msg_key": "string",
        "msg_value": "string",
    },
    "street_shapes": {
        "shape_id": "bigint",
        "shape_type": "int",
        "path_starts": "array<int>",
        "points": "array<array<double>>",
        "attributes": "struct<street_name: string, borough: string, lanes: int, surface: string>",
    },
    "zone_features": {"zone_id": "bigint", "feature": "string"},
    "state_names": dict.fromkeys(("state", "state_name", "map_name"), "string"),
}


def to_schema_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL struct type string."""
    return f"struct<{to_schema_ddl(fields)}>"
