"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

PLAIN_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
WHITE_SPACE = r"[\pZ\t-\r\x{85}]"
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

CASUALTY_SCORE = """(
    coalesce(number_of_persons_injured, 0)::DOUBLE
    + 10 * coalesce(number_of_persons_killed, 0)::DOUBLE
    + 1.5 * coalesce(number_of_pedestrians_injured, 0)::DOUBLE
    + 15 * coalesce(number_of_pedestrians_killed, 0)::DOUBLE)"""


def round_half_up(expr: str, digits: int) -> str:
    """Build SQL that rounds ``expr`` half up using double-precision arithmetic."""
    return f"(floor(({expr})::DOUBLE * {10**digits} + 0.5) / {10**digits})"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_json_as(expr: str, json_type: str) -> str:
    """Build SQL that parses ``expr`` as a JSON 'OBJECT' or 'ARRAY', yielding null if it is not a valid ``json_type``."""
    return f"(CASE WHEN json_type(try_cast({expr} AS JSON)) = '{json_type}' THEN try_cast({expr} AS JSON) END)"


def extract_json_field(document: str, path: str, field_type: str) -> str:
    """Build SQL that extracts a 'text', 'number', 'decimal' (number or decimal string), 'integer' or 'boolean' field."""
    type_sql = f"json_type({document}, '$.{path}')"
    value_sql = f"({document} ->> '$.{path}')"
    is_decimal_text = (
        f"({type_sql} = 'VARCHAR' AND regexp_full_match({value_sql}, {PLAIN_DECIMAL}))"
    )
    condition, target_type = {
        "text": (f"{type_sql} = 'VARCHAR'", "VARCHAR"),
        "number": (f"{type_sql} IN {JSON_NUMBER_TYPES}", "DOUBLE"),
        "decimal": (
            f"{type_sql} IN {JSON_NUMBER_TYPES} OR {is_decimal_text}",
            "DOUBLE",
        ),
        "integer": (f"{type_sql} IN ('BIGINT', 'UBIGINT')", "INTEGER"),
        "boolean": (f"{type_sql} = 'BOOLEAN'", "BOOLEAN"),
    }[field_type]
    return f"(CASE WHEN {condition} THEN try_cast({value_sql} AS {target_type}) END)"


TIME_OF_DAY = """(CASE WHEN hour BETWEEN 6 AND 11 THEN 1 WHEN hour BETWEEN 12 AND 16 THEN 2
    WHEN hour BETWEEN 17 AND 21 THEN 3 ELSE 4 END)::DOUBLE"""

FEATURE_LIST = f"""
    latitude, longitude, hour::DOUBLE AS hour, day_of_week::DOUBLE AS day_of_week,
    (hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19)::DOUBLE AS is_rush_hour,
    (day_of_week IN (1, 7))::DOUBLE AS is_weekend,
    {TIME_OF_DAY} AS time_of_day,
    month::DOUBLE AS month,
    ((month + 9) % 12 // 3 + 1)::DOUBLE AS season,
    temperature, humidity, pressure, visibility, wind_speed,
    (crossing IS TRUE)::DOUBLE AS crossing,
    (junction IS TRUE)::DOUBLE AS junction,
    (traffic_signal IS TRUE)::DOUBLE AS traffic_signal,
    temperature * humidity / 100 AS temp_humidity,
    wind_speed / nullif(visibility + 0.1, 0) AS wind_visibility,
    weather_condition, sunrise_sunset"""
