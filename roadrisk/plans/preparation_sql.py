"""DuckDB SQL equivalents of the plans in :mod:`roadrisk.plans.preparation`."""

from roadrisk.operators.requests import REQUEST_DEFAULTS
from roadrisk.plans.sql_fragments import (
    FEATURE_LIST,
    finite_or_null,
    extract_json_field,
    parse_json_as,
    round_half_up,
)
from roadrisk.schemas import WEATHER_READING_COLUMNS

_IS_COMPLETE = "severity IS NOT NULL AND start_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)"
_VALID_ACCIDENTS = f"(SELECT *, (severity - 1)::DOUBLE AS label FROM accidents WHERE {_IS_COMPLETE} AND severity BETWEEN 1 AND 4)"

ACCIDENT_TABLE_PROFILE = """
WITH described AS (SELECT column_name, column_type, row_number() OVER ()::INT AS position FROM (DESCRIBE accidents)),
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM accidents) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT column_name, position,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM accidents) AS row_count, count(*) OVER ()::INT AS column_count,
    (SELECT count(*) FROM accidents) - n AS null_count
FROM described JOIN filled USING (column_name)
"""

CLEAN_ACCIDENTS = f"""
SELECT accident_id, label, start_time, latitude, longitude,
    {", ".join(f"coalesce({finite_or_null(name)}, avg({finite_or_null(name)}) OVER ()) AS {name}" for name in WEATHER_READING_COLUMNS)},
    coalesce(weather_condition, 'Unknown') AS weather_condition, coalesce(sunrise_sunset, 'Day') AS sunrise_sunset,
    crossing, junction, traffic_signal
FROM {_VALID_ACCIDENTS}
"""

CLEANING_AUDIT = f"""
SELECT *, {round_half_up("100 * rows_out / nullif(rows_in, 0)", 2)} AS retention_percent
FROM (
    SELECT count(*) AS rows_in, count(*) FILTER (({_IS_COMPLETE}) IS NOT TRUE) AS dropped_incomplete,
        count(*) FILTER ({_IS_COMPLETE} AND severity NOT BETWEEN 1 AND 4) AS dropped_severity,
        (SELECT count(*) FROM {_VALID_ACCIDENTS}) AS rows_out
    FROM accidents)
"""

ACCIDENT_FEATURES = f"""
SELECT accident_id, label, {FEATURE_LIST}
FROM (
    SELECT *, hour(start_time) AS hour, dayofweek(start_time) + 1 AS day_of_week, month(start_time) AS month
    FROM ({CLEAN_ACCIDENTS}))
"""

CLASS_WEIGHTS = f"""
SELECT *, sum(accidents) OVER () / (count(*) OVER () * accidents) AS weight
FROM (SELECT severity, label, count(*) AS accidents FROM {_VALID_ACCIDENTS} GROUP BY ALL)
"""

ONE_VS_REST_LABELS = f"""
WITH problems AS (
    SELECT accident_id, class_index, (label = class_index)::DOUBLE AS binary_label, severity,
        count(*) OVER (PARTITION BY class_index) AS n,
        count(*) OVER (PARTITION BY class_index, label = class_index) AS side
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS class_index FROM {_VALID_ACCIDENTS}))
SELECT accident_id, class_index, binary_label, weight AS class_weight,
    if(side = n, weight, n / (2 * side)) AS binary_weight
FROM problems JOIN ({CLASS_WEIGHTS}) USING (severity)
"""

CATEGORY_INDEX = f"""
SELECT feature, category, count(*) AS accidents,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM (
    SELECT unnest(['weather_condition', 'sunrise_sunset']) AS feature,
        unnest([weather_condition, sunrise_sunset]) AS category
    FROM ({CLEAN_ACCIDENTS}))
GROUP BY feature, category
"""

FEATURE_VECTORS = f"""
WITH blocks AS (
    SELECT feature, array_pop_back(list(category ORDER BY category_index)) AS slots
    FROM ({CATEGORY_INDEX}) GROUP BY feature)
SELECT accident_id, label,
    [coalesce(x, 0) FOR x IN [
        latitude, longitude, hour, day_of_week, is_rush_hour, is_weekend, time_of_day, month, season,
        temperature, humidity, pressure, visibility, wind_speed, crossing, junction, traffic_signal,
        temp_humidity, wind_visibility]]
    || [(x = weather_condition)::DOUBLE FOR x IN weather_slots]
    || [(x = sunrise_sunset)::DOUBLE FOR x IN light_slots] AS features
FROM (
    SELECT *, (SELECT slots FROM blocks WHERE feature = 'weather_condition') AS weather_slots,
        (SELECT slots FROM blocks WHERE feature = 'sunrise_sunset') AS light_slots
    FROM ({ACCIDENT_FEATURES}))
"""


def _request_field(name: str, default: object) -> str:
    number_sql = f"coalesce({extract_json_field('doc', name, 'decimal')}, {extract_json_field('doc', name, 'boolean')}::DOUBLE)"
    sql_by_type = {
        str: extract_json_field("doc", name, "text"),
        int: f"try_cast(trunc({number_sql}) AS INT)",
        float: number_sql,
    }
    return f"if(coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL', {default!r}, {sql_by_type[type(default)]}) AS {name}"


REQUEST_FIELDS = f"""
WITH filled AS (
    SELECT request_id, doc, {", ".join(_request_field(*field) for field in REQUEST_DEFAULTS.items())}
    FROM (SELECT request_id, {parse_json_as("body", "OBJECT")} AS doc FROM prediction_requests))
SELECT request_id, if(doc IS NULL, 'rejected', 'ok') AS status, {", ".join(REQUEST_DEFAULTS)}
FROM prediction_requests LEFT JOIN (SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL) USING (request_id)
"""
