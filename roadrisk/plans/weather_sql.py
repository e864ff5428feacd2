"""DuckDB SQL equivalents of the plans in :mod:`roadrisk.plans.weather`."""

from roadrisk.plans.sql_fragments import (
    extract_json_field,
    parse_json_as,
    round_half_up,
)

_VALID_OBSERVATIONS = f"""(
    SELECT * FROM (
        SELECT DISTINCT observation_id, observed_at, latitude, longitude,
            {round_half_up(extract_json_field("doc", "main.temp", "number"), 1)} AS temperature,
            {round_half_up(extract_json_field("doc", "main.humidity", "number"), 1)} AS humidity,
            {round_half_up(extract_json_field("doc", "main.pressure", "number") + " * 0.02953", 2)} AS pressure,
            {round_half_up(f"least(coalesce({extract_json_field('doc', 'visibility', 'number')}, 10000) / 1609.34, 10)", 1)}
                AS visibility,
            {round_half_up(extract_json_field("doc", "wind.speed", "number"), 1)} AS wind_speed,
            {extract_json_field("doc", "weather[0].main", "text")} AS condition,
            {extract_json_field("doc", "weather[0].description", "text")} AS description,
            coalesce({extract_json_field("doc", "clouds.all", "integer")}, 0) AS clouds
        FROM (SELECT *, {parse_json_as("payload", "OBJECT")} AS doc FROM weather_observations))
    WHERE temperature + humidity + pressure + wind_speed IS NOT NULL AND condition IS NOT NULL)"""

_CLASSIFIED_OBSERVATIONS = f"""(
    SELECT *,
        CASE condition WHEN 'Clouds' THEN 'Cloudy' WHEN 'Drizzle' THEN 'Light Rain' WHEN 'Mist' THEN 'Fog'
            ELSE condition END AS base_condition,
        base_condition IN ('Rain', 'Snow', 'Fog', 'Thunderstorm', 'Light Rain') AS is_adverse_weather,
        CASE
            WHEN description ILIKE '%heavy%' AND description ILIKE '%rain%' THEN 'Heavy Rain'
            WHEN description ILIKE '%heavy%' AND description ILIKE '%snow%' THEN 'Heavy Snow'
            WHEN description ILIKE '%light%' AND description ILIKE '%rain%' THEN 'Light Rain'
            WHEN description ILIKE '%light%' AND description ILIKE '%snow%' THEN 'Light Snow'
            WHEN description ILIKE '%heavy%' OR description ILIKE '%light%' THEN base_condition
            WHEN description ILIKE '%overcast%' THEN 'Overcast'
            WHEN description ILIKE '%partly%' OR description ILIKE '%scattered%' THEN 'Partly Cloudy'
            ELSE base_condition END AS refined_condition
    FROM {_VALID_OBSERVATIONS})"""


def _build_latest_observation_sql(
    cells_per_degree: int, extra_join_condition: str
) -> str:
    return f"""(
    SELECT report_id, event_time, o.* FROM incident_reports r LEFT JOIN {_CLASSIFIED_OBSERVATIONS} o
        ON floor(r.latitude * {cells_per_degree} + 0.5) = floor(o.latitude * {cells_per_degree} + 0.5)
        AND floor(r.longitude * {cells_per_degree} + 0.5) = floor(o.longitude * {cells_per_degree} + 0.5)
        AND isfinite(o.latitude) AND isfinite(o.longitude) AND observed_at <= event_time {extra_join_condition}
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY observed_at DESC, observation_id DESC) = 1)"""


FRESH_OBSERVATIONS = _build_latest_observation_sql(
    10, "AND observed_at > event_time - INTERVAL 300 SECOND"
)
LAST_KNOWN_OBSERVATIONS = _build_latest_observation_sql(100, "")

PARSE_WEATHER_OBSERVATIONS = (
    f"SELECT * EXCLUDE (latitude, longitude) FROM {_VALID_OBSERVATIONS}"
)

CLASSIFY_WEATHER_CONDITIONS = f"""
SELECT observation_id, base_condition, is_adverse_weather, refined_condition FROM {_CLASSIFIED_OBSERVATIONS}
"""

WEATHER_FOR_REPORTS = f"""
SELECT report_id, observation_id, coalesce(temperature, 55) AS temperature, coalesce(humidity, 50) AS humidity,
    coalesce(pressure, 29.92) AS pressure, coalesce(visibility, 10) AS visibility,
    coalesce(wind_speed, 5) AS wind_speed, coalesce(base_condition, 'Clear') AS weather_condition
FROM {FRESH_OBSERVATIONS}
"""

LAST_KNOWN_WEATHER_FOR_REPORTS = f"""
SELECT report_id, observation_id, observed_at <= event_time - INTERVAL 300 SECOND AS is_stale,
    coalesce(temperature, 50) AS temperature, coalesce(refined_condition, 'Clear') AS weather_condition
FROM {LAST_KNOWN_OBSERVATIONS}
"""

WEATHER_CACHE_CALLS = """
WITH RECURSIVE located AS (
    SELECT report_id, event_time,
        floor(latitude * 10 + 0.5)::BIGINT AS cell_lat, floor(longitude * 10 + 0.5)::BIGINT AS cell_lon
    FROM incident_reports WHERE event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY event_time, report_id) AS n FROM located),
walk AS (
    SELECT report_id, cell_lat, cell_lon, n, event_time AS called, report_id AS call_report_id
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.report_id, r.cell_lat, r.cell_lon, r.n,
        if(event_time >= w.called + INTERVAL 300 SECOND, event_time, w.called),
        if(event_time >= w.called + INTERVAL 300 SECOND, r.report_id, w.call_report_id)
    FROM walk w JOIN numbered r ON r.cell_lat = w.cell_lat AND r.cell_lon = w.cell_lon AND r.n = w.n + 1)
SELECT report_id, cell_lat, cell_lon, report_id = call_report_id AS is_call, call_report_id FROM walk
"""
