"""The final results of :mod:`roadrisk.plans.live` in DuckDB's SQL, without any time of handling."""

from roadrisk.operators.messages import ADDRESS_FIELDS, EVENT_FIELDS, PREDICTION_FIELDS
from roadrisk.plans.sql_fragments import (
    FEATURE_LIST,
    TIME_OF_DAY,
    finite_or_null,
    extract_json_field,
    parse_json_as,
    round_half_up,
)
from roadrisk.plans.weather_sql import FRESH_OBSERVATIONS, LAST_KNOWN_OBSERVATIONS
from roadrisk.schemas import WEATHER_READING_COLUMNS

_JSON_TYPES = {
    "string": "text",
    "double": "number",
    "int": "integer",
    "boolean": "boolean",
}
_EVENT_TIME = r"""(CASE
    WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
    THEN try_cast(timestamp AS TIMESTAMP) END)"""
_PLACE = "coalesce(nullif(city, ''), nullif(neighborhood, ''), 'Unknown') AS place"
_POSITION = "row_number() OVER (ORDER BY message_id DESC)::INT AS position"


def _decode_query(condition: str, kinds: dict[str, str]) -> str:
    return f"""(
    SELECT message_id, topic, received_at,
        {", ".join(f"{extract_json_field('doc', name, kind)} AS {name}" for name, kind in kinds.items())}
    FROM (SELECT *, {parse_json_as("msg_value", "OBJECT")} AS doc FROM topic_messages WHERE {condition})
    WHERE doc IS NOT NULL)"""


def _json_field_types(fields: dict[str, str]) -> dict[str, str]:
    return {
        name: _JSON_TYPES[kind]
        for name, kind in (fields | ADDRESS_FIELDS).items()
        if kind in _JSON_TYPES
    }


_EVENTS = _decode_query(
    "topic = 'accident-all'",
    _json_field_types(EVENT_FIELDS) | dict.fromkeys(WEATHER_READING_COLUMNS, "decimal"),
)
_NUMERIC_EVENTS = _decode_query(
    "topic = 'accident-all'", _json_field_types(EVENT_FIELDS) | {"hour": "number"}
)
_PREDICTIONS = _decode_query(
    "topic = 'accident-predictions'", _json_field_types(PREDICTION_FIELDS)
)

STAMP_REPORTS = f"""
SELECT report_id, event_id AS id,
    regexp_replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '[.]000000$', '') AS timestamp,
    state, state_name, city, {round_half_up(finite_or_null("latitude"), 6)} AS latitude,
    {round_half_up(finite_or_null("longitude"), 6)} AS longitude,
    hour(event_time)::INT AS hour, (dayofweek(event_time) + 1)::INT AS day_of_week,
    CASE hour(event_time) BETWEEN 6 AND 18 WHEN true THEN 'Day' WHEN false THEN 'Night' END AS sunrise_sunset,
    crossing, junction, traffic_signal
FROM incident_reports LEFT JOIN state_names USING (state)
"""


def _routing_query(observations: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT *, unnest(['accident-all', if(state_name IS NOT NULL, 'accident-' || lower(state), NULL),
            if(is_adverse_weather, 'accident-weather-adverse', NULL)]) AS topic
        FROM incident_reports LEFT JOIN state_names USING (state) JOIN {observations} USING (report_id))
    WHERE topic IS NOT NULL)"""


EVENT_ROUTES = f"""
SELECT report_id, topic, event_id AS msg_key, state_name, coalesce(base_condition, 'Clear') AS weather_condition,
    is_adverse_weather IS TRUE AS is_adverse_weather
FROM {_routing_query(FRESH_OBSERVATIONS)}
"""

PUBLISH_CITY_EVENTS = f"""
SELECT report_id, topic, neighborhood, street, coalesce(temperature, 50) AS temperature,
    coalesce(base_condition, 'Clear') AS weather_condition,
    CASE WHEN observed_at IS NULL THEN 'standard' WHEN observed_at <= event_time - INTERVAL 300 SECOND THEN 'stale'
        ELSE 'observed' END AS weather_source
FROM {_routing_query(LAST_KNOWN_OBSERVATIONS)}
"""

DECODED_EVENTS = f"SELECT * EXCLUDE (topic, received_at) FROM {_EVENTS}"

EVENT_FEATURE_STREAM = f"""
SELECT message_id, {FEATURE_LIST} FROM (SELECT *, month({_EVENT_TIME}) AS month FROM {_EVENTS})
WHERE latitude + longitude + hour + day_of_week + month IS NOT NULL
"""

SERVING_FEATURE_SKEW = f"""
WITH events AS (SELECT *, month({_EVENT_TIME}) AS month FROM {_NUMERIC_EVENTS}),
compared AS (
    SELECT unnest(['time_of_day', 'month', 'season', 'temp_humidity', 'wind_visibility']) AS feature,
        unnest([{TIME_OF_DAY}, month, (month + 9) % 12 // 3 + 1,
            temperature * humidity / 100, wind_speed / (visibility + 0.1)]) AS training,
        unnest([(sunrise_sunset IS DISTINCT FROM 'Day')::DOUBLE, month(received_at), month(received_at) % 12 // 3,
            temperature * humidity, wind_speed * visibility]) AS serving
    FROM events WHERE month + hour + temperature + humidity + wind_speed IS NOT NULL AND visibility <> -0.1)
SELECT feature, count(training) AS events, count(*) FILTER (abs(training - serving) > 1e-9) AS differing,
    avg(training) AS training_mean, avg(serving) AS serving_mean
FROM unnest(['time_of_day', 'month', 'season', 'temp_humidity', 'wind_visibility']) t(feature)
LEFT JOIN compared USING (feature) GROUP BY feature
"""

EVENT_BUFFERS = f"""
SELECT 'events' AS buffer, {_POSITION}, message_id, id, timestamp, state, city, weather_condition,
    NULL AS alert_level
FROM {_EVENTS} QUALIFY position <= 100
UNION ALL
SELECT 'alerts', {_POSITION}, message_id, id, timestamp, state, city, weather_condition, 'WARNING'
FROM {_EVENTS} WHERE is_adverse_weather QUALIFY position <= 50
"""

SWITCH_STATE_SUBSCRIPTION = f"""
SELECT message_id, topic, id, state, city
FROM {_decode_query("topic = if(received_at < '2024-03-04', 'accident-all', 'accident-bv')", _json_field_types(EVENT_FIELDS))}
"""

TOPIC_COUNTS = """
SELECT topic, count(*) AS messages, max(message_id) AS last_message_id FROM topic_messages GROUP BY topic
"""

WEATHER_ALERT_STREAM = f"""
SELECT message_id, id, timestamp, state, city, weather_condition, 'WARNING' AS alert_level
FROM {_EVENTS} WHERE is_adverse_weather
"""

SEVERITY_ALERT_STREAM = f"""
SELECT message_id, id, timestamp, state, city, latitude, longitude, predicted_severity,
    if(predicted_severity = 3, 'WARNING', 'CRITICAL') AS alert_level
FROM {_PREDICTIONS} WHERE predicted_severity IN (3, 4)
"""

STATE_PREDICTION_STREAM = f"""
SELECT message_id, id, timestamp, {_PLACE}, coalesce(street, '') AS street, predicted_severity
FROM {_PREDICTIONS} WHERE state = 'BV'
"""

LIVE_PREDICTION_FEED = f"""
SELECT {_POSITION}, message_id, id, timestamp, state, {_PLACE}, latitude, longitude, weather_condition,
    temperature, predicted_severity, least(count(*) OVER (), 50)::INT AS buffer_size
FROM {_PREDICTIONS} QUALIFY position <= 50
"""

LIVE_SEVERITY_COUNTS = f"""
SELECT severity, severity_name, count(message_id) AS predictions
FROM (VALUES (1, 'Minor'), (2, 'Moderate'), (3, 'Significant'), (4, 'Severe')) t(severity, severity_name)
LEFT JOIN ({LIVE_PREDICTION_FEED}) ON predicted_severity = severity GROUP BY ALL
"""

LATEST_SEVERITY_ALERTS = f"""
SELECT {_POSITION}, * EXCLUDE (latitude, longitude) FROM ({SEVERITY_ALERT_STREAM}) QUALIFY position <= 10
"""

RECENT_PREDICTIONS_BY_STATE = f"""
SELECT message_id, state, row_number() OVER (PARTITION BY state ORDER BY message_id DESC)::INT AS position,
    least(count(*) OVER (PARTITION BY state), 50)::INT AS buffer_size, id, timestamp, predicted_severity
FROM {_PREDICTIONS} QUALIFY position <= 50
"""
