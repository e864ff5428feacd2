"""DuckDB SQL equivalents of the queries in :mod:`roadrisk.plans.dashboard`."""

from roadrisk.plans.sql_fragments import finite_or_null, round_half_up

_DATED_ACCIDENTS = "(SELECT * FROM accidents WHERE start_time IS NOT NULL)"
_SEVERE_COUNT = "count(*) FILTER (severity IN (3, 4))"
_MEAN_SEVERITY = round_half_up("avg(severity)", 2)
_LATEST_DATE = "(SELECT max(start_time)::DATE FROM accidents)"

DASHBOARD_SNAPSHOT = f"""
WITH items AS (
    SELECT severity, unnest([
        {{'section': 'total', 'item': 'all'}},
        {{'section': 'severity', 'item': severity::VARCHAR}},
        {{'section': 'state', 'item': state}},
        {{'section': 'hour', 'item': hour(start_time)::VARCHAR}},
        {{'section': 'day_of_week', 'item': (dayofweek(start_time) + 1)::VARCHAR}},
        {{'section': 'month', 'item': month(start_time)::VARCHAR}},
        {{'section': 'weather_condition', 'item': nullif(weather_condition, '')}},
        {{'section': 'crossing', 'item': crossing::VARCHAR}},
        {{'section': 'junction', 'item': junction::VARCHAR}},
        {{'section': 'traffic_signal', 'item': traffic_signal::VARCHAR}}], recursive := true)
    FROM accidents WHERE start_time >= {_LATEST_DATE} - INTERVAL 6 MONTH)
SELECT section, item, count(*) AS accidents, {_SEVERE_COUNT} AS severe, {_MEAN_SEVERITY} AS avg_severity
FROM items WHERE item IS NOT NULL GROUP BY section, item
QUALIFY section <> 'weather_condition'
    OR row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item) <= 15
"""

DATE_RANGE_PRESETS = f"""
WITH presets AS (
    SELECT 'all' AS preset, min(start_time)::DATE AS start_date FROM accidents
    UNION ALL
    SELECT months || 'm', ({_LATEST_DATE} - to_months(months))::DATE FROM unnest([1, 3, 6]) t(months))
SELECT preset, start_date, {_LATEST_DATE} AS end_date,
    (SELECT count(*) FROM accidents WHERE start_time >= start_date) AS accidents
FROM presets
"""

ACCIDENTS_IN_DATE_RANGE = """
SELECT accident_id, start_time, severity, state, city, county, weather_condition
FROM accidents WHERE start_time::DATE BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""

ACCIDENT_SUMMARY = f"""
SELECT count(*) AS accidents,
    count(DISTINCT [state]) AS states, count(DISTINCT [city]) AS cities, count(DISTINCT [county]) AS counties,
    min(start_time)::DATE AS start_date, max(start_time)::DATE AS end_date,
    count(*) FILTER (severity >= 3) / nullif(count(*), 0) AS high_severity_share
FROM {_DATED_ACCIDENTS}
"""

SEVERITY_DISTRIBUTION = f"""
SELECT severity,
    CASE severity WHEN 1 THEN 'Minor' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'Significant' WHEN 4 THEN 'Severe' END
        AS severity_name,
    count(*) AS accidents, {round_half_up("100 * count(*) / (SELECT count(*) FROM accidents)", 2)} AS percent
FROM accidents GROUP BY severity
"""

TIME_PROFILE = f"""
SELECT 'hour' AS grain, hour(start_time)::INT AS bucket, hour(start_time) || ':00' AS label, count(*) AS accidents
FROM {_DATED_ACCIDENTS} GROUP BY ALL
UNION ALL
SELECT 'day_of_week', (dayofweek(start_time) + 1)::INT, strftime(start_time, '%a'), count(*)
FROM {_DATED_ACCIDENTS} GROUP BY ALL
UNION ALL
SELECT 'month', month(start_time)::INT, strftime(start_time, '%b'), count(*) FROM {_DATED_ACCIDENTS} GROUP BY ALL
"""

DASHBOARD_HEADLINES = f"""
WITH windows AS (
    SELECT months, a.* FROM unnest([1, 3, 6]) t(months)
    JOIN accidents a ON a.start_time >= {_LATEST_DATE} - to_months(months)),
totals AS (
    SELECT months, count(*) AS accidents, count(*) FILTER (severity >= 3) / count(*) AS high_severity_share
    FROM windows GROUP BY months),
hours AS (
    SELECT months, hour(start_time)::INT AS peak_hour FROM windows GROUP BY months, peak_hour
    QUALIFY row_number() OVER (PARTITION BY months ORDER BY count(*) DESC, peak_hour) = 1),
states AS (
    SELECT months, state AS riskiest_state, {_MEAN_SEVERITY} AS state_avg_severity
    FROM windows GROUP BY months, state
    QUALIFY row_number() OVER (PARTITION BY months ORDER BY {_SEVERE_COUNT} / count(*) DESC, state NULLS LAST) = 1)
SELECT * FROM totals JOIN hours USING (months) JOIN states USING (months)
"""

_FLAG_VALUES = f"""(
    SELECT severity, unnest(['crossing', 'junction', 'traffic_signal']) AS feature,
        unnest([crossing, junction, traffic_signal]) AS present
    FROM {_DATED_ACCIDENTS})"""

ROAD_FEATURE_STATS = f"""
SELECT feature, present, count(*) AS accidents, {_MEAN_SEVERITY} AS avg_severity
FROM {_FLAG_VALUES} WHERE present IS NOT NULL GROUP BY feature, present
"""

ROAD_FEATURE_IMPACT = f"""
SELECT feature,
    count(*) FILTER (present) AS accidents_with, count(*) FILTER (NOT present) AS accidents_without,
    avg(present::INT) AS share_with,
    {round_half_up("avg(severity) FILTER (present)", 2)} AS avg_severity_with,
    {round_half_up("avg(severity) FILTER (NOT present)", 2)} AS avg_severity_without
FROM unnest(['crossing', 'junction', 'traffic_signal']) t(feature) LEFT JOIN {_FLAG_VALUES} USING (feature)
GROUP BY feature
"""

STATE_RISK_RANKING = f"""
SELECT row_number() OVER (ORDER BY severe_share DESC, state NULLS LAST)::INT AS rank, *
FROM (
    SELECT state, count(*) AS accidents, {_SEVERE_COUNT} AS severe, {_SEVERE_COUNT} / count(*) AS severe_share,
        {_MEAN_SEVERITY} AS avg_severity
    FROM {_DATED_ACCIDENTS} GROUP BY state)
QUALIFY rank <= 10
"""

STATE_STATS = f"""
SELECT state, count(*) AS accidents, {_MEAN_SEVERITY} AS avg_severity,
    {round_half_up(f"avg({finite_or_null('temperature')})", 1)} AS avg_temperature,
    {round_half_up(f"avg({finite_or_null('visibility')})", 1)} AS avg_visibility
FROM {_DATED_ACCIDENTS} GROUP BY state
"""

STATE_SEVERITY_BREAKDOWN = f"SELECT state, severity, count(*) AS accidents FROM {_DATED_ACCIDENTS} GROUP BY ALL"

STATE_MAP_INTENSITY = f"""
WITH counts AS (SELECT state, count(*) AS n FROM {_DATED_ACCIDENTS} GROUP BY state)
SELECT state, state_name, map_name, coalesce(n, 0) AS accidents,
    n / max(n) OVER () AS intensity, 0.2 + 0.8 * (n / max(n) OVER ()) AS shade
FROM counts FULL JOIN state_names USING (state)
"""

TOP_CITY_PER_STATE = f"""
SELECT state, city, count(*) AS accidents FROM {_DATED_ACCIDENTS}
WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city) = 1
"""

TOP_WEATHER_CONDITIONS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, weather_condition)::INT AS rank, weather_condition,
    if(length(weather_condition) > 18, left(weather_condition, 16) || '…', weather_condition) AS label,
    count(*) AS accidents
FROM {_DATED_ACCIDENTS} WHERE weather_condition <> '' GROUP BY weather_condition QUALIFY rank <= 15
"""

SEVERITY_BY_WEATHER = f"""
SELECT *, severity_1 + severity_2 + severity_3 + severity_4 AS total,
    if(total = 0, 0, (severity_3 + severity_4) / total) AS severe_share
FROM (
    SELECT weather_condition,
        count(*) FILTER (severity = 1) AS severity_1, count(*) FILTER (severity = 2) AS severity_2,
        count(*) FILTER (severity = 3) AS severity_3, count(*) FILTER (severity = 4) AS severity_4
    FROM {_DATED_ACCIDENTS} WHERE weather_condition <> '' GROUP BY weather_condition)
"""

WEATHER_HEADLINES = f"""
WITH charted AS (
    SELECT * FROM ({TOP_WEATHER_CONDITIONS}) JOIN ({SEVERITY_BY_WEATHER}) USING (weather_condition) WHERE rank <= 8)
SELECT weather_condition AS common_condition, accidents / (SELECT sum(accidents) FROM charted) AS common_share,
    (SELECT weather_condition FROM charted ORDER BY severe_share DESC, weather_condition LIMIT 1)
        AS riskiest_condition,
    (SELECT max(severe_share) FROM charted) AS severe_share
FROM charted WHERE rank = 1
"""

TEMPERATURE_STATS = f"""
SELECT count(*) AS readings, {round_half_up("avg(temperature)", 1)} AS avg_temperature,
    {round_half_up("min(temperature)", 1)} AS min_temperature, {round_half_up("max(temperature)", 1)} AS max_temperature
FROM {_DATED_ACCIDENTS} WHERE isfinite(temperature)
"""
