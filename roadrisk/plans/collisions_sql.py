"""DuckDB SQL equivalents of the queries in :mod:`roadrisk.plans.collisions`."""

from roadrisk.plans.sql_fragments import (
    CASUALTY_SCORE,
    WHITE_SPACE,
    extract_json_field,
    parse_json_as,
    round_half_up,
)
from roadrisk.schemas import COLLISION_FIELDS, FACTOR_COLUMNS

_CRASH_DATE = "try_cast(regexp_extract(crash_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T|$)', 1) AS DATE)"
_CRASH_HOUR = (
    "try_cast(regexp_extract(crash_time, '^([01]?[0-9]|2[0-3])(:|$)', 1) AS INT)"
)
_VALUE_FIELDS = [name for name in COLLISION_FIELDS if name != "collision_id"]

_RECORDS = f"""(
    SELECT page_id, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS record
    FROM (SELECT page_id, json_extract({parse_json_as("body", "ARRAY")}, '$[*]') AS elements FROM collision_pages))"""


def _cast_field(name: str) -> str:
    text_expr = f"(record ->> '$.{name}')"
    number_expr = extract_json_field("record", name, "decimal")
    if COLLISION_FIELDS[name] == "string":
        has_valid_type = (
            f"json_type(record, '$.{name}') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')"
        )
        return f"CASE WHEN {has_valid_type} AND NOT regexp_full_match({text_expr}, '{WHITE_SPACE}*') THEN {text_expr} END AS {name}"
    if COLLISION_FIELDS[name] == "double":
        return f"{number_expr} AS {name}"
    return f"CASE WHEN {number_expr} % 1 = 0 THEN try_cast({text_expr} AS {COLLISION_FIELDS[name]}) END AS {name}"


NEWEST_COLLISION_RECORDS = f"""
SELECT row_number() OVER (ORDER BY day DESC, page_id, position)::INT AS rank, page_id, position,
    day AS crash_date, record ->> '$.collision_id' AS raw_collision_id, record ->> '$.borough' AS borough
FROM (SELECT *, {_CRASH_DATE} AS day FROM (SELECT *, record ->> '$.crash_date' AS crash_date FROM {_RECORDS}))
WHERE day BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' QUALIFY rank <= 1000
"""

NORMALIZE_COLLISION_RECORDS = f"""
SELECT * FROM (
    SELECT page_id, position, {", ".join(map(_cast_field, COLLISION_FIELDS))},
        list_sort([key FOR key IN json_keys(record) IF key NOT IN {tuple(COLLISION_FIELDS)}
            AND NOT regexp_full_match(json_extract_string(record, '/' || key), '{WHITE_SPACE}*')]) AS extra_fields
    FROM {_RECORDS})
WHERE collision_id <> 0
"""

COLLISION_UPSERT_AUDIT = f"""
WITH accepted AS ({NORMALIZE_COLLISION_RECORDS})
SELECT pages, broken_pages, received, received - keyed AS rejected, inserted, keyed - inserted AS updated,
    (SELECT count(*) FROM collisions) + inserted AS stored_after
FROM (
    SELECT count(*) AS pages, count(*) - count({parse_json_as("body", "ARRAY")}) AS broken_pages,
        (SELECT count(*) FROM {_RECORDS}) AS received, (SELECT count(*) FROM accepted) AS keyed,
        (SELECT count(DISTINCT collision_id) FROM accepted ANTI JOIN collisions USING (collision_id)) AS inserted
    FROM collision_pages)
"""

_LAST_VALUES = [
    f"last({name} ORDER BY page_id, position) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _VALUE_FIELDS
]
_DEDUPLICATED_UPDATES = f"""(
    SELECT collision_id, {", ".join(_LAST_VALUES)} FROM ({NORMALIZE_COLLISION_RECORDS}) GROUP BY collision_id)"""

MERGED_COLLISIONS = f"""
SELECT collision_id, {", ".join(f"coalesce(revised.{name}, collisions.{name}) AS {name}" for name in _VALUE_FIELDS)}
FROM collisions FULL JOIN {_DEDUPLICATED_UPDATES} revised USING (collision_id)
"""

RELOAD_COLLISIONS = f"""
SELECT year({_CRASH_DATE})::INT AS crash_year, borough, count(*) AS collisions FROM {_DEDUPLICATED_UPDATES} GROUP BY ALL
"""

COLLISION_STORE_STATS = f"""
SELECT count(*) AS collisions, count(day) AS dated, min(day) AS min_date, max(day) AS max_date
FROM (SELECT {_CRASH_DATE} AS day FROM collisions)
"""

BOROUGH_COUNTS = """
SELECT borough, count(*) AS collisions, row_number() OVER (ORDER BY count(*) DESC, borough)::INT AS rank
FROM collisions WHERE borough IS NOT NULL GROUP BY borough
"""

COLLISION_TIMES_AND_SCORES = f"""
SELECT collision_id, day AS crash_date, year(day)::INT AS crash_year, month(day)::INT AS crash_month,
    dayname(day) AS day_name, {_CRASH_HOUR} AS crash_hour, {CASUALTY_SCORE} AS severity_score
FROM (SELECT *, {_CRASH_DATE} AS day FROM collisions)
"""

FACTOR_INSTANCES = f"""
SELECT collision_id, vehicle, regexp_replace(entry, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS factor,
    {CASUALTY_SCORE} AS severity_score, number_of_persons_injured AS injured, number_of_persons_killed AS killed,
    borough, year({_CRASH_DATE})::INT AS crash_year, {_CRASH_HOUR} AS crash_hour
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS vehicle, unnest([{", ".join(FACTOR_COLUMNS)}]) AS entry FROM collisions)
WHERE lower(factor) NOT IN ('', 'unspecified', 'none', 'null', 'nan')
"""

_FACTOR_TOTALS = f"""(
    SELECT factor, count(*) AS instances, sum(severity_score) AS total_score,
        coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed,
        {round_half_up("100 * count(*) / sum(count(*)) OVER ()", 2)} AS percent
    FROM ({FACTOR_INSTANCES}) GROUP BY factor)"""


def _ranking_query(columns: str, metric: str, k: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {metric} DESC, factor)::INT AS rank, factor, {columns}
FROM {_FACTOR_TOTALS} QUALIFY rank <= {k}
"""


def _label(max_length: int) -> str:
    return f"if(length(factor) > {max_length}, left(factor, {max_length}) || '...', factor) AS label"


def _top_factors_by(dimension: str, k: int) -> str:
    return f"""
WITH named AS ({FACTOR_INSTANCES}), leaders AS ({_ranking_query("instances", "instances", k)})
SELECT {dimension}, factor, count(vehicle) AS instances
FROM (
    SELECT {dimension}, unnest((SELECT list(factor) FROM leaders)) AS factor
    FROM (SELECT DISTINCT {dimension} FROM named WHERE {dimension} IS NOT NULL))
LEFT JOIN named USING ({dimension}, factor) GROUP BY ALL
"""


COLLISION_OVERVIEW = f"""
SELECT *, {round_half_up("instances / nullif(collisions, 0)", 2)} AS factors_per_collision,
    {round_half_up("injured / nullif(collisions, 0)", 2)} AS injured_per_collision
FROM (
    SELECT count(*) AS collisions, (SELECT count(*) FROM ({FACTOR_INSTANCES})) AS instances,
        (SELECT count(*) FROM {_FACTOR_TOTALS}) AS distinct_factors,
        coalesce(sum(number_of_persons_injured), 0)::BIGINT AS injured,
        coalesce(sum(number_of_persons_killed), 0)::BIGINT AS killed
    FROM collisions)
"""

COLLISION_FACTOR_REPORT = f"""
SELECT *, (SELECT count(*) FROM collisions) AS total_collisions,
    (SELECT count(*) FROM ({FACTOR_INSTANCES})) AS total_instances,
    (SELECT count(*) FROM {_FACTOR_TOTALS}) AS distinct_factors,
    format('  {{:2d}}. {{}} {{:>8}} ({{:5.2f}}%)',
        rank, factor || repeat(' ', 50 - length(factor)), format('{{:,}}', instances), percent) AS line
FROM ({_ranking_query("instances, percent", "instances", 50)})
"""

FACTOR_FREQUENCY = _ranking_query(f"{_label(40)}, instances, percent", "instances", 20)

FACTOR_SEVERITY = _ranking_query(
    f"total_score, {round_half_up('total_score / instances', 2)} AS avg_score, instances, injured, killed",
    "total_score",
    20,
)

FACTORS_BY_MEAN_SEVERITY = _ranking_query(
    "total_score / instances AS avg_score, instances", "total_score / instances", 20
)

FACTORS_BY_CASUALTIES = _ranking_query(f"{_label(20)}, injured, killed", "injured", 15)

MOST_DANGEROUS_FACTORS = _ranking_query(
    "injured, killed, injured + 10 * killed AS impact", "injured + 10 * killed", 10
)

FACTORS_BY_BOROUGH = _top_factors_by("borough", 10)

FACTORS_BY_YEAR = _top_factors_by("crash_year", 5)

FACTORS_BY_HOUR = _top_factors_by("crash_hour", 5)

MULTI_FACTOR_HISTOGRAM = f"""
SELECT factor_count, count(*) AS collisions
FROM (SELECT count(*)::INT AS factor_count FROM ({FACTOR_INSTANCES}) GROUP BY collision_id)
WHERE factor_count > 1 GROUP BY factor_count
"""

_IN_DATE_RANGE = f"{_CRASH_DATE} BETWEEN DATE '2019-07-01' AND DATE '2021-06-30'"
_IN_BOUNDING_BOX = """latitude BETWEEN '39.102562'::DOUBLE AND '39.13'::DOUBLE
    AND longitude BETWEEN '-98.196073'::DOUBLE AND '-98.16'::DOUBLE"""

COLLISIONS_LOOKUP = f"""
SELECT 'dates' AS lookup, * FROM collisions WHERE {_IN_DATE_RANGE}
UNION ALL SELECT 'borough', * FROM collisions WHERE borough = 'KELMORE'
UNION ALL SELECT 'box', * FROM collisions WHERE {_IN_BOUNDING_BOX}
UNION ALL SELECT 'combined', * FROM collisions WHERE {_IN_DATE_RANGE} AND {_IN_BOUNDING_BOX} AND borough = 'WEST ORLEN'
UNION ALL SELECT 'id', * FROM collisions WHERE collision_id IN (4000000101, 4000000102, 4000000103)
"""
